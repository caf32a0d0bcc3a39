"""Column expressions for extracting the assistant's Logical SQL (lsql) from log messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from votetrail.functions.columns import ColumnOrName

# Markers that identify generated SQL in the service log, and the statement truncation limit.
SQL_MARKER = "SQL Request"
SQL_START = "SELECT"
HASH_MARKER = "logical request hash:"
MAX_LSQL_CHARS = 3000

_HASH = rf"(?i:{HASH_MARKER})\p{{IsWhite_Space}}*+([\p{{L}}\p{{Nd}}_]+)"
_QUALIFIED_COLUMN = r'"[^"]++"\."[^"]++"\."[^"]++"'
_KEYWORD = r"\b[A-Z][A-Z_]++\b|[<>=!]++"

# Group 1 captures everything before the next literal (quoted identifiers, words, digits that
# prefix a word, and punctuation). Group 2 captures the literal: a quoted string or digit sequence.
_NEXT_LITERAL = (
    r"""\G((?:"[^"]*+"?+|[\p{L}_][\p{L}_0-9]*+|[0-9]++(?=[\p{L}_])|[^"'0-9\p{L}_]++)*+)"""
    r"""('(?:[^']++|'')*+'?+|[0-9]++)"""
)


def extract_full_lsql(message: ColumnOrName) -> Column:
    """Return the message from the first ``SELECT`` onward, or null if there is none."""
    start = F.instr(message, SQL_START)
    return F.when(start > 0, F.substr(message, start))


def extract_lsql(message: ColumnOrName, max_chars: int = MAX_LSQL_CHARS) -> Column:
    """Return the result of :func:`extract_full_lsql`, truncated to ``max_chars``."""
    return F.substring(extract_full_lsql(message), 1, max_chars)


def is_lsql_cut(message: ColumnOrName, max_chars: int = MAX_LSQL_CHARS) -> Column:
    """Return true if :func:`extract_lsql` truncates the statement in this SQL log line."""
    return F.length(message) - F.instr(message, SQL_START) >= max_chars


def extract_lsql_hash(message: ColumnOrName) -> Column:
    """Extract the SQL pattern hash that follows the hash marker, or null if there is none."""
    return F.get(F.regexp_extract_all(message, F.lit(_HASH), 1), 0)


def used_columns(lsql: ColumnOrName) -> Column:
    """Return a statement's distinct ``"model"."table"."column"`` references in ascending order."""
    matches = F.regexp_extract_all(lsql, F.lit(_QUALIFIED_COLUMN), 0)
    return F.sort_array(F.array_distinct(matches))


def split_qualified_column(qualified_name: ColumnOrName) -> list[Column]:
    """Split a :func:`used_columns` item into ``model_name``, ``model_table`` and ``model_column``."""
    parts = F.split(qualified_name, '"')
    return [
        F.get(parts, 1).alias("model_name"),
        F.get(parts, 3).alias("model_table"),
        F.get(parts, 5).alias("model_column"),
    ]


def extract_literals(lsql: ColumnOrName) -> Column:
    """Extract a statement's string and numeric literals in order of appearance."""
    return F.regexp_extract_all(lsql, F.lit(_NEXT_LITERAL), 2)


def extract_keywords(lsql: ColumnOrName) -> Column:
    """Extract the distinct keywords, function names and comparison operators, in uppercase."""
    unquoted = F.regexp_replace(lsql, "\"[^\"]*+\"?+|'[^']*+'?+", " ")
    return F.array_distinct(F.regexp_extract_all(F.upper(unquoted), F.lit(_KEYWORD), 0))


def lsql_shape(lsql: ColumnOrName) -> Column:
    """Normalize SQL by replacing each literal or literal list with ``?`` and collapsing whitespace."""
    masked = F.regexp_replace(lsql, _NEXT_LITERAL, "$1?")
    normalized = F.rtrim(F.regexp_replace(masked, r"[ \t\r\n]+", " "))
    return F.regexp_replace(normalized, r"\?(?: ?, ?\?)++", "?")

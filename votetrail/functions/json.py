"""Strict parsing of JSON lines.

``from_json`` extracts a dozen fields about three times as fast as parsing to a variant and looking
each one up, so it does most of the parsing. This module works around three of its behaviors: it
ignores trailing content, returns objects and arrays as strings, and reformats decimal numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from votetrail.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Randomly generated per application so that it cannot collide with input data.
_END_SENTINEL = f"end_{uuid4().hex}"

_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NEXT_VALUE = (
    rf'\G((?:[^"\d-]++|"{_STRING_BODY}"\s*+:)*+)(?:("){_STRING_BODY}"|[-+.\deE]++)'
)
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)([-+.\deE]++)'

# Matches the parser's normalized output for numbers with a fraction or exponent, and for -0.
_NORMALIZED_NUMBER = r'\A(?:-?\d++\.\d++(?:E-?\d++)?|"-?Infinity"|0)\z'
_MAX_NORMALIZED_NUMBER_BYTES = 25


def _build_ddl_fields(
    paths: Iterable[Sequence[str]], leaf_type: str = "string"
) -> list[str]:
    """Build DDL field definitions for nested structs, with a ``leaf_type`` field at each path."""
    children: dict[str, list[Sequence[str]]] = {}
    for head, *tail in paths:
        children.setdefault(head, []).extend([tail] if tail else [])
    return [
        f"`{key}` "
        + (
            f"struct<{', '.join(_build_ddl_fields(subpaths, leaf_type))}>"
            if subpaths
            else leaf_type
        )
        for key, subpaths in children.items()
    ]


def parse_line(line: ColumnOrName, paths: Iterable[str] = ()) -> Column:
    """Parse a line into ``struct(items, error)``, where ``items[0]`` holds the dotted paths.

    The line is wrapped in an array with a sentinel as the second element. The parser finds the
    sentinel there only if the line contains exactly one complete JSON value.
    """
    item_ddl = ", ".join(
        [
            *_build_ddl_fields(path.split(".") for path in paths),
            f"{_END_SENTINEL} boolean",
        ]
    )
    wrapped_json = F.concat(
        F.lit('{"items":['), line, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    return F.from_json(
        wrapped_json,
        f"items array<struct<{item_ddl}>>, error string",
        _STRICT_JSON_OPTIONS,
    )


def is_valid_parse(parsed: Column) -> Column:
    """Return true if :func:`parse_line` parsed exactly one object whose nesting fits the paths."""
    items = parsed["items"]
    return (
        parsed["error"].isNull()
        & (F.size(items) == 2)
        & F.get(items, 0).isNotNull()
        & F.get(items, 1)[_END_SENTINEL]
    )


def is_json_object(line: ColumnOrName) -> Column:
    """Return true if the entire line is one well-formed JSON object. Never returns null."""
    items_sql = f"array(named_struct('{_END_SENTINEL}', null), named_struct('{_END_SENTINEL}', true))"
    expected = F.expr(
        f"named_struct('items', {items_sql}, 'error', CAST(null AS string))"
    )
    return parse_line(line).eqNullSafe(expected)


def text_at(parsed_col: str, path: str) -> Column:
    """Extract the JSON text at a dotted path from a column produced by :func:`parse_line`."""
    return F.expr(f"get(`{parsed_col}`.items, 0).{_quote_path(path)}")


def is_string_at(line: str, path: str) -> Column:
    """Return true if the value at a dotted path is a JSON string.

    This reparses the line, so guard it with a cheaper condition.
    """
    return F.schema_of_variant(F.expr(_variant_at(f"`{line}`", path))) == "STRING"


def scalar_or_null(text_col: str, line: str, path: str) -> Column:
    """Return the :func:`text_at` value for ``path``, or null for an object, array or empty string.

    Numbers keep their original formatting. Only values that start with a bracket or look like a
    normalized number are ambiguous, so few lines are reparsed. Those lines have their numbers
    quoted first, and the value is kept only if it then parses as a string.
    """
    quote_numbers_sql = f"""regexp_replace(`{line}`, r'{_NEXT_NUMBER}', '$1"$2"')"""
    return F.expr(
        f"""CASE WHEN startswith(`{text_col}`, '{{') OR startswith(`{text_col}`, '[')
                      OR octet_length(`{text_col}`) <= {_MAX_NORMALIZED_NUMBER_BYTES} AND `{text_col}` < 'A'
                         AND `{text_col}` RLIKE r'{_NORMALIZED_NUMBER}'
                 THEN transform(array({_variant_at(quote_numbers_sql, path)}),
                                v -> IF(schema_of_variant(v) = 'STRING', string(v), NULL))[0]
                 WHEN `{text_col}` != '' THEN `{text_col}` END"""
    )


def _variant_at(json_sql: str, path: str) -> str:
    (schema,) = _build_ddl_fields([path.split(".")], "variant")
    return f"from_json({json_sql}, '{schema}').{_quote_path(path)}"


def _quote_path(path: str) -> str:
    return ".".join(f"`{key}`" for key in path.split("."))


def may_contain(line: ColumnOrName, *substrings: str) -> Column:
    """Build a cheap prefilter to apply before parsing.

    Returns false only if the line contains none of the ASCII substrings, even in escaped form.
    """
    return reduce(
        or_,
        (F.contains(line, F.lit(substring)) for substring in (*substrings, "\\u00")),
    )


def skeleton(line: ColumnOrName) -> Column:
    """Mask well-formed JSON, replacing each string value with ``"0"`` and each number with ``0``."""
    return F.regexp_replace(line, _NEXT_VALUE, r"$1$2\0$2")

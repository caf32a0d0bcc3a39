"""General-purpose column helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true for rows where all the given columns are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 hash, used in place of a long string in equality comparisons."""
    return F.unhex(F.sha2(text, 256))


def row_digest(*columns: ColumnOrName) -> Column:
    """Hash multiple columns into one digest that matches only when all column values match."""
    string_cols = [as_column(column).cast("string") for column in columns]
    byte_lengths = [
        F.coalesce(F.octet_length(column), F.lit(-1)) for column in string_cols
    ]
    return digest(F.concat_ws(",", *byte_lengths, *string_cols))

"""Tokenization of questions and comments, ignoring case, punctuation and whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from votetrail.functions.columns import ColumnOrName, as_column

_WORD = r"[\p{L}\p{Nd}]+"


def words(text: ColumnOrName) -> Column:
    """Tokenize the text into lowercase alphanumeric words, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def distinct_words(text: ColumnOrName) -> Column:
    """Return the distinct words in the text."""
    return F.array_distinct(words(text))


def has_words(text: ColumnOrName) -> Column:
    """Check whether the text contains at least one word."""
    return as_column(text).rlike(_WORD)


def normalized(text: ColumnOrName) -> Column:
    """Normalize text to lowercase, space-separated words. A normalized question is a "prompt"."""
    return F.array_join(words(text), " ")

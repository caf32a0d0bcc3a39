"""Extract fields from a column of JSON lines, parsing each line once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.functions.json import (
    is_json_object,
    parse_line,
    is_valid_parse,
    scalar_or_null,
    text_at,
)

JSON_COLUMN = "json_document"


def extract_json_paths(raw: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add the JSON text at each dotted path, and flag single JSON objects with ``is_record``."""
    # Filters are not pushed down through explode, which prevents them from repeating the parse.
    parse_expr = F.explode(F.array(parse_line(JSON_COLUMN, paths.values())))
    # A type mismatch also invalidates the parse, so recheck the few lines that fail.
    is_record = F.when(is_valid_parse(F.col("_line")), True).otherwise(
        is_json_object(JSON_COLUMN)
    )
    fields = {name: text_at("_line", path) for name, path in paths.items()}
    parsed = raw.withColumn("_line", parse_expr)
    return parsed.withColumns({"is_record": is_record, **fields}).drop("_line")


def extract_fields(raw: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Apply :func:`extract_json_paths`, replacing empty strings, objects and arrays with null."""
    scalars = {
        name: scalar_or_null(name, JSON_COLUMN, path) for name, path in paths.items()
    }
    return extract_json_paths(raw, paths).withColumns(scalars)

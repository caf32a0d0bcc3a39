from __future__ import annotations

import json
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from votetrail.functions import lsql, text, times
from votetrail.functions.columns import row_digest
from votetrail.functions.json import is_json_object, may_contain, skeleton
from votetrail.functions.sentiment import sentiment


def apply_column_function(spark, column_fn, inputs, schema="value string"):
    """Apply a column function and return a dict mapping each input to its result."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = spark.createDataFrame(rows, schema)
    return dict(
        zip(inputs, (row[0] for row in df.select(column_fn(*df.columns)).collect()))
    )


def test_parse_event_time_requires_exact_format_and_valid_date(spark):
    cases = {
        "2025-03-09T02:30:07.179Z": datetime(2025, 3, 9, 2, 30, 7, 179_000),
        "2025-03-09T02:30:07.1Z": datetime(2025, 3, 9, 2, 30, 7, 100_000),
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09T02:30:07.179123Z": None,
        "2025-03-09T02:30:07.179+02:00": None,
        "2025-03-09T02:30:07.179": None,
        "2025-03-09T02:30:07.Z": None,
        "2025-03-09 02:30:07Z": None,
        "2025-03-09T02:30:07Z\n": None,
        "2025-02-30T02:30:07Z": None,
        "2025-03-09T24:00:00Z": None,
        "2025-03-09T23:59:60Z": None,
        "0000-03-09T02:30:07Z": None,
        None: None,
    }
    assert apply_column_function(spark, times.parse_event_time, cases) == cases


def test_time_arithmetic_ignores_the_daylight_saving_gap(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    cases = {
        (datetime(2025, 3, 9, 1, 30), dst_gap_time): 3600.0,
        (dst_gap_time + timedelta(days=1, seconds=1.25), dst_gap_time): -86401.25,
        (None, dst_gap_time): None,
    }
    schema = "start timestamp_ntz, end timestamp_ntz"
    assert apply_column_function(spark, times.elapsed_seconds, cases, schema) == cases

    timestamp_col = times.timestamp(dst_gap_time)
    result_df = spark.range(1).select(
        times.time_bucket_start(timestamp_col, timedelta(hours=1)),
        times.time_bucket_start(timestamp_col, timedelta(weeks=1)),
        times.time_bucket_start(
            times.timestamp(datetime(1969, 12, 31, 23)), timedelta(days=1)
        ),
        times.week_of(timestamp_col),
        times.to_utc(F.timestamp_seconds(F.lit(1_741_487_400))),
    )
    assert tuple(result_df.first()) == (
        datetime(2025, 3, 9, 2),
        datetime(2025, 3, 3),
        datetime(1969, 12, 31),
        date(2025, 3, 3),
        dst_gap_time,
    )


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    # The malformed lines are synthetic test data.
    valid = ["{}", ' {"a": [1, {"b": null}]}\r', '{"error": "x", "items": 3}']
    invalid = [
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        '"x"',
        "5",
        "{",
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]}",
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        '{"a": "\\q"}',
    ]
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert apply_column_function(spark, is_json_object, cases) == cases


def test_prefilter_keeps_lines_with_unicode_escapes(spark):
    cases = {
        '{"feedback": 1}': True,
        '{"f\\u0065edback": 1}': True,
        '{"other": "feed"}': False,
    }
    assert (
        apply_column_function(
            spark, lambda line: may_contain(line, '"feedback"'), cases
        )
        == cases
    )


def test_skeleton_preserves_keys_and_types(spark):
    document = json.dumps(
        {'k":1': 'v": 2\\', "n7": [-1.5e-7, "s", True, None, {"": "x" * 50_000}]}
    )
    skeleton_json = apply_column_function(spark, skeleton, [document])[document]
    assert json.loads(skeleton_json) == {
        'k":1': "0",
        "n7": [0, "0", True, None, {"": "0"}],
    }


def test_sentiment_uses_first_matching_rule(spark):
    cases = {
        ("POSITIVE", None): "positive",
        ("unsupported", None): "positive",
        ("down_then_up", "NEGATIVE_OTHER"): "positive",
        ("thumbs_down", "POSITIVE_OTHER"): "negative",
        ("neutral", "FALSE_POSITIVE"): "positive",
        ("neutral", "negative_other"): "negative",
        ("very positive", None): "unknown",
        (" positive", "OTHER"): "unknown",
        (None, "POSITIVE_OTHER"): None,
    }
    assert (
        apply_column_function(spark, sentiment, cases, "vote string, reason string")
        == cases
    )


def test_extract_lsql_starts_at_first_select_and_truncates_by_code_points(spark):
    cases = {
        "SQL Request SELECTED x SELECT 1": "SELECTED x SELECT 1",
        "é SELECT" + "😀" * 5000: "SELECT" + "😀" * 2994,
        "select 1": None,
    }
    assert apply_column_function(spark, lsql.extract_lsql, cases) == cases
    truncation_cases = {"x SELECT" + "😀" * 2994: False, "x SELECT" + "😀" * 2995: True}
    assert (
        apply_column_function(spark, lsql.is_lsql_cut, truncation_cases)
        == truncation_cases
    )


def test_extract_lsql_hash_returns_first_word_after_marker(spark):
    cases = {
        "LOGICAL REQUEST HASH:\nab_1-z": "ab_1",
        "logical request hash: (none) Logical Request Hash:Üb3": "Üb3",
        "SELECT " + "x" * 5000 + " logical request hash: late": "late",
        "logical request hash:": None,
        "no marker": None,
    }
    assert apply_column_function(spark, lsql.extract_lsql_hash, cases) == cases


def test_lsql_shape_masks_literals_but_not_identifiers(spark):
    cases = {
        """SELECT "it's 5" c_1 WHERE y = 2024""": """SELECT "it's 5" c_1 WHERE y = ?""",
        """IN ('O''Neil', 'a"b' ,3)\t\n""": "IN (?)",
        "1.5 + 2x + é7 + _8": "?.? + 2x + é7 + _8",
        "a = 'open \" 1": "a = ?",
        "a = \"open ' 1": "a = \"open ' 1",
        "IN (" + "'', " * 700 + "1)": "IN (?)",
    }
    assert apply_column_function(spark, lsql.lsql_shape, cases) == cases


def test_used_columns_returns_distinct_fully_qualified_names(spark):
    cases = {
        '"m"."t"."z", "m"."t"."a"."x"."y", "m"."t"."z"': ['"m"."t"."a"', '"m"."t"."z"'],
        '"m"."t" "m".""."c" "m"."t"."cut': [],
    }
    assert apply_column_function(spark, lsql.used_columns, cases) == cases


def test_normalization_lowercases_and_strips_punctuation_but_preserves_accents(spark):
    cases = {
        "Top 5,\tCAFÉS_by-Región?": "top 5 cafés by región",
        "Покажи 📊": "покажи",
        "?": "",
    }
    assert apply_column_function(spark, text.normalized, cases) == cases


def test_row_digest_distinguishes_rows_with_the_same_concatenation(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a,b", "c"),
        ("a", "b,c"),
        (None, None),
    ]
    digests = apply_column_function(
        spark, row_digest, rows, "left string, right string"
    )
    assert len(set(map(bytes, digests.values()))) == len(rows)

from __future__ import annotations

import json

from tests.builders import (
    time_at,
    make_ecid,
    make_log_line,
    make_raw_logs_df,
    records,
    make_sql_message,
    iso_timestamp,
)
from tests.compare import assert_rows_equal
from votetrail.plans import datasets
from votetrail.sources.inputs import read_input
from votetrail.sources.scratch import materialize


def vote(seconds, vote_id, user="ann", **fields):
    fields.setdefault("feedback", "negative")
    return make_log_line(
        event_time=iso_timestamp(seconds), ecid=vote_id, user_id=user, **fields
    )


def sql(seconds, lsql_hash, user="ann", **fields):
    return make_log_line(
        event_time=iso_timestamp(seconds),
        message=make_sql_message(lsql_hash),
        user_id=user,
        **fields,
    )


def test_single_interaction_appears_in_all_three_views(spark):
    log_df = records(
        spark,
        make_log_line(
            event_time=iso_timestamp(0),
            ecid=make_ecid("r"),
            utterance="sales by region",
            user_id="ann",
        ),
        sql(1, "ab12", ecid=make_ecid("r", 1)),
        vote(
            12.345,
            "v",
            parent_ecid=make_ecid("r"),
            feedback_category="INCORRECT_ANSWER",
        ),
    )
    datasets.register_views(log_df)
    assert spark.table("log_details").count() == 3
    assert_rows_equal(
        spark.sql("SELECT elapsed_time FROM feedback_analysis"), [(12.345,), (11.345,)]
    )
    columns = "feedback_category, feedback_reason, elapsed_time, lsql, lsql_hash"
    assert_rows_equal(
        spark.sql(f"SELECT {columns} FROM feedback_with_lsql"),
        [("negative", "INCORRECT_ANSWER", 12.345, "SELECT 1", "ab12")],
    )


def test_only_json_scalars_are_extracted_as_strings(spark):
    raw_df = make_raw_logs_df(
        spark,
        make_log_line(ecid="number", message=1.0, user_id=12),
        make_log_line(ecid="boolean", message=True, user_id=None),
        make_log_line(ecid="containers", message={"text": "x"}, user_id=["x"]),
        make_log_line(ecid="look-alikes", message='{"text":"x"}', user_id="[x]"),
        make_log_line(ecid="blank", message="", user_id=" "),
        '{"data": {"additionalDetails": "{\\"userId\\": 1}", "ecid": "flat", "message": "[m]"}}',
        make_log_line(ecid="cut off")[:-1],
    )
    assert_rows_equal(
        datasets.log_details(raw_df).select("ecid", "message", "user_id"),
        [
            ("number", "1.0", "12"),
            ("boolean", "true", None),
            ("containers", None, None),
            ("look-alikes", '{"text":"x"}', "[x]"),
            ("blank", None, " "),
            ("flat", "[m]", None),
        ],
    )


def test_json_numbers_preserve_original_formatting(spark):
    numbers = "12345678.5 0.0001 12345678901234567890.5 1e400 -1E+400 1.50 -0 0".split()
    strings = ["1.0E-4", '"Infinity"']
    values = [*numbers, *map(json.dumps, strings)]
    raw_df = make_raw_logs_df(
        spark, *(r'{"a\"1": [2e0], "data": {"message": %s }}' % v for v in values)
    )
    assert_rows_equal(
        datasets.log_details(raw_df).select("message"), zip(numbers + strings)
    )


def test_end_of_line_sentinel_cannot_be_spoofed(spark):
    # Synthetic injection payload that imitates the parser's end-of-line sentinel.
    spoofed_line = '{"data":{"message":"x"}},{"end_of_line_5f0c9e":true}]} junk'
    raw_df = make_raw_logs_df(
        spark, spoofed_line, '{"end_of_line_5f0c9e":1,"data":{"message":"m"}}'
    )
    assert_rows_equal(datasets.log_details(raw_df).select("message"), [("m",)])


def test_payload_column_and_record_paths_are_configurable(spark):
    raw_df = make_raw_logs_df(spark, '{"host": {"tenantid": "t"}}').selectExpr(
        "json_document AS message"
    )
    paths = {**datasets.RECORD_PATHS, "tenant_id": "host.tenantid"}
    assert datasets.log_details(raw_df, "message", paths).first().tenant_id == "t"


def test_votes_join_requests_on_36_character_ecid_prefix(spark):
    log_df = records(
        spark,
        make_log_line(ecid="x" * 36 + "a", event_time=iso_timestamp(0)),
        make_log_line(ecid="x" * 35 + "ya", event_time=iso_timestamp(0)),
        make_log_line(event_time=iso_timestamp(0)),
        vote(5, "child", parent_ecid="x" * 36 + "b"),
        vote(5, "orphan"),
    )
    assert_rows_equal(
        datasets.feedback_analysis(log_df).select(
            "feedback_ecid", "request_ecid", "elapsed_time"
        ),
        [("child", "x" * 36 + "a", 5.0), ("orphan", None, None)],
    )


def test_sql_matches_only_within_inclusive_lookback_window(spark):
    offsets = {"same": 0, "edge": -600, "early": -600.001, "late": 0.001}
    log_df = records(
        spark,
        *(sql(1000 + offset, user, user) for user, offset in offsets.items()),
        *(vote(1000, user, user) for user in [*offsets, "stranger"]),
        sql(1000, "anonymous", None),
        vote(1000, "anonymous", None),
        make_log_line(
            event_time=iso_timestamp(999),
            user_id="edge",
            message="SQL Request select 1",
        ),
    )
    unmatched_rows = [
        (user, None) for user in ("early", "late", "stranger", "anonymous")
    ]
    assert_rows_equal(
        datasets.build_vote_dataset(log_df).select("feedback_ecid", "lsql_hash"),
        [("same", "same"), ("edge", "edge"), *unmatched_rows],
    )


def test_votes_are_deduplicated_by_id_deterministically(spark):
    log_df = records(
        spark,
        sql(0, "a"),
        sql(0, "b"),
        vote(10, "changed"),
        vote(20, "changed", feedback="positive"),
        vote(10, "changed too late"),
        vote(700, "changed too late", feedback="positive"),
        *(vote(30, None, user) for user in ("bo", "ann", "cy")),
    )
    votes_df = datasets.build_vote_dataset(log_df)
    assert_rows_equal(
        votes_df.select("feedback_ecid", "feedback", "feedback_time", "lsql_hash"),
        [
            ("changed", "positive", time_at(20), "b"),
            ("changed too late", "negative", time_at(10), "b"),
            (None, "negative", time_at(30), "b"),
        ],
    )


def test_build_votes_without_sql_uses_sql_only_as_user_tiebreaker(spark):
    hash_by_user = {"ann": "a", "bo": "c", "cy": "b"}
    log_df = records(
        spark,
        *(sql(0, lsql_hash, user) for user, lsql_hash in hash_by_user.items()),
        *(vote(9, "tied", user) for user in hash_by_user),
        *(vote(900, "without sql", user) for user in hash_by_user),
    )
    votes_df = datasets.build_votes_without_sql(log_df)
    voters_df = votes_df.select("feedback_ecid", "user_id")
    assert_rows_equal(voters_df, [("tied", "bo"), ("without sql", "ann")])
    assert_rows_equal(
        votes_df,
        datasets.build_vote_dataset(log_df).drop("lsql", "lsql_hash").collect(),
    )


def test_dataset_is_invariant_to_row_order_partitioning_and_duplicates(
    spark, awkward_dir
):
    log_df = materialize(
        datasets.log_records(read_input(spark, awkward_dir, "raw_logs"))
    )
    duplicated_df = materialize(log_df.union(log_df).repartition(5))
    assert_rows_equal(
        datasets.build_vote_dataset(duplicated_df),
        datasets.build_vote_dataset(log_df).collect(),
    )

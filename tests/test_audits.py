"""Test the audit reports on small synthetic inputs against hand-computed results."""

from __future__ import annotations

from tests.builders import (
    time_at,
    dataset,
    make_ecid,
    make_event,
    make_input_df,
    make_log_line,
    records,
    make_sql_message,
    iso_timestamp,
)
from tests.compare import assert_rows_equal
from votetrail.plans import delivery, health, matching, prompts, vocabulary
from votetrail.plans.datasets import build_vote_dataset


def make_request_line(seconds, user, step=0, family=None):
    request_ecid = make_ecid(family or user, step)
    return make_log_line(
        event_time=iso_timestamp(seconds),
        user_id=user,
        ecid=request_ecid,
        utterance="?",
    )


def make_sql_line(seconds, user, step=1, family=None, statement="SELECT 1", **fields):
    defaults = {
        "user_id": user,
        "ecid": make_ecid(family or user, step),
        "event_time": iso_timestamp(seconds),
    }
    return make_log_line(
        **{**defaults, "message": make_sql_message("h", statement), **fields}
    )


def vote(seconds, user, **fields):
    defaults = {
        "user_id": user,
        "ecid": user,
        "parent_ecid": make_ecid(user),
        "feedback": "negative",
    }
    return make_log_line(**{**defaults, "event_time": iso_timestamp(seconds), **fields})


def make_model_terms_df(spark, **synonyms_by_column):
    rows = [
        {
            "datamodel_name": "Shop",
            "model_table": "T",
            "model_column": column,
            "synonyms": synonyms,
        }
        for column, synonyms in synonyms_by_column.items()
    ]
    return make_input_df(spark, "model_terms", rows)


def test_missing_sql_cause_is_derived_from_parent_request(spark):
    offset_seconds = 5 * 3600
    cases = {
        ("a", "no_sql"): [
            make_request_line(0, "a"),
            vote(9, "a"),
            make_request_line(20, "a", 0, "z"),
            make_sql_line(21, "a", 1, "z"),
        ],
        ("b", "no_sql"): [
            make_request_line(0, "b"),
            vote(9, "b"),
            make_request_line(20, "b", 2),
            make_sql_line(21, "b", 3),
        ],
        ("c", "no_sql"): [
            make_request_line(0, "c", 2),
            make_sql_line(1, "c", 3),
            make_request_line(900, "c"),
            vote(909, "c"),
        ],
        ("d", "late_vote"): [
            make_request_line(0, "d"),
            make_sql_line(1, "d"),
            vote(602, "d"),
        ],
        ("e", "late_vote"): [
            make_request_line(0, "e"),
            make_sql_line(1, "e", family="stray"),
            vote(offset_seconds, "e"),
        ],
        ("f", "wrong_clock"): [
            make_request_line(0, "f"),
            make_sql_line(1, "f"),
            vote(9 - offset_seconds, "f"),
        ],
        ("g", "wrong_clock"): [
            make_request_line(0, "g"),
            make_sql_line(1 + offset_seconds, "g"),
            vote(9, "g"),
        ],
        ("h", "wrong_clock"): [
            make_request_line(0, "h"),
            make_sql_line(1 - offset_seconds, "h"),
            vote(9, "h"),
        ],
        ("i", "unmatchable_sql"): [
            make_request_line(0, "i"),
            make_sql_line(1, "i", user_id=None),
            vote(9, "i"),
        ],
        ("j", "unmatchable_sql"): [
            make_request_line(0, "j"),
            make_sql_line(1, "j", event_time="soon"),
            vote(9, "j"),
        ],
        ("k", "no_request"): [vote(9, "k")],
        ("l", "no_user"): [vote(9, "l", user_id=None)],
        ("m", "no_time"): [vote(9, "m", event_time=None)],
    }
    log_df = records(
        spark,
        *sum(cases.values(), []),
        make_request_line(0, "n"),
        make_sql_line(1, "n"),
        vote(9, "n"),
    )
    causes_df = matching.missing_sql_causes(build_vote_dataset(log_df), log_df)
    assert_rows_equal(causes_df.select("feedback_ecid", "cause"), cases)


def test_vote_changed_after_lookback_window_is_stale(spark):
    log_df = records(
        spark,
        *(line for user in "ab" for line in (make_sql_line(0, user), vote(9, user))),
        vote(700, "a", feedback="positive"),
        vote(500, "b", feedback="positive"),
    )
    stale_df = health.stale_votes(build_vote_dataset(log_df), log_df)
    assert_rows_equal(
        stale_df, [("a", "a", None, "negative", time_at(9), "positive", time_at(700))]
    )


def test_detects_user_ids_shared_across_tenants(spark):
    log_df = records(
        spark,
        make_sql_line(0, "admin", tenant_id="north"),
        vote(5, "admin", tenant_id="north"),
        *2 * [vote(9, "admin", tenant_id="south")],
        vote(9, "ann", tenant_id="south"),
    )
    assert_rows_equal(matching.shared_user_ids(log_df), [("admin", 2, 2, 1)])


def test_redeliveries_are_counted_per_log(spark):
    deliveries = [("once", 0, 1), ("soon", 0, 1), ("soon", 2, 1)]
    deliveries += [("late", seconds, 2) for seconds in (0, 0, 9e4)]
    events_df = make_input_df(
        spark, "service_log", [make_event(*event_args) for event_args in deliveries]
    )
    assert_rows_equal(
        delivery.profile_redeliveries(events_df),
        [(1, 2, 3, 1, 0, 2.0), (2, 1, 3, 1, 1, 9e4)],
    )


def test_trusted_answers_have_no_negative_votes_and_untruncated_sql(spark):
    statement = "SELECT " + "1, " * 2_000 + "the_end"
    votes_by_user = {"a": ("Sales?", "up"), "b": ("sales", "up"), "c": ("alone", "up")}
    votes_by_user |= {"d": ("cost", "up"), "e": ("cost", "up"), "f": ("cost", "down")}
    log_df = records(
        spark,
        *(make_sql_line(0, user, statement=statement) for user in votes_by_user),
        *(
            vote(9, user, utterance=user_vote[0], feedback=user_vote[1])
            for user, user_vote in votes_by_user.items()
        ),
    )
    trusted_df = prompts.trusted_answers(build_vote_dataset(log_df, whole_sql=True))
    assert_rows_equal(trusted_df, [(None, "sales", "h", 2, 2, time_at(9), statement)])


def test_synonym_matching_multiple_columns_is_ambiguous(spark):
    terms_df = make_model_terms_df(
        spark, Gross=["Total sales", "top"], Net=["total  SALES", "net"], Top=None
    )
    sentiment_by_utterance = {
        "total sales by city": "negative",
        "Total sales?": "positive",
        "total": "negative",
    }
    votes_df = dataset(
        spark,
        [
            {"utterance": u, "feedback_category": s}
            for u, s in sentiment_by_utterance.items()
        ],
    )
    assert_rows_equal(
        vocabulary.ambiguous_synonyms(votes_df, terms_df).drop("datamodel_name"),
        [
            ("total sales", "T.Gross, T.Net", 2, 1, 1, 0, 0.5),
            ("top", "T.Gross, T.Top", 0, 0, 0, 0, None),
        ],
    )


def test_column_coverage_includes_unused_and_unlisted_columns(spark):
    terms_df = make_model_terms_df(spark, Used=["a", "A ", None], Idle=None)
    statement = 'SELECT "Shop"."T"."Used", "Shop"."T"."New", "Shop"."T"."Used"'
    log_df = records(
        spark,
        make_sql_line(0, "a", statement=statement),
        make_sql_line(5, "a", statement=statement[:24]),
    )
    assert_rows_equal(
        vocabulary.column_coverage(log_df, terms_df).drop(
            "datamodel_name", "model_table"
        ),
        [
            ("Used", True, 1, 2, time_at(5)),
            ("Idle", True, 0, 0, None),
            ("New", False, 0, 1, time_at(0)),
        ],
    )


def test_model_name_variants_map_to_listed_name(spark):
    model_names = ["Shop", " shop", " shop", "Other", None]
    votes_df = dataset(spark, [{"datamodel_name": name} for name in model_names])
    variants_df = vocabulary.model_name_variants(
        votes_df, make_model_terms_df(spark, Any=None)
    )
    assert_rows_equal(
        variants_df.select("datamodel_name", "listed_name", "n_feedback"),
        [(" shop", "Shop", 2), ("Other", None, 1), (None, None, 1)],
    )

"""Match votes to requests and SQL log lines, and measure the quality of those matches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votetrail.functions.columns import all_not_null
from votetrail.functions.lsql import extract_lsql
from votetrail.functions.records import family, is_request, is_sql_line, is_vote
from votetrail.functions.sentiment import is_negative, is_positive
from votetrail.functions.times import elapsed_seconds, interval
from votetrail.operators.asof import asof_join, asof_matches, interval_join
from votetrail.operators.joins import null_safe_join, build_key_filter, salted_join
from votetrail.operators.ranking import first_per_key, number_rows
from votetrail.plans.datasets import (
    LOOKBACK,
    classified_votes,
    deduplicate_records,
    feedback_events,
    find_latest_sql,
    sql_messages,
    sql_request_lines,
)
from votetrail.sources.scratch import materialize

LOOKBACK_CHOICES_MINUTES = (1, 2, 5, 10, 30, 60)


def vote_sql_candidates(
    records: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Join each vote to all of the same user's SQL lines within the lookback window."""
    votes = feedback_events(records).select(
        "doc_id", "feedback_ecid", "user_id", "feedback_time"
    )
    sql_lines = sql_request_lines(records, keep=["doc_id"]).selectExpr(
        "doc_id AS sql_doc_id",
        "user_id",
        "ecid AS sql_ecid",
        "event_time AS sql_time",
        "lsql_hash",
    )
    candidates = interval_join(
        votes, sql_lines, "user_id", "feedback_time", "sql_time", lookback
    )
    return candidates.drop("doc_id", "sql_doc_id")


def id_vs_time_match(records: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Count, per tenant, how often matching a vote by id family and by time finds the same SQL."""
    required_columns = ["tenant_id", "user_id", "event_time", "parent_ecid"]
    votes = materialize(
        deduplicate_records(records.filter(is_vote()), required_columns).select(
            "tenant_id",
            "user_id",
            F.col("event_time").alias("feedback_time"),
            family("parent_ecid").alias("family"),
        )
    )
    family_lines = records.filter(is_sql_line()).select(
        family("ecid").alias("family"), "event_time", "message"
    )
    time_matches = find_latest_sql(votes, sql_messages(records), lookback)
    id_matches = asof_matches(
        votes, family_lines, "family", "feedback_time", "event_time"
    )
    matched = null_safe_join(votes, time_matches, ["feedback_time", "user_id"], "left")
    matched = null_safe_join(matched, id_matches, ["feedback_time", "family"], "left")
    outcome = (
        F.when(F.col("sql_message") == F.col("message"), "agree")
        .when(all_not_null("sql_message", "message"), "differ")
        .when(all_not_null("sql_message"), "time_only")
        .when(all_not_null("message"), "id_only")
        .otherwise("neither")
    )
    share = F.col("n_votes") / F.sum("n_votes").over(Window.partitionBy("tenant_id"))
    outcomes = matched.groupBy("tenant_id", outcome.alias("outcome"))
    return outcomes.agg(F.count("*").alias("n_votes")).withColumn("share", share)


def lookback_sensitivity(
    records: DataFrame, choices_minutes: Sequence[int] = LOOKBACK_CHOICES_MINUTES
) -> DataFrame:
    """Count the vote ids that match a SQL line under each lookback window.

    All counts are derived from a single match that uses the longest window.
    """
    votes = feedback_events(records).select("feedback_ecid", "user_id", "feedback_time")
    sql_lines = sql_messages(records).drop("sql_message")
    max_lookback = timedelta(minutes=max(choices_minutes))
    matches = find_latest_sql(votes, sql_lines, max_lookback)
    gaps = (
        null_safe_join(votes.distinct(), matches, ["feedback_time", "user_id"], "left")
        .groupBy("feedback_ecid")
        .agg(F.min(elapsed_seconds("sql_time", "feedback_time")).alias("gap"))
    )
    lookback_aggs = [
        F.struct(
            F.lit(minutes).alias("lookback_minutes"),
            F.count("*").alias("n_feedback"),
            F.count_if(F.col("gap") <= 60 * minutes).alias("n_with_lsql"),
        )
        for minutes in choices_minutes
    ]
    counts = gaps.agg(F.array(*lookback_aggs).alias("choices")).select(
        F.inline("choices")
    )
    return counts.withColumn("coverage", F.try_divide("n_with_lsql", "n_feedback"))


def missing_sql_causes(
    dataset: DataFrame, records: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return each vote that matched no SQL, with its request time, SQL time and root cause.

    The cause is derived from the vote's own request, ignoring SQL generated for other requests:

    ``no_user``, ``no_time``  the vote is missing the user id or timestamp required to match
    ``wrong_clock``           the request, SQL and vote timestamps are out of order
    ``no_sql``                the request generated no SQL, or its log line was lost
    ``no_request``            neither the request nor any SQL of its family is in the log
    ``late_vote``             the gap between the SQL and the vote exceeds ``lookback``
    ``unmatchable_sql``       the SQL line has no timestamp, no user or a different user
    """
    unmatched = dataset.filter(F.isnull("lsql")).select(
        "feedback_ecid", "user_id", "feedback_time"
    )
    votes = _with_parent_ecid(unmatched, feedback_events(records))
    requests = records.filter(is_request() & all_not_null("ecid", "event_time")).select(
        F.col("ecid").alias("parent_ecid"),
        family("ecid").alias("family"),
        "user_id",
        F.col("event_time").alias("asked_time"),
    )
    sql_lines = records.filter(is_sql_line())
    sql_lines = sql_lines.withColumns(
        {"family": family("ecid"), "sql_time": F.col("event_time")}
    )
    first_sql = F.struct(F.min("sql_time").alias("sql_time"))
    request_times = requests.groupBy("parent_ecid").agg(
        F.min("asked_time").alias("asked_time")
    )
    request_sql = (
        _with_request_id(sql_lines, requests, lookback)
        .groupBy("parent_ecid")
        .agg(first_sql.alias("own"))
    )
    family_sql = (
        sql_lines.filter(all_not_null("family"))
        .groupBy("family")
        .agg(first_sql.alias("related"))
    )
    for lookup in (request_times, request_sql, family_sql):
        votes = null_safe_join(votes, lookup, lookup.columns[:1], "left")

    vote_time, request_time, sql_time = map(
        F.col, ("feedback_time", "asked_time", "answer.sql_time")
    )
    cause = (
        F.when(F.isnull("user_id"), "no_user")
        .when(vote_time.isNull(), "no_time")
        .when(vote_time < request_time, "wrong_clock")
        .when(
            F.isnull("answer"),
            F.when(request_time.isNull(), "no_request").otherwise("no_sql"),
        )
        .when((vote_time < sql_time) | (sql_time < request_time), "wrong_clock")
        .when(sql_time < vote_time - interval(lookback), "late_vote")
        .otherwise("unmatchable_sql")
    )
    return votes.withColumn(
        "answer", F.expr("IF(asked_time IS NULL, related, own)")
    ).select(
        *unmatched.columns, "parent_ecid", "asked_time", sql_time, cause.alias("cause")
    )


def _with_parent_ecid(df: DataFrame, votes: DataFrame) -> DataFrame:
    """Add the minimum ``parent_ecid`` for each vote id and timestamp, along with its ``family``."""
    join_keys = ["feedback_ecid", "feedback_time"]
    parents = votes.groupBy(*join_keys).agg(F.min("parent_ecid").alias("parent_ecid"))
    return null_safe_join(df, parents, join_keys, "left").withColumn(
        "family", family("parent_ecid")
    )


def _with_request_id(
    sql_lines: DataFrame, requests: DataFrame, lookback: timedelta
) -> DataFrame:
    """Attribute each SQL line to a request, returning the request id as ``parent_ecid``.

    Use the latest preceding request in the line's family, or else the family's first request. If
    the family has no requests, fall back to the user's latest request within the lookback window.
    """

    def match_latest_request(
        join_key: str, output_column: str, tolerance: timedelta | None
    ) -> DataFrame:
        candidates = requests.select(
            join_key, "asked_time", F.col("parent_ecid").alias(output_column)
        )
        matches = asof_matches(
            sql_lines,
            candidates,
            join_key,
            "sql_time",
            "asked_time",
            tolerance=tolerance,
        )
        return matches.drop("asked_time")

    first_request_id = F.min(F.struct("asked_time", "parent_ecid"))[
        "parent_ecid"
    ].alias("opening")
    matched = null_safe_join(
        sql_lines,
        match_latest_request("family", "preceding", None),
        ["sql_time", "family"],
        "left",
    )
    matched = null_safe_join(
        matched, requests.groupBy("family").agg(first_request_id), ["family"], "left"
    )
    matched = null_safe_join(
        matched,
        match_latest_request("user_id", "recent", lookback),
        ["sql_time", "user_id"],
        "left",
    )
    matched = matched.selectExpr(
        "sql_time", "coalesce(preceding, opening, recent) AS parent_ecid"
    )
    return matched.filter(all_not_null("parent_ecid"))


def tuning_evidence(dataset: DataFrame, records: DataFrame) -> DataFrame:
    """Return each negative vote with its request, the family's next record and that record's SQL.

    ``agrees`` indicates whether the SQL traced by id equals the SQL matched by time.
    """
    vote_columns = ("feedback_ecid", "datamodel_name", "utterance", "feedback_time")
    negative_rows = dataset.filter(is_negative()).select(*vote_columns, "lsql")
    negative_votes = materialize(
        _with_parent_ecid(
            negative_rows, classified_votes(records).filter(is_negative())
        )
    )
    log = records.filter(all_not_null("ecid", "event_time")).withColumn(
        "family", family("ecid")
    )
    family_records = build_key_filter(negative_votes.select("family"))(log)
    events = first_per_key(
        family_records, ["ecid", "event_time"], [F.asc_nulls_last("message")]
    )
    traced_lsql = F.when(is_sql_line(), extract_lsql("message")).alias("traced_lsql")
    events = materialize(events.select("family", "event_time", "ecid", traced_lsql))

    # The next record is the first one at the request's timestamp. If that is the request itself,
    # use the first subsequent record with a different ecid.
    order_by = ["event_time", "ecid"]
    lead_columns = ["ecid", "traced_lsql"]
    steps = number_rows(events, ["family"], order_by, "step", lead_columns)
    next_ecid_differs = F.col("next_ecid") != F.col("ecid")
    requests = steps.groupBy("family", F.col("ecid").alias("parent_ecid")).agg(
        F.min("event_time").alias("event_time"),
        F.min(
            F.when(next_ecid_differs, F.struct("step", "next_ecid", "next_traced_lsql"))
        ).alias("after"),
    )
    join_keys = ["family", "event_time"]
    matched = null_safe_join(
        negative_votes, requests.drop("family"), ["parent_ecid"], "left"
    )
    matched = null_safe_join(
        matched, first_per_key(events, join_keys, ["ecid"]), join_keys, "left"
    )
    return matched.selectExpr(
        *vote_columns,
        "parent_ecid",
        "event_time AS asked_time",
        "IF(ecid = parent_ecid, after.next_ecid, ecid) AS next_ecid",
        "IF(ecid = parent_ecid, after.next_traced_lsql, traced_lsql) AS traced_lsql",
        "IF(ecid = parent_ecid, after.next_traced_lsql, traced_lsql) = lsql AS agrees",
    )


def shared_user_ids(records: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Return the user ids that occur in multiple tenants, with their vote counts.

    Votes are joined to SQL on user id alone, so they can match another tenant's SQL.
    ``n_crossed`` counts these cross-tenant matches.
    """
    tenant_count = F.count_distinct("tenant_id").alias("n_tenants")
    users = records.filter(all_not_null("user_id")).groupBy("user_id").agg(tenant_count)
    shared_users = materialize(users.filter("n_tenants > 1"))
    shared_user_records = build_key_filter(shared_users.select("user_id"))(records)
    required_columns = [
        "user_id",
        "tenant_id",
        F.col("event_time").alias("feedback_time"),
    ]
    votes = materialize(
        deduplicate_records(shared_user_records.filter(is_vote()), required_columns)
    )
    sql_lines = shared_user_records.filter(is_sql_line()).selectExpr(
        "user_id", "event_time AS sql_time", "message", "tenant_id AS sql_tenant_id"
    )
    is_cross_tenant = F.col("tenant_id") != F.col("sql_tenant_id")
    counts = (
        asof_join(
            votes, sql_lines, "user_id", "feedback_time", "sql_time", tolerance=lookback
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_votes"),
            F.count_if(is_cross_tenant).alias("n_crossed"),
        )
    )
    return shared_users.join(counts, "user_id", "left").fillna(0)


def requests_with_lsql(records: DataFrame) -> DataFrame:
    """Join every request, voted on or not, to the first subsequent SQL line in its id family."""
    requests = records.filter(is_request()).select(
        F.col("ecid").alias("request_ecid"),
        "user_id",
        "datamodel_name",
        "utterance",
        F.col("event_time").alias("request_time"),
        family("ecid").alias("family"),
    )
    sql_lines = sql_request_lines(records).select(
        family("ecid").alias("family"),
        F.col("event_time").alias("sql_time"),
        "lsql",
        F.isnull("lsql_hash").alias("lacks_hash"),
        "lsql_hash",
    )
    matched = asof_join(
        requests,
        sql_lines,
        "family",
        "request_time",
        "sql_time",
        direction="forward",
        on_tie=F.min,
    )
    return matched.drop("family", "lacks_hash")


def trace_negative_feedback(records: DataFrame) -> DataFrame:
    """For each negative vote, return the records in its request's id family, numbered by time.

    Each record includes the next message. A family is sorted only once, regardless of how many
    votes reference it.
    """
    negative_votes = materialize(
        classified_votes(records)
        .filter(is_negative() & all_not_null("parent_ecid"))
        .select("feedback_ecid", family("parent_ecid").alias("family_id"))
        .distinct()
    )
    log = records.select(
        family("ecid").alias("family_id"), "event_time", "ecid", "message", "doc_id"
    )
    family_records = null_safe_join(
        log, negative_votes.select("family_id").distinct(), ["family_id"], "left_semi"
    )
    order_by = [
        F.asc_nulls_last(name) for name in ("event_time", "ecid", "message", "doc_id")
    ]
    steps = materialize(
        number_rows(
            family_records, ["family_id"], order_by, "step", look_ahead=["message"]
        )
    )
    return salted_join(negative_votes, steps, ["family_id"]).select(
        "feedback_ecid",
        "family_id",
        F.col("step").cast("int"),
        "ecid",
        "event_time",
        "message",
        "next_message",
    )


def messages_behind_votes(records: DataFrame) -> DataFrame:
    """Count the negatively and positively rated id families containing each error or other message.

    Messages are grouped by prefix: the text before the first colon or newline, with digits masked.
    """
    family_sentiment = (
        classified_votes(records)
        .groupBy(family("parent_ecid").alias("family"))
        .agg(
            F.bool_or(is_negative()).alias("disliked"),
            F.bool_or(is_positive()).alias("liked"),
        )
    )
    message_prefix = F.regexp_replace(
        F.regexp_extract("message", r"\A[^\n:]*", 0), "[0-9]+", "#"
    )
    messages = (
        records.filter(
            all_not_null("message", "ecid")
            & ~is_vote()
            & ~is_request()
            & ~is_sql_line()
        )
        .select(family("ecid").alias("family"), message_prefix.alias("message_head"))
        .distinct()
    )
    return (
        null_safe_join(messages, family_sentiment, ["family"])
        .groupBy("message_head")
        .agg(
            F.count_if("disliked").alias("n_disliked"),
            F.count_if("liked").alias("n_liked"),
        )
        .filter("n_disliked > 0")
    )

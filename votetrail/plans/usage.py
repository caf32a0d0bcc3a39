"""Assistant usage metrics: funnels, latency, sessions, retries and retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votetrail.functions.columns import all_not_null
from votetrail.functions.records import family, is_request, is_sql_line, is_vote
from votetrail.functions.sentiment import NEGATIVE, POSITIVE, is_negative, sentiment
from votetrail.functions.times import (
    MICROS_PER_SECOND,
    day_of,
    interval,
    micros_between,
    time_bucket_index,
    week_of,
)
from votetrail.operators.asof import asof_matches
from votetrail.operators.graphs import find_roots
from votetrail.operators.joins import null_safe_join
from votetrail.operators.quantiles import exact_percentiles, histogram
from votetrail.plans.datasets import classified_votes, deduplicate_records
from votetrail.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=30)
RETRY_WINDOW = timedelta(minutes=10)
SKETCH_PRECISION_BITS = 14
DAYS_PER_WEEK = 7


def _first_request() -> Column:
    """Aggregate to the earliest request's ``event_time`` and ``datamodel_name``, nulls last."""
    sort_key = F.struct(
        F.isnull("event_time"),
        "event_time",
        F.isnull("datamodel_name"),
        "datamodel_name",
    )
    return F.min(F.when(is_request(), sort_key)).alias("request")


def request_funnel(records: DataFrame) -> DataFrame:
    """Per data model, count the id families with a request that reach SQL, a vote and a negative vote.

    Votes are also keyed by their parent's family, so a single aggregation replaces a join.
    """
    record_entry = F.struct(
        F.when(is_request() | is_sql_line(), family("ecid")).alias("family"),
        is_sql_line().alias("with_sql"),
        F.lit(None).alias("verdict"),
    )
    vote_entry = F.struct(
        F.when(is_vote(), family("parent_ecid")).alias("family"),
        F.lit(False).alias("with_sql"),
        sentiment().alias("verdict"),
    )
    families = (
        records.select("*", F.inline(F.array(record_entry, vote_entry)))
        .filter(all_not_null("family"))
        .groupBy("family")
        .agg(
            _first_request(),
            F.bool_or("with_sql").alias("with_sql"),
            F.bool_or(F.col("verdict") == NEGATIVE).alias("disliked"),
        )
    )
    return (
        families.filter(all_not_null("request"))
        .groupBy(F.col("request.datamodel_name").alias("datamodel_name"))
        .agg(
            F.count("*").alias("n_asked"),
            F.count_if("with_sql").alias("n_with_sql"),
            F.count("disliked").alias("n_voted"),
            F.count_if("disliked").alias("n_disliked"),
        )
    )


def sql_generation_latency(records: DataFrame) -> DataFrame:
    """Summarize SQL generation latency per data model, in seconds.

    Latency is measured from an id family's first request to its first subsequent SQL line.
    """
    valid_records = records.filter(all_not_null("ecid", "event_time")).withColumn(
        "family", family("ecid")
    )
    requests = (
        valid_records.filter(is_request()).groupBy("family").agg(_first_request())
    )
    sql_lines = valid_records.filter(is_sql_line()).select("family", "event_time")
    latencies = (
        null_safe_join(sql_lines, requests, ["family"])
        .withColumn("latency", micros_between("request.event_time", "event_time"))
        .filter("latency >= 0")
        .groupBy("family", F.col("request.datamodel_name").alias("datamodel_name"))
        .agg(F.min("latency").alias("latency"))
    )
    keys = ["datamodel_name"]
    counts = histogram(latencies, keys, "latency")
    totals = counts.groupBy(*keys).agg(
        F.sum("n").alias("n_answers"),
        F.expr("sum(n * double(latency)) / sum(n) AS mean"),
    )
    percentiles = exact_percentiles(counts, keys, "latency", {"median": 50, "p95": 95})
    stats_in_seconds = (
        (F.col(name) / MICROS_PER_SECOND).alias(f"{name}_seconds")
        for name in ("mean", "median", "p95")
    )
    return null_safe_join(totals, percentiles, keys).select(
        *keys, "n_answers", *stats_in_seconds
    )


def _activity_flags() -> list[Column]:
    return [is_request().alias("is_request"), sentiment().alias("verdict")]


def _activity_counts() -> list[Column]:
    return [
        F.count_if("is_request").alias("n_requests"),
        F.count("verdict").alias("n_votes"),
        F.count_if(F.col("verdict") == NEGATIVE).alias("n_negative"),
    ]


def _activity_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_requests", "n_votes", "n_negative")]


def user_sessions(records: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's records, splitting on inactivity longer than ``gap``.

    ``gave_up`` flags sessions with a negative vote and no later request or positive vote.

    A time bucket of width ``gap`` cannot contain a session boundary, so records are pre-aggregated
    per user and bucket. Only those aggregates are sorted, even for a continuously active account.
    """
    event_time = F.col("event_time")
    vote_sentiment = F.col("verdict")
    valid_records = records.filter(all_not_null("user_id", "event_time"))
    buckets = (
        deduplicate_records(
            valid_records, ["user_id", "event_time", *_activity_flags()]
        )
        .groupBy("user_id", time_bucket_index(event_time, gap).alias("slot"))
        .agg(
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
            F.count("*").alias("n_records"),
            *_activity_counts(),
            F.max(F.when(vote_sentiment == NEGATIVE, event_time)).alias("complained"),
            F.max(
                F.when(F.col("is_request") | (vote_sentiment == POSITIVE), event_time)
            ).alias("carried_on"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_new_session = F.col("first_time") > F.lag("last_time").over(
        user_window
    ) + interval(gap)
    is_abandoned = F.coalesce(
        F.max("complained") >= F.max("carried_on"), all_not_null(F.max("complained"))
    )
    return (
        buckets.withColumn("after_pause", is_new_session)
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            F.sum("n_records").alias("n_records"),
            *_activity_totals(),
            is_abandoned.alias("gave_up"),
        )
        .drop("session")
    )


def retry_after_negative(
    dataset: DataFrame, records: DataFrame, within: timedelta = RETRY_WINDOW
) -> DataFrame:
    """Join each negative vote to the user's next request and the sentiment of their next vote."""
    vote_columns = ["feedback_ecid", "user_id", "feedback_time", "utterance"]
    valid_votes = dataset.filter(all_not_null("user_id", "feedback_time"))
    votes = materialize(valid_votes.select(*vote_columns, "feedback_category"))
    negative_votes = votes.filter(is_negative()).select(*vote_columns)
    candidates_by_time_column = {
        "retry_time": records.filter(is_request()).selectExpr(
            "user_id", "event_time AS retry_time", "utterance AS retry_utterance"
        ),
        "next_vote_time": votes.selectExpr(
            "user_id",
            "feedback_time AS next_vote_time",
            "feedback_category AS next_sentiment",
        ),
    }
    asof_options = {
        "direction": "forward",
        "tolerance": within,
        "strict": True,
        "on_tie": F.min,
    }
    enriched = negative_votes
    for time_column, candidates in candidates_by_time_column.items():
        matches = asof_matches(
            negative_votes,
            candidates,
            "user_id",
            "feedback_time",
            time_column,
            **asof_options,
        )
        enriched = null_safe_join(
            enriched, matches, ["feedback_time", "user_id"], "left"
        )
    return enriched.drop("next_vote_time")


def user_retention_cohorts(dataset: DataFrame, records: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts based on the week and sentiment of a user's first vote."""
    first_vote = F.min(F.struct("feedback_time", "feedback_category"))
    voters = (
        dataset.filter(all_not_null("user_id", "feedback_time"))
        .groupBy("user_id")
        .agg(
            week_of(first_vote["feedback_time"]).alias("cohort_week"),
            first_vote["feedback_category"].alias("first_sentiment"),
        )
    )
    active_weeks = records.select(
        "user_id", week_of("event_time").alias("week")
    ).distinct()
    cohort_keys = ["cohort_week", "first_sentiment"]
    weeks_later = (F.datediff("week", "cohort_week") / DAYS_PER_WEEK).cast("int")
    counts = (
        active_weeks.join(voters, "user_id")
        .filter("week >= cohort_week")
        .groupBy(*cohort_keys, weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("n_active"))
    )
    # The first vote is itself a record, so the whole cohort is active in its first week.
    cohort_size = F.max("n_active").over(Window.partitionBy(*cohort_keys))
    rate = (F.col("n_active") / cohort_size).alias("retention_rate")
    return counts.select(
        *cohort_keys, "weeks_later", cohort_size.alias("cohort_size"), "n_active", rate
    )


def tenant_scorecard(records: DataFrame) -> DataFrame:
    """Count requests, votes, users and voters per compartment, per tenant and overall."""
    group_keys = ["tenant_id", "compartment_id"]
    user_activity = (
        deduplicate_records(records, [*group_keys, "user_id", *_activity_flags()])
        .groupBy(*group_keys, "user_id")
        .agg(*_activity_counts())
    )
    activity_by_grain = user_activity.withColumn(
        "grain", F.explode(F.lit(["compartment", "tenant", "all"]))
    ).withColumns(
        {
            "tenant_id": F.expr("IF(grain = 'all', NULL, tenant_id)"),
            "compartment_id": F.expr("IF(grain = 'compartment', compartment_id, NULL)"),
        }
    )
    # Unlike a rollup, this produces the grand total row even for an empty log.
    zero_totals = (
        user_activity.limit(0)
        .agg(F.lit("all").alias("grain"), *_activity_totals())
        .fillna(0)
    )
    return (
        activity_by_grain.unionByName(zero_totals, allowMissingColumns=True)
        .groupBy("grain", *group_keys, "user_id")
        .agg(*_activity_totals())
        .groupBy("grain", *group_keys)
        .agg(
            *_activity_totals(),
            F.count("user_id").alias("n_users"),
            F.count_if(all_not_null("user_id") & (F.col("n_votes") > 0)).alias(
                "n_voters"
            ),
        )
    )


def daily_user_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of user ids per data model and day, each at most about 8 KB."""
    return (
        records.filter(all_not_null("user_id", "datamodel_name", "event_time"))
        .groupBy("datamodel_name", day_of("event_time").alias("active_day"))
        .agg(F.hll_sketch_agg("user_id", SKETCH_PRECISION_BITS).alias("sketch"))
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day active users from :func:`daily_user_sketches`.

    Estimates are accurate to about 1%.
    """
    days_back = F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
    daily_estimate = F.when(F.col("days_back") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("days_back", days_back)
        .groupBy(
            "datamodel_name", F.date_add("active_day", "days_back").alias("active_day")
        )
        .agg(
            F.max(daily_estimate).alias("daily_users"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_users"),
        )
        .filter(all_not_null("daily_users"))
    )


def conversation_threads(records: DataFrame) -> DataFrame:
    """Return the conversation root and depth for each id family that contains a request.

    Both are null if the chain of parent references reaches a cycle.
    """
    edges = records.filter(is_request() & all_not_null("ecid")).select(
        family("ecid").alias("node"), family("parent_ecid").alias("parent")
    )
    request_families = edges.selectExpr(
        "node AS parent", "true AS was_asked"
    ).distinct()
    parents = materialize(
        null_safe_join(edges, request_families, ["parent"], "left")
        .groupBy("node")
        .agg(
            F.expr("min(parent) FILTER (WHERE was_asked AND parent != node) AS parent")
        )
    )
    negative_families = (
        classified_votes(records)
        .filter(is_negative())
        .select(family("parent_ecid").alias("node"), F.lit(True).alias("disliked"))
        .distinct()
    )
    threads = parents.join(find_roots(parents), "node", "left").join(
        negative_families, "node", "left"
    )
    return threads.selectExpr(
        "node AS family_id",
        "root AS root_family",
        "depth",
        "disliked IS NOT NULL AS disliked",
    )

"""The three core datasets used by all downstream plans.

``log_details``         one typed row per landed JSON object
``feedback_analysis``   each vote joined to every record in its request's id family
``feedback_with_lsql``  one row per vote id, with the SQL that the vote refers to
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votetrail.functions.columns import ColumnOrName, all_not_null, row_digest
from votetrail.functions.lsql import (
    MAX_LSQL_CHARS,
    extract_lsql,
    extract_lsql_hash,
    extract_full_lsql,
)
from votetrail.functions.records import ECID_PREFIX_LENGTH, family, is_sql_line, is_vote
from votetrail.functions.sentiment import sentiment
from votetrail.functions.times import elapsed_seconds, parse_event_time
from votetrail.operators.asof import asof_matches
from votetrail.operators.joins import null_safe_join, build_key_filter, prefix_join
from votetrail.operators.json_fields import JSON_COLUMN, extract_fields
from votetrail.operators.ranking import first_per_key
from votetrail.sources.scratch import materialize_with_metrics

LOOKBACK = timedelta(minutes=10)

# Maps each column of the flattened log to its path in a JSON log record.
RECORD_PATHS = {
    "tenant_id": "cloud.tenantid",
    "compartment_id": "cloud.compartmentid",
    "category": "data.category",
    "message": "data.message",
    "feedback": "data.additionalDetails.feedback",
    "feedback_category": "data.additionalDetails.feedbackCategory",
    "feedback_details": "data.additionalDetails.feedbackDetails",
    "utterance": "data.additionalDetails.utterance",
    "datamodel_name": "data.additionalDetails.datamodelName",
    "user_id": "data.additionalDetails.userId",
    "ecid": "data.ecid",
    "parent_ecid": "data.additionalDetails.parentEcid",
    "event_time": "time",
}
RECORD_COLUMNS = tuple(RECORD_PATHS)

_VOTE_ONLY_COLUMNS = (
    "feedback",
    "feedback_category",
    "feedback_details",
    "utterance",
    "datamodel_name",
    "parent_ecid",
)
EVIDENCE_COLUMNS = ("ecid", "event_time", "user_id", "message", *_VOTE_ONLY_COLUMNS)

# Vote attributes, excluding the correlation ids and the timestamp.
_VOTE_COLUMNS = (
    "user_id",
    "utterance",
    "feedback",
    "feedback_category",
    "feedback_reason",
    "feedback_details",
    "datamodel_name",
)
_SQL_LINE_KEY = ("sql_time", "user_id")
_VOTE_TIME_KEY = ("feedback_time", "user_id")
DATASET_COLUMNS = (
    *_VOTE_COLUMNS,
    "elapsed_time",
    "request_time",
    "feedback_time",
    "lsql",
    "lsql_hash",
)


def parse_records(
    raw: DataFrame,
    columns: Sequence[str] = RECORD_COLUMNS,
    paths: Mapping[str, str] = RECORD_PATHS,
) -> DataFrame:
    """Add the parsed log columns to every line. They are valid only where ``is_record`` is true."""
    fields = extract_fields(raw, {name: paths[name] for name in columns})
    if "event_time" in columns:
        return fields.withColumn("event_time", parse_event_time("event_time"))
    return fields


def log_records(
    raw: DataFrame,
    columns: Sequence[str] = RECORD_COLUMNS,
    keep: Sequence[str] = ("doc_id",),
    paths: Mapping[str, str] = RECORD_PATHS,
) -> DataFrame:
    """Drop malformed lines and return the raw columns in ``keep``, then the parsed ``columns``."""
    return (
        parse_records(raw, columns, paths).filter("is_record").select(*keep, *columns)
    )


def log_details(
    raw: DataFrame,
    payload_col: str = "json_document",
    paths: Mapping[str, str] = RECORD_PATHS,
) -> DataFrame:
    """Return the thirteen typed columns for every line that is a single JSON object.

    Override ``payload_col`` and ``paths`` for a table or service with a different schema.
    """
    parsed = parse_records(
        raw.select(F.col(payload_col).alias(JSON_COLUMN)), paths=paths
    )
    return parsed.filter("is_record").select(*RECORD_COLUMNS)


def deduplicate_records(
    records: DataFrame, columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Select ``columns``, deduplicating records that are identical in all thirteen log columns."""
    hashed = records.select(*columns, row_digest(*RECORD_COLUMNS).alias("_identity"))
    return hashed.distinct().drop("_identity")


def feedback_events(records: DataFrame) -> DataFrame:
    """Return the votes, with their timestamp and id renamed to avoid collisions in joins."""
    votes = records.filter(is_vote()).drop("category", "message")
    return votes.withColumnsRenamed(
        {"event_time": "feedback_time", "ecid": "feedback_ecid"}
    )


def classify_sentiment(votes: DataFrame) -> DataFrame:
    """Put the sentiment in ``feedback_category`` and move the raw code to ``feedback_reason``."""
    return votes.withColumns(
        {
            "feedback_category": sentiment(),
            "feedback_reason": F.col("feedback_category"),
        }
    )


def classified_votes(records: DataFrame) -> DataFrame:
    """Return every vote record with its sentiment, including duplicates."""
    return classify_sentiment(feedback_events(records))


def sql_messages(records: DataFrame) -> DataFrame:
    """Return the SQL lines to match with votes: ``user_id``, ``sql_time`` and ``sql_message``."""
    return records.filter(is_sql_line()).select(
        "user_id",
        F.col("event_time").alias("sql_time"),
        F.col("message").alias("sql_message"),
    )


def sql_request_lines(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract the statement and hash from every SQL line, whether or not it has a vote."""
    return records.filter(is_sql_line()).select(
        *keep,
        "user_id",
        "ecid",
        "event_time",
        extract_lsql("message").alias("lsql"),
        extract_lsql_hash("message").alias("lsql_hash"),
    )


def feedback_analysis(records: DataFrame) -> DataFrame:
    """Join each vote to every record in its request's id family and add the elapsed time.

    A vote appears once per matching record, so count votes on :func:`feedback_with_lsql` instead.
    """
    votes = classified_votes(records)
    # Document ids are not in the output, but let the salted join spread duplicates across tasks.
    request_records = records.selectExpr(
        "doc_id AS request_doc_id", "event_time AS request_time", "ecid AS request_ecid"
    )
    return prefix_join(
        votes, request_records, "parent_ecid", "request_ecid", ECID_PREFIX_LENGTH
    ).select(
        "user_id",
        "utterance",
        "datamodel_name",
        "feedback",
        "feedback_category",
        "feedback_reason",
        "feedback_details",
        "feedback_time",
        "feedback_ecid",
        "parent_ecid",
        "request_time",
        "request_ecid",
        elapsed_seconds("request_time", "feedback_time").alias("elapsed_time"),
    )


def mask_unused_values(records: DataFrame) -> DataFrame:
    """Null out the values that :func:`build_vote_dataset` does not use, to reduce storage."""
    is_vote_row, is_sql_row = is_vote(), is_sql_line()
    return records.select(
        "ecid",
        "event_time",
        F.when(is_vote_row | is_sql_row, F.col("user_id")).alias("user_id"),
        F.when(is_sql_row, F.col("message")).alias("message"),
        *(F.when(is_vote_row, F.col(name)).alias(name) for name in _VOTE_ONLY_COLUMNS),
    )


def deduplicate_votes(votes: DataFrame) -> DataFrame:
    """Deduplicate redelivered votes so that they do not inflate downstream joins."""
    return votes.select(
        "feedback_ecid", "parent_ecid", "feedback_time", *_VOTE_COLUMNS
    ).distinct()


def get_family_start_times(records: DataFrame) -> DataFrame:
    """Return the earliest event time of each id ``family`` as its ``request_time``."""
    families = records.filter(F.isnotnull("ecid")).groupBy(
        family("ecid").alias("family")
    )
    return families.agg(F.min("event_time").alias("request_time"))


def with_request_time(votes: DataFrame, start_times: DataFrame) -> DataFrame:
    """Join each vote to its parent family's request time from :func:`get_family_start_times`."""
    keyed = votes.withColumn("family", family("parent_ecid"))
    return null_safe_join(keyed, start_times, ["family"], "left").drop("family")


def find_latest_sql(
    votes: DataFrame, sql_lines: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Find the latest SQL line within ``lookback`` for each ``user_id`` and ``feedback_time``.

    Uses an as-of join because the correlation ids of votes and SQL lines often differ.
    """
    return asof_matches(
        votes, sql_lines, "user_id", "feedback_time", "sql_time", tolerance=lookback
    )


def latest_per_feedback(
    votes: DataFrame,
    sql_lines: DataFrame,
    lookback: timedelta = LOOKBACK,
    vote_times: DataFrame | None = None,
) -> DataFrame:
    """Match votes using :func:`find_latest_sql` and keep the row with the latest SQL per vote id.

    Null vote ids form a single group. Ties are broken on every output column, so the result is
    independent of input order. Matching uses only user ids and timestamps; the SQL text is joined
    afterwards. Pass ``vote_times`` if a cheaper source of the votes' user ids and timestamps is
    available.
    """
    sql_texts = sql_lines.groupBy(*_SQL_LINE_KEY).agg(
        F.max("sql_message").alias("sql_message")
    )
    sql_times = _find_sql_times(
        votes if vote_times is None else vote_times, sql_lines, lookback
    )
    # A sort-merge join reuses the aggregate's shuffle. The fan-out per SQL line is bounded by the
    # number of distinct timestamps in the lookback window.
    sql_matches = sql_times.join(sql_texts.hint("merge"), list(_SQL_LINE_KEY))
    votes_with_sql = null_safe_join(votes, sql_matches, _VOTE_TIME_KEY, "left")
    return first_per_key(
        votes_with_sql,
        ["feedback_ecid"],
        _deduplication_order("sql_time", "sql_message"),
    )


def _find_sql_times(
    votes: DataFrame, sql_lines: DataFrame, lookback: timedelta
) -> DataFrame:
    return find_latest_sql(votes, sql_lines.select(*_SQL_LINE_KEY), lookback)


def _deduplication_order(*sql_columns: str) -> list[Column]:
    descending = map(F.desc_nulls_last, (*sql_columns, "feedback_time"))
    return [*descending, *map(F.asc_nulls_last, ("request_time", *_VOTE_COLUMNS))]


def select_dataset_columns(votes: DataFrame) -> DataFrame:
    """Select the dataset columns from :func:`latest_per_feedback` output, with the full ``lsql``."""
    derived = {
        "elapsed_time": elapsed_seconds("request_time", "feedback_time"),
        "lsql": extract_full_lsql("sql_message"),
        "lsql_hash": extract_lsql_hash("sql_message"),
    }
    return votes.withColumns(derived).select("feedback_ecid", *DATASET_COLUMNS)


def truncate_lsql(dataset: DataFrame) -> DataFrame:
    """Truncate long SQL statements for the analyst-facing dataset."""
    return dataset.withColumn("lsql", F.substring("lsql", 1, MAX_LSQL_CHARS))


def build_vote_dataset(
    records: DataFrame, lookback: timedelta = LOOKBACK, whole_sql: bool = False
) -> DataFrame:
    """:func:`feedback_with_lsql` with the vote id ``feedback_ecid`` in front.

    Each vote looks up one request time and one SQL line; it is never paired with all candidates.
    Plans that read what a statement does ask for the ``whole_sql``.
    """
    votes = build_votes_with_request_time(records)
    sql_lines = sql_messages(records)
    dataset = select_dataset_columns(
        latest_per_feedback(votes, sql_lines, lookback, feedback_events(records))
    )
    return dataset if whole_sql else truncate_lsql(dataset)


def build_votes_without_sql(
    records: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return :func:`build_vote_dataset` rows without ``lsql`` and ``lsql_hash``, for count reports.

    The SQL text is needed only as a tiebreaker when different users share a vote id and have SQL
    with the same timestamp, so it is read only for those votes.
    """
    sql_lines = sql_messages(records)
    sql_times = _find_sql_times(feedback_events(records), sql_lines, lookback)
    vote_window = Window.partitionBy("feedback_ecid")
    recency_order = map(
        F.desc_nulls_last, ("sql_time", F.coalesce("sql_time", "feedback_time"))
    )
    has_multiple_users = F.min("user_id").over(vote_window) != F.max("user_id").over(
        vote_window
    )
    candidates = (
        null_safe_join(
            build_votes_with_request_time(records), sql_times, _VOTE_TIME_KEY, "left"
        )
        .withColumn("_age", F.rank().over(vote_window.orderBy(*recency_order)))
        .filter("_age = 1")
        .withColumn("_tied", has_multiple_users & all_not_null("sql_time"))
        .withColumn(
            "_place", F.row_number().over(vote_window.orderBy(*_deduplication_order()))
        )
        .filter("_tied OR _place = 1")
    )
    latest, metrics = materialize_with_metrics(candidates, tied=F.count_if("_tied"))
    if metrics["tied"]:
        tied_votes = latest.filter("_tied")
        tied_sql_lines = build_key_filter(tied_votes.select(*_SQL_LINE_KEY))(sql_lines)
        resolved = latest_per_feedback(
            tied_votes.drop("sql_time"), tied_sql_lines, lookback
        )
        latest = latest.filter("_tied IS NOT TRUE").unionByName(
            resolved.drop("sql_message")
        )
    dataset = latest.withColumn(
        "elapsed_time", elapsed_seconds("request_time", "feedback_time")
    )
    return dataset.select("feedback_ecid", *DATASET_COLUMNS[:-2])


def build_votes_with_request_time(records: DataFrame) -> DataFrame:
    """Return the deduplicated votes with their sentiment and request time."""
    return with_request_time(
        deduplicate_votes(classified_votes(records)), get_family_start_times(records)
    )


def feedback_with_lsql(records: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Return each vote with its utterance, sentiment and the latest SQL generated for that user."""
    return build_vote_dataset(records, lookback).drop("feedback_ecid")


def register_views(records: DataFrame, dataset: DataFrame | None = None) -> None:
    """Register the three datasets as temporary views in the session.

    Pass ``dataset`` to reuse a materialized :func:`build_vote_dataset` result for these records.
    """
    if dataset is None:
        dataset = build_vote_dataset(records)
    records.select(*RECORD_COLUMNS).createOrReplaceTempView("log_details")
    feedback_analysis(records).createOrReplaceTempView("feedback_analysis")
    dataset.select(*DATASET_COLUMNS).createOrReplaceTempView("feedback_with_lsql")

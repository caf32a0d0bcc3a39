"""Jobs that match votes and requests to their SQL and related log messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votetrail.jobs.common import SQL_LINE_MARKERS, VOTE_MARKERS, materialize_records
from votetrail.plans import matching
from votetrail.plans.datasets import EVIDENCE_COLUMNS, build_vote_dataset

_TIMELINE_COLUMNS = ("user_id", "ecid", "event_time", "message", "feedback")
_FEEDBACK_COLUMNS = ("ecid", "parent_ecid", "message", "feedback", "feedback_category")


def vote_sql_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vote to all of the same user's SQL lines from the preceding ten minutes."""
    records = materialize_records(
        spark, data_dir, _TIMELINE_COLUMNS, VOTE_MARKERS + SQL_LINE_MARKERS
    )
    return matching.vote_sql_candidates(records)


def id_vs_time_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-tenant agreement between matching votes to SQL by ECID family and by time."""
    return matching.id_vs_time_match(
        materialize_records(spark, data_dir, holding=VOTE_MARKERS + SQL_LINE_MARKERS)
    )


def lookback_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the votes matched to SQL for different lookback window sizes."""
    records = materialize_records(
        spark, data_dir, _TIMELINE_COLUMNS, VOTE_MARKERS + SQL_LINE_MARKERS
    )
    return matching.lookback_sensitivity(records)


def missing_sql_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify why votes lack SQL: missing user or time, late vote, clock skew or no answer."""
    records = materialize_records(spark, data_dir, EVIDENCE_COLUMNS)
    return matching.missing_sql_causes(build_vote_dataset(records), records)


def shared_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs shared across tenants and count votes matched to another tenant's SQL."""
    return matching.shared_user_ids(materialize_records(spark, data_dir))


def requests_with_lsql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every request, with or without a vote, to the next SQL line in its ECID family."""
    columns = [*_TIMELINE_COLUMNS, "utterance", "datamodel_name"]
    return matching.requests_with_lsql(materialize_records(spark, data_dir, columns))


def trace_negative_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each negative vote's ECID family in event-time order; the SQL follows the request."""
    columns = [*_FEEDBACK_COLUMNS, "event_time"]
    return matching.trace_negative_feedback(
        materialize_records(spark, data_dir, columns)
    )


def messages_behind_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors and other log messages associated with negative and positive votes."""
    return matching.messages_behind_votes(
        materialize_records(spark, data_dir, [*_FEEDBACK_COLUMNS, "utterance"])
    )

"""Usage reports for the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votetrail.jobs.common import (
    MODEL_USAGE_MARKERS,
    REQUEST_MARKERS,
    VOTE_MARKERS,
    read_records,
    materialize_records,
    resolve_work_dir,
)
from votetrail.plans import usage
from votetrail.plans.datasets import EVIDENCE_COLUMNS, build_vote_dataset
from votetrail.sources.table import StoredTable

_REQUEST_COLUMNS = ("ecid", "utterance", "feedback")


def request_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request funnel per data model: prompt, generated SQL, vote and downvote."""
    return usage.request_funnel(read_records(spark, data_dir, EVIDENCE_COLUMNS))


def sql_generation_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the assistant's latency from prompt to first SQL log line."""
    columns = [*_REQUEST_COLUMNS, "event_time", "datamodel_name", "message"]
    return usage.sql_generation_latency(materialize_records(spark, data_dir, columns))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's activity and flag sessions that ended with a downvote."""
    return usage.user_sessions(read_records(spark, data_dir))


def retry_after_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how users rephrased a prompt after a downvote, and how they voted next."""
    records = materialize_records(spark, data_dir, EVIDENCE_COLUMNS)
    return usage.retry_after_negative(build_vote_dataset(records), records)


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cohort retention to see if users whose first vote was a downvote churn sooner."""
    records = materialize_records(spark, data_dir, EVIDENCE_COLUMNS)
    return usage.user_retention_cohorts(build_vote_dataset(records), records)


def tenant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up prompts, votes and users by compartment, by tenant and overall."""
    return usage.tenant_scorecard(read_records(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate daily and weekly active users per model from stored daily cardinality sketches."""
    records = read_records(
        spark,
        data_dir,
        ["user_id", "datamodel_name", "event_time"],
        MODEL_USAGE_MARKERS,
    )
    sketches = StoredTable(spark, f"{resolve_work_dir(spark, work_dir)}/user_sketches")
    sketches.replace(usage.daily_user_sketches(records))
    return usage.active_users(sketches.read())


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct conversation threads by linking follow-up prompts to their root prompt."""
    columns = [*_REQUEST_COLUMNS, "parent_ecid", "feedback_category"]
    return usage.conversation_threads(
        materialize_records(spark, data_dir, columns, REQUEST_MARKERS + VOTE_MARKERS)
    )

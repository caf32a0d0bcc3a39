"""Health checks and data quality audits for the raw table and the vote dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votetrail.functions.times import timestamp
from votetrail.jobs.common import (
    read_raw,
    read_vote_records,
    read_votes,
    materialize_vote_evidence,
    resolve_work_dir,
)
from votetrail.plans import health
from votetrail.plans.datasets import build_votes_without_sql
from votetrail.sources.inputs import read_cursor
from votetrail.sources.scratch import materialize
from votetrail.sources.table import StoredTable


def recent_feedback_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check data freshness by counting votes since one hour before the latest load."""
    as_of = timestamp(read_cursor(spark, data_dir))
    return health.recent_feedback_count(read_votes(spark, data_dir), as_of)


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes per sentiment. An ``unknown`` row indicates a data quality issue."""
    return health.sentiment_counts(read_votes(spark, data_dir))


def raw_log_count(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count ingested documents and write malformed lines to a quarantine table."""
    raw = read_raw(spark, data_dir)
    quarantine = StoredTable(spark, f"{resolve_work_dir(spark, work_dir)}/quarantine")
    quarantine.replace(health.rejected_lines(raw))
    return health.raw_log_count(raw, quarantine.read())


def record_quality_checks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the raw table's data quality issues to a findings table and count them per log."""
    check_results = materialize(health.check_records(read_raw(spark, data_dir)))
    findings = StoredTable(spark, f"{resolve_work_dir(spark, work_dir)}/findings")
    findings.replace(health.quality_findings(check_results))
    return health.quality_summary(check_results)


def json_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type with first-seen and last-seen times to detect schema drift."""
    return health.profile_json_paths(read_raw(spark, data_dir))


def sentiment_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how raw vote and reason values map to sentiments."""
    columns = ["feedback", "feedback_category", "user_id"]
    return health.sentiment_rule_audit(read_vote_records(spark, data_dir, columns))


def collapsed_votes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report votes that are deduplicated into one row because their ID is shared or missing."""
    return health.collapsed_votes_audit(read_vote_records(spark, data_dir))


def stale_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find votes that the dataset still counts although the user later changed their vote."""
    records = materialize_vote_evidence(spark, data_dir)
    return health.stale_votes(build_votes_without_sql(records), records)

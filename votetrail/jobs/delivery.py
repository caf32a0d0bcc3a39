"""Audits of log delivery from the service log through the bucket to the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votetrail.jobs.common import read_objects, read_raw
from votetrail.plans import delivery
from votetrail.plans.service_log import forwarded_logs
from votetrail.sources.bucket import filter_created_after, assign_load_order
from votetrail.sources.inputs import read_cursor, read_input


def list_new_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log files pending ingestion, oldest first."""
    return assign_load_order(
        filter_created_after(
            read_objects(spark, data_dir), read_cursor(spark, data_dir)
        )
    )


def reconcile_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were missed, partially loaded or loaded twice."""
    return delivery.reconcile_objects(
        read_objects(spark, data_dir),
        read_input(spark, data_dir, "raw_logs"),
        read_cursor(spark, data_dir),
    )


def capture_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upstream events missing from the raw table, per log and day."""
    return delivery.audit_capture_loss(
        read_input(spark, data_dir, "service_log"),
        forwarded_logs(read_input(spark, data_dir, "log_sources")),
        read_raw(spark, data_dir),
        read_cursor(spark, data_dir),
    )


def redelivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event redelivery frequency and delay per log."""
    return delivery.profile_redeliveries(read_input(spark, data_dir, "service_log"))


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag per log and day against the five-minute target."""
    return delivery.profile_ingest_lag(read_raw(spark, data_dir))


def log_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps longer than six hours for each log."""
    raw = read_input(spark, data_dir, "raw_logs")
    return delivery.find_ingest_gaps(raw, read_cursor(spark, data_dir))

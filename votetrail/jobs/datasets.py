"""Jobs that publish the three datasets as temp views and query them directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votetrail.jobs.common import (
    read_raw,
    read_sql_records,
    materialize_vote_evidence,
    materialize_records,
)
from votetrail.plans import datasets


def log_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw JSON into typed columns and register the ``log_details`` view."""
    datasets.log_details(read_raw(spark, data_dir)).createOrReplaceTempView(
        "log_details"
    )
    return spark.table("log_details")


def feedback_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join votes to their request's ECID family and register the ``feedback_analysis`` view."""
    columns = [name for name in datasets.EVIDENCE_COLUMNS if name != "message"]
    dataset = datasets.feedback_analysis(materialize_records(spark, data_dir, columns))
    dataset.createOrReplaceTempView("feedback_analysis")
    return spark.table("feedback_analysis")


def feedback_with_lsql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each vote its sentiment and SQL, and publish that as ``feedback_with_lsql``."""
    dataset = datasets.feedback_with_lsql(materialize_vote_evidence(spark, data_dir))
    dataset.createOrReplaceTempView("feedback_with_lsql")
    return spark.table("feedback_with_lsql")


def negative_feedback_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all three views and query the negative votes with their SQL statements."""
    datasets.register_views(materialize_records(spark, data_dir))
    return spark.sql(
        "SELECT * FROM feedback_with_lsql WHERE feedback_category = 'negative'"
    )


def sql_request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the statement and its hash from every SQL line, including those without a vote."""
    columns = ["user_id", "ecid", "event_time", "message"]
    return datasets.sql_request_lines(read_sql_records(spark, data_dir, columns))

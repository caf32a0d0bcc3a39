"""Streaming jobs that process the data added since their last run in the same ``work_dir``.

To run a job continuously, call ``start`` instead of ``run_once``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votetrail.jobs.common import resolve_work_dir
from votetrail.sources.inputs import stream_input
from votetrail.streaming.counts import HourlySentiment, NegativeBursts
from votetrail.streaming.deliveries import EventDeduplicator
from votetrail.streaming.feedback import FeedbackStore
from votetrail.streaming.flat_log import FlatLog
from votetrail.streaming.streaks import NegativeStreaks
from votetrail.streaming.unanswered import UnansweredRequests


def stream_log_details(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten newly ingested documents into a typed log table and quarantine malformed lines."""
    job = FlatLog(spark, f"{resolve_work_dir(spark, work_dir)}/flat_log")
    job.run_once(stream_input(spark, data_dir, "raw_logs"))
    return job.read()


def stream_first_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once service log into a table with one row per event."""
    job = EventDeduplicator(
        spark, f"{resolve_work_dir(spark, work_dir)}/first_deliveries"
    )
    job.run_once(stream_input(spark, data_dir, "service_log"))
    return job.read()


def stream_feedback_with_lsql(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the vote dataset from the service log, updating votes as needed."""
    job = FeedbackStore(spark, f"{resolve_work_dir(spark, work_dir)}/live_feedback")
    job.run_once(stream_input(spark, data_dir, "service_log"))
    return job.read()


def stream_sentiment_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain hourly vote counts and satisfaction rate per data model."""
    job = HourlySentiment(
        spark, f"{resolve_work_dir(spark, work_dir)}/hourly_sentiment"
    )
    job.run_once(stream_input(spark, data_dir, "service_log"))
    return job.read()


def stream_negative_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for one-hour sliding windows where a data model has mostly negative votes."""
    job = NegativeBursts(spark, f"{resolve_work_dir(spark, work_dir)}/negative_bursts")
    job.run_once(stream_input(spark, data_dir, "service_log"))
    return job.read()


def stream_negative_streaks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track consecutive negative votes per user to identify users who are losing trust."""
    job = NegativeStreaks(
        spark, f"{resolve_work_dir(spark, work_dir)}/negative_streaks"
    )
    job.run_once(stream_input(spark, data_dir, "service_log"))
    return job.read()


def stream_unanswered_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track requests that were not followed by SQL within one minute."""
    job = UnansweredRequests(
        spark, f"{resolve_work_dir(spark, work_dir)}/unanswered_requests"
    )
    job.run_once(stream_input(spark, data_dir, "service_log"))
    return job.read()

"""Ingest files from a monitored bucket into the raw table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from votetrail.plans.datasets import log_records, register_views
from votetrail.plans.health import build_install_report
from votetrail.sources.bucket import Bucket
from votetrail.sources.filesystem import Folder
from votetrail.sources.inputs import repartition_if_small
from votetrail.sources.raw_table import RawTable
from votetrail.sources.scratch import materialize, scratch_scope
from votetrail.streaming.runner import EVERY_MINUTE, get_running_job, start_periodic_job


def ingest_once(bucket: Bucket, raw_table: RawTable) -> None:
    """Load files that have not been ingested yet. The first call performs the backfill."""
    Folder(raw_table.spark, raw_table.path).create()
    with scratch_scope():
        raw_table.load_new_files(bucket)


def ingest_continuously(
    bucket: Bucket, raw_table: RawTable, every: timedelta = EVERY_MINUTE
) -> StreamingQuery:
    """Start or restart the periodic ingestion job. Progress is shared with one-off loads."""
    return start_periodic_job(
        raw_table.spark, lambda: ingest_once(bucket, raw_table), raw_table.path, every
    )


def is_ingesting(raw_table: RawTable) -> bool:
    """Return whether this session has an active ingestion job for the table."""
    return get_running_job(raw_table.spark, raw_table.path) is not None


def publish_datasets(raw_table: RawTable) -> None:
    """Parse the raw table's current rows and register the three datasets as views."""
    register_views(
        materialize(log_records(repartition_if_small(raw_table.read(), "doc_id")))
    )


def install(bucket: Bucket, raw_table: RawTable, as_of: Column) -> DataFrame:
    """Backfill, publish the datasets, and return their health report at ``as_of``. Idempotent."""
    ingest_once(bucket, raw_table)
    publish_datasets(raw_table)
    return verify_datasets(raw_table, as_of)


def verify_datasets(raw_table: RawTable, as_of: Column) -> DataFrame:
    """Return a health report for the raw table and the published dataset views."""
    read_view = raw_table.spark.table
    return build_install_report(
        raw_table.read(),
        read_view("log_details"),
        read_view("feedback_with_lsql"),
        as_of,
    )

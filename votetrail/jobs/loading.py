"""Jobs that archive the service log to the bucket and ingest it into the raw table."""

from __future__ import annotations

import logging
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from votetrail.functions.times import timestamp
from votetrail.jobs.common import (
    init_raw_table,
    archive_forwarded_logs,
    read_objects,
    restore_bucket,
    resolve_work_dir,
)
from votetrail.operators.json_fields import extract_json_paths
from votetrail.plans.datasets import RECORD_PATHS
from votetrail.plans.health import count_rows_per_user
from votetrail.sources.bucket import ASSISTANT_PREFIX, Bucket, read_log_files
from votetrail.sources.filesystem import Folder
from votetrail.sources.inputs import read_cursor, read_input, stream_input
from votetrail.sources.raw_table import RawTable
from votetrail.streaming import ingest
from votetrail.streaming.archive import Archiver, archive_folders, log_folder
from votetrail.streaming.feedback import FeedbackStore, refresh_continuously
from votetrail.streaming.runner import await_next_run

REPLAY_POLL = timedelta(milliseconds=500)
REPLAY_GROUPS = 3

_log = logging.getLogger(__name__)


def archive_service_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the diagnostic logs as JSON files, one folder per log, and read them back."""
    lines = read_log_files(
        archive_forwarded_logs(spark, data_dir, resolve_work_dir(spark, work_dir))
    )
    fields = ("tenant_id", "ecid", "user_id", "feedback", "message")
    paths = {
        "event_id": "id",
        "time_text": "time",
        **{name: RECORD_PATHS[name] for name in fields},
    }
    return extract_json_paths(lines, paths).select(
        log_folder("source_file").alias("folder"), *paths
    )


def backfill_raw_logs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill a new raw table with every line of the assistant's plain and gzip log files."""
    work_dir = resolve_work_dir(spark, work_dir)
    raw = RawTable(spark, f"{work_dir}/landed")
    ingest.ingest_once(restore_bucket(spark, data_dir, work_dir), raw)
    return raw.read().select("source_file", "json_document", "is_valid")


def ingest_new_objects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the files created after the cursor to the raw table, and count its rows per file.

    The load repeats until it finds no new files. Progress is persisted, so the rerun is a no-op.
    """
    raw = init_raw_table(spark, data_dir, resolve_work_dir(spark, work_dir))
    first_new_id = raw.next_doc_id()
    objects = read_objects(spark, data_dir)
    cursor = read_cursor(spark, data_dir)
    while raw.load_new_objects(objects, cursor):
        pass
    is_new = F.col("doc_id") >= first_new_id
    return (
        raw.read()
        .groupBy("source_file")
        .agg(
            F.count_if(~is_new).alias("n_before"),
            F.count_if(is_new).alias("n_added"),
            F.sum(F.length("json_document")).alias("n_chars"),
        )
    )


def ingest_continuously(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the bucket through streaming ingestion across a restart, and count rows per file.

    Newer files are delivered first, so the restarted query must pick up older, late-arriving files.
    """
    work_dir = resolve_work_dir(spark, work_dir)
    bucket = Bucket(spark, f"{work_dir}/bucket", ASSISTANT_PREFIX).create()
    raw = RawTable(spark, f"{work_dir}/landed")
    objects = read_input(spark, data_dir, "log_objects")
    is_newer = (
        F.col("created") > objects.agg(F.percentile_approx("created", 0.5)).scalar()
    )
    for batch in (objects.filter(is_newer), objects.filter(~is_newer)):
        bucket.write(batch)
        query = ingest.ingest_continuously(bucket, raw, every=REPLAY_POLL)
        try:
            await_next_run(query)
            _log.info(
                "caught up with %s; running: %s", raw.path, ingest.is_ingesting(raw)
            )
        finally:
            query.stop()
    return (
        raw.read()
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if("is_valid").alias("n_valid"),
            F.sum(F.length("json_document")).alias("n_chars"),
        )
    )


def install_and_verify(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    prefix: str = ASSISTANT_PREFIX,
) -> DataFrame:
    """Bootstrap the pipeline: backfill from the bucket, publish datasets and run health checks."""
    work_dir = resolve_work_dir(spark, work_dir)
    bucket = restore_bucket(spark, data_dir, work_dir, prefix)
    max_created = read_objects(spark, data_dir, prefix).agg(F.max("created")).first()[0]
    return ingest.install(
        bucket, RawTable(spark, f"{work_dir}/landed"), timestamp(max_created)
    )


def capture_to_dataset(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: archive the service log, ingest it and publish the datasets."""
    work_dir = resolve_work_dir(spark, work_dir)
    folders = archive_folders(read_input(spark, data_dir, "log_sources"))
    raw = RawTable(spark, f"{work_dir}/captured", log_folders=folders)
    ingest.ingest_once(archive_forwarded_logs(spark, data_dir, work_dir), raw)
    ingest.publish_datasets(raw)
    return spark.table("feedback_with_lsql")


def capture_continuously(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the service log through streaming capture, ingest and refresh; count rows per user.

    Events arrive in batches, out of event-time order. The capture query is stopped while the second
    batch arrives.
    """
    work_dir = resolve_work_dir(spark, work_dir)
    log_sources = read_input(spark, data_dir, "log_sources")
    archive = Bucket(spark, f"{work_dir}/live/archive").create()
    archiver = Archiver(archive, log_sources, f"{work_dir}/live/outbox")
    raw = RawTable(
        spark, f"{work_dir}/live/raw_logs", log_folders=archive_folders(log_sources)
    )
    store = FeedbackStore(spark, f"{work_dir}/live/feedback")
    feed = Folder(spark, f"{work_dir}/live/feed")

    def write_batch(batch_id: int) -> None:
        in_batch = (
            F.pmod(F.xxhash64("event_id", "received_at"), F.lit(REPLAY_GROUPS))
            == batch_id
        )
        events = read_input(spark, data_dir, "service_log").filter(in_batch)
        if not feed.has(f"{batch_id}/service_log.parquet/_SUCCESS"):
            events.write.parquet(f"{feed.uri}/{batch_id}/service_log.parquet")

    with ExitStack() as stack:

        def stop_on_exit(query: StreamingQuery) -> StreamingQuery:
            stack.callback(query.stop)
            return query

        write_batch(0)
        events = stream_input(spark, f"{feed.uri}/*", "service_log")
        capture_query = stop_on_exit(archiver.start(events, REPLAY_POLL))
        ingest_query = stop_on_exit(
            ingest.ingest_continuously(archive, raw, REPLAY_POLL)
        )
        capture_query.processAllAvailable()
        capture_query.stop()
        write_batch(1)
        refresh_query = stop_on_exit(refresh_continuously(raw, store, REPLAY_POLL))
        capture_query = stop_on_exit(archiver.start(events, REPLAY_POLL))
        write_batch(2)
        capture_query.processAllAvailable()
        await_next_run(ingest_query)
        await_next_run(refresh_query)
        _log.info(
            "capture running: %s; load: %s",
            capture_query.isActive,
            ingest.is_ingesting(raw),
        )
    views = map(spark.table, ("log_details", "feedback_analysis", "feedback_with_lsql"))
    return count_rows_per_user(*views)

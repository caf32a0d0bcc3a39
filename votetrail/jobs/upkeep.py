"""Table maintenance jobs: incremental refresh, repair, compaction and retention."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.functions.times import day_of, timestamp
from votetrail.jobs.common import init_raw_table, read_objects, resolve_work_dir
from votetrail.plans import delivery, service_log
from votetrail.reports import DRILL_DOWN, publish_reports
from votetrail.sources.inputs import read_cursor, read_input
from votetrail.sources.table import StoredTable
from votetrail.streaming import feedback
from votetrail.streaming.counts import DailySentiment
from votetrail.streaming.restate import change_report

# Alternate layout: the tenant is in the usual compartment field, and the compartment is top-level.
ALTERNATE_RECORD_PATHS = {
    "tenant_id": "cloud.compartmentid",
    "compartment_id": "source",
}


def refresh_feedback(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load new files, update the stored vote dataset and return a row-level change report."""
    work_dir = resolve_work_dir(spark, work_dir)
    raw_table = init_raw_table(spark, data_dir, work_dir)
    store = feedback.FeedbackStore(spark, f"{work_dir}/feedback")
    store.catch_up(raw_table)
    raw_table.load_new_objects(
        read_objects(spark, data_dir), read_cursor(spark, data_dir)
    )
    report = store.change_report(*feedback.refresh_feedback(raw_table, store))
    return report.replace(
        {"inserted": "new", "updated": "revised"}, subset="change_kind"
    )


def upsert_daily_sentiment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load new files and upsert the daily counts affected by late-arriving or changed votes."""
    work_dir = resolve_work_dir(spark, work_dir)
    raw_table = init_raw_table(spark, data_dir, work_dir)
    store = feedback.FeedbackStore(spark, f"{work_dir}/feedback")
    summary = DailySentiment(spark, f"{work_dir}/daily_sentiment")
    store.catch_up(raw_table)
    summary.catch_up(store.dataset)

    raw_table.load_new_objects(
        read_objects(spark, data_dir), read_cursor(spark, data_dir)
    )
    store.catch_up(raw_table)
    report = change_report(summary.counts, summary.catch_up(store.dataset))
    not_deleted = (F.col("change_kind") != "deleted").cast("int")
    count_columns = ("n_feedback", "n_positive", "n_negative")
    return report.withColumns(
        {name: F.col(name) * not_deleted for name in count_columns}
    )


def publish_tuning_evidence(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each stored downvote's request and next record, then load new files and republish."""
    work_dir = resolve_work_dir(spark, work_dir)
    raw_table = init_raw_table(spark, data_dir, work_dir)
    store = feedback.FeedbackStore(spark, f"{work_dir}/feedback")

    def publish() -> None:
        store.catch_up(raw_table)
        publish_reports(store, f"{work_dir}/reports", DRILL_DOWN)

    publish()
    raw_table.load_new_objects(
        read_objects(spark, data_dir), read_cursor(spark, data_dir)
    )
    publish()
    return StoredTable(spark, f"{work_dir}/reports/tuning_evidence").read()


def remap_record_paths(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    paths: Mapping[str, str] = ALTERNATE_RECORD_PATHS,
) -> DataFrame:
    """Remap a store's record field paths for both historical data and subsequent loads."""
    work_dir = resolve_work_dir(spark, work_dir)
    raw_table = init_raw_table(spark, data_dir, work_dir)

    def publish(record_paths: Mapping[str, str] | None = None) -> None:
        store = feedback.FeedbackStore(
            spark, f"{work_dir}/feedback", paths=record_paths
        )
        feedback.refresh_feedback(raw_table, store)

    publish()
    publish(paths)
    raw_table.load_new_objects(
        read_objects(spark, data_dir), read_cursor(spark, data_dir)
    )
    publish()
    return spark.table("log_details")


def repair_raw_logs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill missed files into the raw table and remove rows from duplicate loads."""
    raw_table = init_raw_table(spark, data_dir, resolve_work_dir(spark, work_dir))
    before = raw_table.read()
    is_due = F.col("created") <= timestamp(read_cursor(spark, data_dir))
    tag = raw_table.repair(
        *delivery.plan_repair(read_objects(spark, data_dir).filter(is_due), before)
    )
    states = {
        "n_before": before,
        "n_inserted": raw_table.added(tag),
        "n_deleted": raw_table.removed(tag),
        "n_after": raw_table.read(),
    }
    return delivery.count_rows_per_file(states)


def compact_log_details(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite the raw table as a flat, deduplicated table partitioned by event date."""
    path = f"{resolve_work_dir(spark, work_dir)}/log_by_date"
    table = StoredTable(spark, path, partition_by=["event_date"])
    records = delivery.deduplicate_deliveries(read_input(spark, data_dir, "raw_logs"))
    dated_records = records.withColumn("event_date", day_of("event_time"))
    # Rebalance to write one file per small partition and split large ones into evenly sized files.
    table.replace(dated_records.hint("rebalance", "event_date"))
    return (
        table.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_records"),
            F.sum(F.col("n_copies") - 1).alias("n_dropped"),
            F.count("feedback").alias("n_votes"),
            F.min("doc_id").alias("min_doc_id"),
        )
    )


def apply_retention(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the service log, excluding events older than their log source's retention period."""
    events = read_input(spark, data_dir, "service_log")
    log_sources = read_input(spark, data_dir, "log_sources")
    as_of = timestamp(events.agg(F.max("received_at")).first()[0])
    retained_table = StoredTable(
        spark, f"{resolve_work_dir(spark, work_dir)}/retained_log"
    )
    retained_table.replace(service_log.apply_retention(events, log_sources, as_of))
    return service_log.retention_summary(events, log_sources, as_of)

"""Jobs that run individual pipeline stages so their output can be inspected in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.functions import lsql, times
from votetrail.functions.records import ECID_PREFIX_LENGTH, is_sql_line
from votetrail.jobs.common import (
    SQL_LINE_MARKERS,
    VOTE_MARKERS,
    init_raw_table,
    archive_forwarded_logs,
    read_objects,
    read_raw,
    read_sql_records,
    read_vote_records,
    restore_bucket,
    materialize_vote_evidence,
    materialize_records,
    resolve_work_dir,
)
from votetrail.operators import asof, joins, json_fields
from votetrail.plans import datasets
from votetrail.sources import bucket
from votetrail.sources.inputs import read_cursor
from votetrail.sources.raw_table import RawTable
from votetrail.streaming import ingest

_TIMELINE_COLUMNS = ("user_id", "ecid", "event_time", "message", "feedback")
_LINK_COLUMNS = ("ecid", "parent_ecid", "event_time", "feedback")


def archive_logs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the forwarded logs and read the files back as typed records with all fields."""
    archive = archive_forwarded_logs(spark, data_dir, resolve_work_dir(spark, work_dir))
    return datasets.log_details(bucket.read_log_files(archive))


def read_log_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the lines of the assistant's plain and gzip log files without ingesting them."""
    return bucket.read_log_files(
        restore_bucket(spark, data_dir, resolve_work_dir(spark, work_dir))
    )


def list_new_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Scan the file system for files created after the cursor."""
    source = restore_bucket(spark, data_dir, resolve_work_dir(spark, work_dir))
    return bucket.list_new_files(
        source, read_cursor(spark, data_dir), read_objects(spark, data_dir)
    )


def append_raw_logs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the whole bucket to the raw table without deduplicating against existing rows."""
    raw = init_raw_table(spark, data_dir, resolve_work_dir(spark, work_dir))
    raw.land(bucket.read_object_lines(read_objects(spark, data_dir)), "whole-bucket")
    return raw.read().select("source_file", "json_document")


def ingest_once(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest new files and count the raw table's valid documents and rejected lines per file."""
    work_dir = resolve_work_dir(spark, work_dir)
    raw = RawTable(spark, f"{work_dir}/landed")
    ingest.ingest_once(restore_bucket(spark, data_dir, work_dir), raw)
    count_exprs = (
        "count_if(is_valid) AS n_documents",
        "count_if(NOT is_valid) AS n_rejected",
    )
    return raw.read().groupBy("source_file").agg(*map(F.expr, count_exprs))


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the twelve string fields from each raw JSON document."""
    paths = {
        name: path
        for name, path in datasets.RECORD_PATHS.items()
        if name != "event_time"
    }
    fields = json_fields.extract_fields(read_raw(spark, data_dir), paths)
    return fields.filter("is_record").select("doc_id", *paths)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's raw timestamp string and parsed event time."""
    fields = json_fields.extract_fields(
        read_raw(spark, data_dir), {"time_text": "time"}
    )
    event_time = times.parse_event_time("time_text").alias("event_time")
    return fields.filter("is_record").select("doc_id", "time_text", event_time)


def feedback_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw vote records, including duplicates."""
    return datasets.feedback_events(read_vote_records(spark, data_dir))


def classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vote record's sentiment, keeping its raw vote and reason code."""
    records = read_vote_records(spark, data_dir, ["feedback", "feedback_category"])
    return datasets.classified_votes(records)


def elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed seconds from request to vote for each vote record."""
    records = materialize_records(spark, data_dir, _LINK_COLUMNS)
    votes = datasets.feedback_events(records)
    enriched_votes = datasets.with_request_time(
        votes, datasets.get_family_start_times(records)
    )
    elapsed = times.elapsed_seconds("request_time", "feedback_time").alias(
        "elapsed_time"
    )
    return enriched_votes.select("doc_id", "request_time", "feedback_time", elapsed)


def extract_lsql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the statement from each SQL line and flag whether it was truncated."""
    lines = read_sql_records(spark, data_dir, ["message"]).filter(is_sql_line())
    statement = lsql.extract_lsql("message")
    is_truncated = lsql.is_lsql_cut("message")
    return lines.select("doc_id", statement.alias("lsql"), is_truncated.alias("is_cut"))


def extract_lsql_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pattern hash from each SQL line."""
    lines = read_sql_records(spark, data_dir, ["message"]).filter(is_sql_line())
    return lines.select("doc_id", lsql.extract_lsql_hash("message").alias("lsql_hash"))


def prefix_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vote record to every document in its parent's ECID family by prefix match."""
    records = materialize_records(spark, data_dir, _LINK_COLUMNS)
    votes = datasets.feedback_events(records).select("doc_id", "parent_ecid")
    members = records.selectExpr("doc_id AS member_doc_id", "ecid AS member_ecid")
    return joins.prefix_join(
        votes, members, "parent_ecid", "member_ecid", ECID_PREFIX_LENGTH
    )


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vote record to all of the same user's SQL lines in the lookback window."""
    records = materialize_records(
        spark, data_dir, _TIMELINE_COLUMNS, VOTE_MARKERS + SQL_LINE_MARKERS
    )
    votes = datasets.feedback_events(records).select(
        "doc_id", "user_id", "feedback_time"
    )
    lines = records.filter(is_sql_line())
    lines = lines.selectExpr(
        "user_id", "doc_id AS sql_doc_id", "event_time AS sql_time"
    )
    return asof.interval_join(
        votes, lines, "user_id", "feedback_time", "sql_time", datasets.LOOKBACK
    )


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vote record to the same user's latest full SQL message in the lookback window."""
    records = materialize_records(
        spark, data_dir, _TIMELINE_COLUMNS, VOTE_MARKERS + SQL_LINE_MARKERS
    )
    votes = datasets.feedback_events(records).select(
        "doc_id", "user_id", "feedback_time"
    )
    lines = datasets.sql_messages(records)
    return asof.asof_join(
        votes,
        lines,
        "user_id",
        "feedback_time",
        "sql_time",
        tolerance=datasets.LOOKBACK,
    )


def latest_per_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate votes by vote ID, including the timestamps used to select each retained row."""
    records = materialize_vote_evidence(spark, data_dir)
    votes = datasets.build_votes_with_request_time(records)
    lines = datasets.sql_messages(records)
    return datasets.latest_per_feedback(votes, lines).select(
        "feedback_ecid",
        "user_id",
        "feedback",
        "sql_time",
        "feedback_time",
        "request_time",
    )


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three datasets as SQL views and return each view's name and row count."""
    datasets.register_views(materialize_records(spark, data_dir))
    names = ("log_details", "feedback_analysis", "feedback_with_lsql")
    queries = (
        f"SELECT '{name}' AS dataset, count(*) AS n_rows FROM {name}" for name in names
    )
    return spark.sql(" UNION ALL ".join(queries))

"""Shared job helpers for reading records and votes from the raw table and setting up storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from votetrail.functions.json import may_contain
from votetrail.functions.lsql import SQL_MARKER
from votetrail.plans.datasets import (
    EVIDENCE_COLUMNS,
    RECORD_COLUMNS,
    build_votes_without_sql,
    log_records,
    build_vote_dataset,
    mask_unused_values,
)
from votetrail.sources.bucket import ASSISTANT_PREFIX, Bucket, filter_by_prefix
from votetrail.sources.inputs import read_input, stream_input, repartition_if_small
from votetrail.sources.raw_table import RawTable
from votetrail.sources.scratch import materialize, create_scratch_folder
from votetrail.streaming.archive import Archiver

# Substrings a line must contain to be a vote, request, SQL line or data model usage record.
VOTE_MARKERS = ('"feedback"',)
REQUEST_MARKERS = ('"utterance"',)
SQL_LINE_MARKERS = (SQL_MARKER,)
MODEL_USAGE_MARKERS = ('"datamodelName"',)


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` if set, or create a scratch directory for the application's lifetime."""
    return work_dir or create_scratch_folder(spark)


def read_raw(
    spark: SparkSession, data_dir: str, holding: Sequence[str] = ()
) -> DataFrame:
    """Read the raw table, repartitioning small inputs for parsing.

    Jobs that need only certain record types pass their marker substrings in ``holding``. Lines that
    cannot contain any of the markers are filtered out before parsing.
    """
    raw = read_input(spark, data_dir, "raw_logs")
    if holding:
        raw = raw.filter(may_contain("json_document", *holding))
    return repartition_if_small(raw, "doc_id")


def read_records(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = RECORD_COLUMNS,
    holding: Sequence[str] = (),
) -> DataFrame:
    """Read the given columns of the flattened log, for plans that scan them once."""
    return log_records(read_raw(spark, data_dir, holding), columns)


def materialize_records(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = RECORD_COLUMNS,
    holding: Sequence[str] = (),
) -> DataFrame:
    """Materialize the given columns of the flattened log to avoid reparsing on repeated scans."""
    return materialize(read_records(spark, data_dir, columns, holding))


def read_vote_records(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Read records prefiltered for votes. The result may also include other records."""
    return read_records(spark, data_dir, columns, VOTE_MARKERS)


def read_sql_records(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read records prefiltered for SQL lines. The result may also include other records."""
    return read_records(spark, data_dir, columns, SQL_LINE_MARKERS)


def materialize_vote_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and materialize the subset of the flattened log needed to build the vote dataset."""
    return materialize(
        mask_unused_values(read_records(spark, data_dir, EVIDENCE_COLUMNS))
    )


def read_dataset(
    spark: SparkSession, data_dir: str, whole_sql: bool = False
) -> DataFrame:
    """Build the vote dataset from the raw table, including the vote ID."""
    return build_vote_dataset(
        materialize_vote_evidence(spark, data_dir), whole_sql=whole_sql
    )


def read_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vote dataset without SQL, which is cheaper for jobs that only count votes."""
    return build_votes_without_sql(materialize_vote_evidence(spark, data_dir))


def read_objects(
    spark: SparkSession, data_dir: str, prefix: str = ASSISTANT_PREFIX
) -> DataFrame:
    """Read the ``log_objects`` rows under ``prefix``, by default the assistant's log files."""
    return filter_by_prefix(read_input(spark, data_dir, "log_objects"), prefix)


def restore_bucket(
    spark: SparkSession, data_dir: str, work_dir: str, prefix: str = ASSISTANT_PREFIX
) -> Bucket:
    """Write all ``log_objects`` rows as files and return a bucket scoped to ``prefix``."""
    bucket = Bucket(spark, f"{work_dir}/bucket", prefix).create()
    bucket.write(
        repartition_if_small(read_input(spark, data_dir, "log_objects"), "object_name")
    )
    return bucket


def archive_forwarded_logs(spark: SparkSession, data_dir: str, work_dir: str) -> Bucket:
    """Archive the service log events added since the last call and return the archive bucket."""
    archive = Bucket(spark, f"{work_dir}/archive").create()
    archiver = Archiver(
        archive, read_input(spark, data_dir, "log_sources"), f"{work_dir}/outbox"
    )
    archiver.run_once(stream_input(spark, data_dir, "service_log"))
    return archive


def init_raw_table(spark: SparkSession, data_dir: str, work_dir: str) -> RawTable:
    """Return a writable raw table seeded from ``raw_logs``, without copying or modifying it."""
    return RawTable(
        spark, f"{work_dir}/raw_logs", read_input(spark, data_dir, "raw_logs")
    )

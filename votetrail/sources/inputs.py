"""Input table schemas and readers. Each table is a file or folder ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.functions.times import EPOCH

SCHEMAS = {
    "service_log": """
        event_id string, log_id bigint, received_at timestamp_ntz, time_text string,
        cloud struct<tenant_id: string, compartment_id: string>,
        payload struct<
            category: string, message: string, ecid: string,
            details: struct<
                user_id: string, utterance: string, datamodel_name: string, parent_ecid: string,
                feedback: string, feedback_category: string, feedback_details: string>>""",
    "log_objects": """
        object_name string, created timestamp_ntz, size_bytes bigint, file_bytes binary""",
    "raw_logs": """
        doc_id bigint, log_id bigint, source_file string, loaded_at timestamp_ntz,
        json_document string""",
    "ingest_cursor": "last_processed_time timestamp_ntz",
    "log_sources": """
        log_id bigint, tenant_id string, compartment_id string, instance_name string,
        category string, is_enabled boolean, object_prefix string, retention_days int""",
    "model_terms": """
        datamodel_name string, model_table string, model_column string, synonyms array<string>""",
    "model_releases": """
        release_id bigint, datamodel_name string, published_at timestamp_ntz, tuned_layer string,
        release_note string""",
}

BATCH_BYTES_PER_CORE = 1 << 30


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    # Braces make the path a glob, so the streaming source accepts either a single file or a folder.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**file_stream_options(spark))
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return options that accept new files of any age and cap micro-batch size for backlogs."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return {"maxFileAge": "100000d", "maxBytesPerTrigger": str(batch_bytes)}


def read_cursor(spark: SparkSession, data_dir: str) -> datetime:
    """Return the ingestion high-water mark, ignoring older rows left by repeated installs."""
    cursors = read_input(spark, data_dir, "ingest_cursor")
    return cursors.agg(F.max("last_processed_time")).first()[0] or EPOCH


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key) if 2 * df.rdd.getNumPartitions() <= n_cores else df
    )

"""Builders for test log records and input tables. All users, questions and ids are synthetic."""

from __future__ import annotations

import gzip
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from votetrail.plans.datasets import RECORD_PATHS, log_records
from votetrail.plans.service_log import EVENT_FIELDS
from votetrail.sources.inputs import SCHEMAS
from votetrail.sources.scratch import materialize

# Ten minutes before the daylight saving time gap in America/New_York.
START = datetime(2025, 3, 9, 1, 50)

DATASET_TYPES = {
    "feedback_ecid": "string",
    "user_id": "string",
    "utterance": "string",
    "feedback": "string",
    "feedback_category": "string",
    "feedback_reason": "string",
    "feedback_details": "string",
    "datamodel_name": "string",
    "elapsed_time": "double",
    "request_time": "timestamp_ntz",
    "feedback_time": "timestamp_ntz",
    "lsql": "string",
    "lsql_hash": "string",
}

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")


def _string_fields(names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names.split(), _TEXT)


_DETAIL_FIELDS = "user_id utterance datamodel_name parent_ecid feedback feedback_category feedback_details"
ARROW_SCHEMAS = {
    "service_log": {
        "event_id": _TEXT,
        "log_id": _LONG,
        "received_at": _TIME,
        "time_text": _TEXT,
        "cloud": pa.struct(_string_fields("tenant_id compartment_id")),
        "payload": pa.struct(
            {
                **_string_fields("category message ecid"),
                "details": pa.struct(_string_fields(_DETAIL_FIELDS)),
            }
        ),
    },
    "log_objects": {
        "object_name": _TEXT,
        "created": _TIME,
        "size_bytes": _LONG,
        "file_bytes": pa.binary(),
    },
    "raw_logs": {
        "doc_id": _LONG,
        "log_id": _LONG,
        "source_file": _TEXT,
        "loaded_at": _TIME,
        "json_document": _TEXT,
    },
    "ingest_cursor": {"last_processed_time": _TIME},
    "log_sources": {
        "log_id": _LONG,
        **_string_fields("tenant_id compartment_id instance_name category"),
        "is_enabled": pa.bool_(),
        "object_prefix": _TEXT,
        "retention_days": pa.int32(),
    },
    "model_terms": {
        **_string_fields("datamodel_name model_table model_column"),
        "synonyms": pa.list_(_TEXT),
    },
    "model_releases": {
        "release_id": _LONG,
        "datamodel_name": _TEXT,
        "published_at": _TIME,
        **_string_fields("tuned_layer release_note"),
    },
}


def time_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def iso_timestamp(seconds: float) -> str:
    return time_at(seconds).isoformat(timespec="milliseconds") + "Z"


def make_ecid(family: object, step: int = 0) -> str:
    return f"{family!s:0>36}-{step}"


def make_sql_message(sql_hash: str, statement: str = "SELECT 1") -> str:
    return f"SQL Request, logical request hash:\n{sql_hash}\n{statement}"


def _nest_fields(values: dict[str, object], paths: dict[str, str]) -> dict:
    root: dict = {}
    for name, value in values.items():
        *parent_keys, leaf_key = paths.get(name, name).split(".")
        node = root
        for key in parent_keys:
            node = node.setdefault(key, {})
        node[leaf_key] = value
    return root


def make_log_line(**fields: object) -> str:
    """Build a nested JSON log record from flattened log columns."""
    return json.dumps(_nest_fields(fields, RECORD_PATHS))


def make_event(
    event_id: str, received: float = 0, log_id: int = 1, **fields: object
) -> dict:
    """Build a service log row from flattened log columns."""
    metadata = {
        "event_id": event_id,
        "log_id": log_id,
        "received_at": time_at(received),
    }
    return {**metadata, **_nest_fields(fields, EVENT_FIELDS)}


def make_log_object(
    name: str, text: str, created: float = 0, zipped: bool = False
) -> dict:
    content = gzip.compress(text.encode()) if zipped else text.encode()
    return {
        "object_name": name,
        "created": time_at(created),
        "size_bytes": len(content),
        "file_bytes": content,
    }


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(ARROW_SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for table_name in ARROW_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    table = pa.Table.from_pylist(rows, pa.schema(ARROW_SCHEMAS[table_name]))
    return spark.createDataFrame(table, SCHEMAS[table_name])


def make_raw_logs_df(spark: SparkSession, *lines: str) -> DataFrame:
    rows = [
        {"doc_id": doc_id, "json_document": line} for doc_id, line in enumerate(lines)
    ]
    return make_input_df(spark, "raw_logs", rows)


def records(spark: SparkSession, *lines: str) -> DataFrame:
    return materialize(log_records(make_raw_logs_df(spark, *lines)))


def dataset(spark: SparkSession, votes: list[dict]) -> DataFrame:
    """Build a vote dataset, filling in a default id, model and feedback time where omitted."""
    defaults = {"datamodel_name": "Shop", "feedback_time": START}
    votes_with_defaults = (
        {"feedback_ecid": f"v{i}", **defaults, **vote} for i, vote in enumerate(votes)
    )
    rows = [
        tuple(vote.get(name) for name in DATASET_TYPES) for vote in votes_with_defaults
    ]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in DATASET_TYPES.items())
    return materialize(spark.createDataFrame(rows, schema))

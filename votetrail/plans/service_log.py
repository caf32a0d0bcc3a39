"""Field mappings, log forwarding and retention for the upstream event stream."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.functions.times import parse_event_time
from votetrail.plans.datasets import RECORD_PATHS

DEFAULT_RETENTION_DAYS = 30
MIN_RETENTION_DAYS = 1
MAX_RETENTION_DAYS = 180

# Maps each flat log column to its source field in the service log.
EVENT_FIELDS = {
    "tenant_id": "cloud.tenant_id",
    "compartment_id": "cloud.compartment_id",
    "category": "payload.category",
    "message": "payload.message",
    "feedback": "payload.details.feedback",
    "feedback_category": "payload.details.feedback_category",
    "feedback_details": "payload.details.feedback_details",
    "utterance": "payload.details.utterance",
    "datamodel_name": "payload.details.datamodel_name",
    "user_id": "payload.details.user_id",
    "ecid": "payload.ecid",
    "parent_ecid": "payload.details.parent_ecid",
    "event_time": "time_text",
}


def event_records(events: DataFrame) -> DataFrame:
    """Flatten events to the flat log schema, keeping ``event_id``, ``log_id`` and ``received_at``."""
    field_exprs = (
        f"nullif({field}, '') AS {name}" for name, field in EVENT_FIELDS.items()
    )
    flattened = events.selectExpr("event_id", "log_id", "received_at", *field_exprs)
    return flattened.withColumn("event_time", parse_event_time("event_time"))


def event_as_json() -> Column:
    """Serialize a service log row to the single-line JSON format used in log files."""
    columns_by_path = {
        RECORD_PATHS[name]: field for name, field in EVENT_FIELDS.items()
    }
    return F.to_json(
        _build_nested_struct({"id": "event_id", **columns_by_path}),
        {"ignoreNullFields": "true"},
    )


def _build_nested_struct(columns_by_path: Mapping[str, str]) -> Column:
    children: dict[str, dict[str, str]] = {}
    for path, column in columns_by_path.items():
        head, _, tail = path.partition(".")
        children.setdefault(head, {})[tail] = column
    return F.struct(
        *(
            (
                F.col(subfields[""])
                if "" in subfields
                else _build_nested_struct(subfields)
            ).alias(key)
            for key, subfields in children.items()
        )
    )


def forwarded_logs(log_sources: DataFrame) -> DataFrame:
    """Return the ``log_id`` and bucket ``folder`` of enabled diagnostic logs with a connector."""
    forwarded = log_sources.filter(
        "category = 'diagnostic' AND is_enabled AND object_prefix != ''"
    )
    return forwarded.select(
        "log_id", F.regexp_replace("object_prefix", r"/\z", "").alias("folder")
    )


def mark_expired(events: DataFrame, log_sources: DataFrame, as_of: Column) -> DataFrame:
    """Add ``event_time``, the effective ``retention_days`` and an ``is_expired`` flag.

    A missing or out-of-range retention setting falls back to the default. Events without a valid
    timestamp never expire.
    """
    valid_sources = log_sources.filter(
        F.col("retention_days").between(MIN_RETENTION_DAYS, MAX_RETENTION_DAYS)
    )
    enriched = events.join(
        valid_sources.select("log_id", "retention_days"), "log_id", "left"
    ).withColumns(
        {
            "retention_days": F.coalesce(
                "retention_days", F.lit(DEFAULT_RETENTION_DAYS)
            ),
            "event_time": parse_event_time("time_text"),
        }
    )
    is_expired = F.col("event_time") < as_of - F.make_dt_interval("retention_days")
    return enriched.withColumn("is_expired", F.coalesce(is_expired, F.lit(False)))


def apply_retention(
    events: DataFrame, log_sources: DataFrame, as_of: Column
) -> DataFrame:
    """Drop events that are past their log's retention period at ``as_of``, preserving the schema."""
    return (
        mark_expired(events, log_sources, as_of)
        .filter("NOT is_expired")
        .select(*events.columns)
    )


def retention_summary(
    events: DataFrame, log_sources: DataFrame, as_of: Column
) -> DataFrame:
    """Summarize the effect of :func:`apply_retention` per log.

    Return the retained and expired event counts and the oldest retained timestamp.
    """
    is_retained = ~F.col("is_expired")
    return (
        mark_expired(events, log_sources, as_of)
        .groupBy("log_id", "retention_days")
        .agg(
            F.count_if(is_retained).alias("n_kept"),
            F.count_if("is_expired").alias("n_expired"),
            F.min(F.when(is_retained, F.col("event_time"))).alias("oldest_kept"),
        )
    )

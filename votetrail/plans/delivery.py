"""Audit raw table ingestion for missing, duplicate and late events, and plan repairs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votetrail.functions.columns import digest, all_not_null
from votetrail.functions.json import is_string_at
from votetrail.functions.times import (
    MICROS_PER_SECOND,
    MICROSECOND,
    day_of,
    elapsed_seconds,
    interval,
    micros_between,
    time_bucket_index,
    timestamp,
)
from votetrail.operators.joins import null_safe_join
from votetrail.operators.json_fields import extract_json_paths
from votetrail.operators.quantiles import exact_percentiles, histogram
from votetrail.operators.ranking import number_rows, repeat_rows
from votetrail.plans.datasets import log_records
from votetrail.sources.bucket import read_object_lines
from votetrail.sources.scratch import materialize

EXPECTED_LAG = timedelta(minutes=5)
MAX_SILENCE = timedelta(hours=6)

_MAYBE_NON_STRING_PATTERN = r"\A(?:[\[{]|(?:true|false|[-+.\dE]+)\z)"


def landed_event_ids(raw: DataFrame) -> DataFrame:
    """Return the ``event_id`` of every landed document whose id is a JSON string."""
    is_ambiguous = F.col("event_id").rlike(_MAYBE_NON_STRING_PATTERN)
    is_string = F.when(is_ambiguous, is_string_at("json_document", "id")).otherwise(
        all_not_null("event_id")
    )
    ids = extract_json_paths(raw, {"event_id": "id"})
    return ids.filter(F.col("is_record") & is_string).select("event_id")


def audit_capture_loss(
    events: DataFrame, forwarded_logs: DataFrame, raw: DataFrame, cursor: datetime
) -> DataFrame:
    """Count the events expected in the raw table and those missing from it, per log and day.

    Deliveries and landed ids are unioned and aggregated by event id, so partial aggregation
    combines duplicates on both sides before the shuffle.
    """
    deliveries = events.select("event_id", "log_id", "received_at").filter(
        F.col("received_at") <= timestamp(cursor) - interval(EXPECTED_LAG)
    )
    event_statuses = (
        deliveries.unionByName(landed_event_ids(raw), allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            F.min_by("log_id", "received_at").alias("log_id"),
            day_of(F.min("received_at")).alias("received_day"),
            F.bool_and(all_not_null("received_at")).alias("is_missing"),
        )
    )
    return (
        event_statuses.groupBy("log_id", "received_day")
        .agg(F.count("*").alias("n_due"), F.count_if("is_missing").alias("n_missing"))
        .join(forwarded_logs.select("log_id"), "log_id")
        .withColumn("loss_rate", F.col("n_missing") / F.col("n_due"))
    )


def profile_redeliveries(events: DataFrame) -> DataFrame:
    """Return redelivery counts and the maximum redelivery delay per log."""
    delay = elapsed_seconds(F.min("received_at"), F.max("received_at"))
    return (
        events.groupBy("event_id")
        .agg(
            F.min_by("log_id", "received_at").alias("log_id"),
            F.count("*").alias("n"),
            delay.alias("delay"),
        )
        .groupBy("log_id")
        .agg(
            F.count("*").alias("n_events"),
            F.sum("n").alias("n_deliveries"),
            F.count_if(F.col("n") > 1).alias("n_repeated"),
            F.count_if(F.col("delay") > EXPECTED_LAG.total_seconds()).alias(
                "n_repeated_late"
            ),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def profile_ingest_lag(raw: DataFrame) -> DataFrame:
    """Summarize the lag in seconds from event time to load time, per log and load day."""
    records = log_records(raw, ["event_time"], keep=["log_id", "loaded_at"])
    lags = records.filter(all_not_null("event_time")).select(
        "log_id",
        day_of("loaded_at").alias("load_day"),
        micros_between("event_time", "loaded_at").alias("lag"),
    )
    keys = ["log_id", "load_day"]
    counts = histogram(lags, keys, "lag")
    n_on_time = F.when(
        F.col("lag") <= EXPECTED_LAG // MICROSECOND, F.col("n")
    ).otherwise(0)
    totals = counts.groupBy(*keys).agg(
        F.sum("n").alias("n_records"),
        F.max("lag").alias("max_lag"),
        (F.sum(n_on_time) / F.sum("n")).alias("on_time_share"),
    )
    percentiles = exact_percentiles(
        counts, keys, "lag", {"median_lag": 50, "p95_lag": 95}
    )
    lag_columns = ("median_lag", "p95_lag", "max_lag")
    lag_seconds = (
        (F.col(name) / MICROS_PER_SECOND).alias(name) for name in lag_columns
    )
    return null_safe_join(totals, percentiles, keys).select(
        *keys, "n_records", *lag_seconds, "on_time_share"
    )


def find_ingest_gaps(
    raw: DataFrame, cursor: datetime, max_gap: timedelta = MAX_SILENCE
) -> DataFrame:
    """Find periods longer than ``max_gap`` in which a log had no loads, up to the cursor.

    No such gap fits in a time bucket of that width, so each bucket's first and last loads suffice.
    """
    buckets = raw.groupBy(
        "log_id", time_bucket_index("loaded_at", max_gap).alias("slot")
    ).agg(F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("gap_start"))
    next_load = F.lead("first_load").over(Window.partitionBy("log_id").orderBy("slot"))
    gap_end = F.coalesce(next_load, timestamp(cursor))
    gaps = buckets.select(
        "log_id",
        "gap_start",
        gap_end.alias("gap_end"),
        elapsed_seconds("gap_start", gap_end).alias("gap_seconds"),
        next_load.isNull().alias("is_open"),
    )
    return gaps.filter(F.col("gap_end") > F.col("gap_start") + interval(max_gap))


def reconcile_objects(
    objects: DataFrame, raw: DataFrame, cursor: datetime
) -> DataFrame:
    """Compare each object's line count with its raw table row count to derive its load status."""
    source_counts = (
        read_object_lines(objects)
        .groupBy("source_file")
        .agg(F.count("*").alias("n_lines"))
    )
    landed_counts = raw.groupBy("source_file").agg(F.count("*").alias("n_landed"))
    files = (
        objects.selectExpr("object_name AS source_file", "created")
        .join(source_counts, "source_file", "left")
        .join(landed_counts, "source_file", "left")
        .fillna(0, ["n_lines", "n_landed"])
    )
    n_lines = F.col("n_lines")
    n_landed = F.col("n_landed")
    status = (
        F.when((F.col("created") > timestamp(cursor)) & (n_landed == 0), "pending")
        .when(n_landed == n_lines, "complete")
        .when(n_landed == 0, "missed")
        .when(n_landed < n_lines, "partial")
        .otherwise("surplus")
    )
    return files.select(
        F.col("source_file").alias("object_name"),
        n_lines,
        n_landed,
        status.alias("load_status"),
    )


def plan_repair(objects: DataFrame, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines to insert and ``doc_id`` values to delete so ``raw`` matches the objects.

    When a line has excess copies, the most recently loaded ones are deleted. Raw rows are compared
    by digest to avoid shuffling their text.
    """
    keys = ["line_digest", "source_file"]
    line_digest = digest("json_document").alias("line_digest")
    actual = materialize(
        raw.select("doc_id", "loaded_at", "source_file", line_digest).join(
            objects.selectExpr("object_name AS source_file"), "source_file"
        )
    )
    expected = read_object_lines(objects).select("*", line_digest)
    mismatches = materialize(
        expected.unionByName(actual.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.max("json_document").alias("json_document"),
            F.count("json_document").alias("n_wanted"),
            (2 * F.count("json_document") - F.count("*")).alias("n_missing"),
        )
        .filter("n_missing != 0")
    )
    missing = mismatches.select("source_file", "json_document", "n_missing")
    delete_candidates = actual.join(
        mismatches.filter("n_missing < 0").select(*keys, "n_wanted"), keys
    )
    ranked = number_rows(delete_candidates, keys, ["loaded_at", "doc_id"], "copy")
    return repeat_rows(missing, "n_missing"), ranked.filter("copy > n_wanted").select(
        "doc_id"
    )


def count_rows_per_file(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per ``source_file``, with one count column for each named table."""
    labelled = (
        df.select("source_file", F.lit(name).alias("state"))
        for name, df in tables.items()
    )
    counts = (F.count_if(F.col("state") == name).alias(name) for name in tables)
    return reduce(DataFrame.unionByName, labelled).groupBy("source_file").agg(*counts)


def deduplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Return the flattened log with the earliest loaded copy of each line and its ``n_copies``.

    Lines are deduplicated before parsing, so each distinct line is parsed once.
    """
    # Log lines share a common prefix, so sorting is much faster with a hash as the leading key.
    deduplicated = raw.groupBy(F.xxhash64("json_document"), "json_document").agg(
        F.min(F.struct("loaded_at", "doc_id"))["doc_id"].alias("doc_id"),
        F.count("*").alias("n_copies"),
    )
    return log_records(deduplicated, keep=["doc_id", "n_copies"])

"""Temporal joins: backward and forward as-of joins, and interval joins over a lookback window."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votetrail.functions.columns import all_not_null
from votetrail.functions.times import (
    MICROSECOND,
    interval,
    micros_between,
    time_bucket_index,
    timestamp,
)
from votetrail.operators.joins import null_safe_join, salted_join

SLOT_WIDTH = timedelta(minutes=30)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    **options: Any,
) -> DataFrame:
    """Left join each row to the nearest earlier or later right row with the same join key.

    ``options`` are passed to :func:`asof_matches`. The left side is scanned twice.
    """
    matches = asof_matches(left, right, by, left_time, right_time, **options)
    return null_safe_join(left, matches, [left_time, by], "left")


def asof_matches(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    *,
    direction: Literal["backward", "forward"] = "backward",
    tolerance: timedelta | None = None,
    strict: bool = False,
    on_tie: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Return one row per matched left key and timestamp, with the matching right row's columns.

    A match must be within ``tolerance``, and ``strict`` excludes equal timestamps. Among right rows
    with the same timestamp, ``on_tie`` picks the greatest (``F.max``) or least (``F.min``),
    comparing their columns in order. Null keys and timestamps never match.

    To avoid a pairwise join, both sides are aggregated to one row per key and timestamp. The
    resulting timeline is partitioned into time slots, and a running window forward-fills right rows
    within each slot. Even for a hot key, a task sorts only the distinct timestamps of one slot.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(f"unknown direction: {direction}")

    def to_tick(time_col: str) -> Column:
        """Convert a timestamp to microseconds, oriented so that a match always sorts first."""
        if direction == "backward":
            return micros_between(timestamp(datetime.min), time_col)
        return micros_between(time_col, timestamp(datetime.max))

    payload_cols = [name for name in right.columns if name != by]
    left_events = left.filter(all_not_null(by, left_time)).select(
        by,
        (to_tick(left_time) - int(strict)).alias("_tick"),
        F.col(left_time).alias("_asked"),
    )
    right_events = right.filter(all_not_null(by, right_time)).select(
        by, to_tick(right_time).alias("_tick"), F.struct(*payload_cols).alias("_row")
    )
    timeline = (
        right_events.unionByName(left_events, allowMissingColumns=True)
        .groupBy("_tick", by)
        .agg(on_tie(F.col("_row")).alias("_row"), F.max("_asked").alias("_asked"))
    )

    slot_width = max(SLOT_WIDTH, tolerance or SLOT_WIDTH) // MICROSECOND
    running_window = Window.partitionBy("_slot", by).orderBy("_tick")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    nearest = F.last("_row", ignorenulls=True).over(running_window)
    if tolerance is None:
        slots = _assign_slots_with_history(timeline, by, slot_width)
    else:
        max_gap = tolerance // MICROSECOND - int(strict)
        slots = _assign_slots_with_overlap(timeline, slot_width, max_gap)
        match_tick = F.expr("max(IF(_row IS NULL, NULL, _tick))").over(running_window)
        nearest = F.when(F.col("_tick") - match_tick <= max_gap, nearest)

    matches = slots.withColumn("_match", nearest).filter(
        all_not_null("_asked", "_match")
    )
    return matches.select(by, F.col("_asked").alias(left_time), "_match.*")


def _assign_slots_with_overlap(
    timeline: DataFrame, slot_width: int, max_gap: int
) -> DataFrame:
    """Assign time slots, replicating a right row into the next slot if it is within ``max_gap``."""
    first_slot = f"_tick div {slot_width}"
    last_slot = f"IF(_row IS NULL, _tick, _tick + {max(max_gap, 0)}) div {slot_width}"
    slots = timeline.withColumn(
        "_slot", F.expr(f"explode(sequence({first_slot}, {last_slot}))")
    )
    return slots.withColumn("_asked", F.expr(f"IF(_slot = {first_slot}, _asked, NULL)"))


def _assign_slots_with_history(
    timeline: DataFrame, by: str, slot_width: int
) -> DataFrame:
    """Assign time slots, seeding each one with the last right row from the preceding slots."""
    slots = timeline.withColumn("_slot", F.expr(f"_tick div {slot_width}"))
    last_per_slot = slots.groupBy(by, "_slot").agg(
        F.expr("max_by(_row, IF(_row IS NULL, NULL, _tick)) AS _row"),
        F.max("_asked").alias("_asked"),
    )
    preceding_window = (
        Window.partitionBy(by)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        last_per_slot.withColumn(
            "_row", F.last("_row", ignorenulls=True).over(preceding_window)
        )
        .filter(all_not_null("_asked", "_row"))
        .withColumns({"_tick": F.lit(-1), "_asked": F.lit(None)})
    )
    return slots.unionByName(seed_rows)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    lookback: timedelta,
) -> DataFrame:
    """Left join each row to all right rows with the same key in the inclusive lookback window.

    Unmatched left rows are kept, with nulls. The time slot is part of the join key, so a row is
    compared only with rows close in time rather than with its key's full history.
    """
    right_slot = time_bucket_index(right_time, lookback)
    window_end = F.col(left_time)
    pairs = salted_join(
        left.withColumn("_slot", time_bucket_index(left_time, lookback)),
        right.withColumn("_slot", F.explode(F.array(right_slot, right_slot + 1))),
        ["_slot", by],
    ).filter(F.col(right_time).between(window_end - interval(lookback), window_end))
    matched = asof_matches(
        left,
        right.select(by, right_time),
        by,
        left_time,
        right_time,
        tolerance=lookback,
    )
    unmatched = null_safe_join(left, matched, [left_time, by], "left_anti")
    return pairs.drop("_slot").unionByName(unmatched, allowMissingColumns=True)

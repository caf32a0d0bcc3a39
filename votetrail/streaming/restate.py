"""Recompute only the derived table rows affected by a batch, and report the changes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votetrail.functions.columns import all_not_null
from votetrail.functions.times import interval, time_bucket_index
from votetrail.operators.asof import SLOT_WIDTH
from votetrail.operators.joins import RowFilter, null_safe_join, build_key_filter
from votetrail.sources.scratch import materialize
from votetrail.sources.table import StoredTable, everything, compute_net_change


def get_overlapping_slots(
    df: DataFrame,
    time_col: str,
    before: timedelta = timedelta(),
    after: timedelta = timedelta(),
) -> DataFrame:
    """Return ``user_id`` and each ``slot`` overlapping the given range around a row's timestamp."""
    first_slot = time_bucket_index(F.col(time_col) - interval(before), SLOT_WIDTH)
    last_slot = time_bucket_index(F.col(time_col) + interval(after), SLOT_WIDTH)
    slots = F.explode(F.sequence(first_slot, last_slot)).alias("slot")
    return df.filter(all_not_null("user_id", time_col)).select("user_id", slots)


def build_slot_key_filter(keys_df: DataFrame) -> RowFilter:
    """Build a filter for rows matching these keys, pruning files by ``slot`` when present."""
    return build_key_filter(
        keys_df, prune_by="slot" if "slot" in keys_df.columns else None
    )


def restate(
    table: StoredTable,
    keys_df: DataFrame,
    compute_fn: Callable[[RowFilter], DataFrame],
    tag: str,
) -> None:
    """Replace the table's rows that match ``keys_df`` with the output of ``compute_fn``.

    ``compute_fn`` receives a row filter for those keys. The first batch has no history to skip,
    so it is computed in full.
    """
    if not table.commits():
        table.append(compute_fn(everything), tag)
    elif not table.has(tag):
        key_filter = build_slot_key_filter(keys_df)
        table.merge(compute_fn(key_filter), table.read(key_filter), tag)


def change_report(
    table: StoredTable,
    tags: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = everything,
) -> DataFrame:
    """Return each row after ``transform``, with its net ``change_kind`` over the latest commits.

    The kind is ``inserted``, ``updated`` or ``same`` for current rows, and ``deleted`` for rows
    removed by the commits with these tags.
    """
    change_kind = (
        F.when(F.count("*").over(Window.partitionBy(*table.key)) == 2, "updated")
        .when(F.col("change") == "added", "inserted")
        .otherwise("deleted")
    )
    net_df = compute_net_change(
        transform(table.added(*tags)), transform(table.removed(*tags))
    )
    net_df = net_df.withColumn("change_kind", change_kind)
    changes_df = net_df.filter("change = 'added' OR change_kind = 'deleted'")
    changes_df = materialize(changes_df.drop("change"))
    unchanged_df = null_safe_join(
        transform(table.read()), changes_df.select(*table.key), table.key, "left_anti"
    )
    return unchanged_df.withColumn("change_kind", F.lit("same")).unionByName(changes_df)

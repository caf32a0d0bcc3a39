"""Exact quantiles per group, without sorting or collecting a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votetrail.operators.joins import null_safe_join
from votetrail.operators.ranking import assign_ordered_chunks


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count rows per group and value as ``n``, materialized by :func:`assign_ordered_chunks`."""
    return assign_ordered_chunks(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("n")), [*keys, value_col]
    )


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute one column per named percentile for each group of a :func:`histogram`.

    Uses the nearest-rank method: percentile p of n values is the value at rank ceil(n * p / 100).
    Cumulative chunk totals locate the chunk containing that rank, and only that chunk is searched.
    Chunks are evenly sized regardless of the value distribution.
    """
    group_window = Window.partitionBy(*keys)
    chunk_totals = counts.groupBy(*keys, "_chunk").agg(F.sum("n").alias("n"))
    offset = F.sum("n").over(group_window.orderBy("_chunk")) - F.col("n")
    chunk_offsets = chunk_totals.withColumns(
        {"_below": offset, "_all": F.sum("n").over(group_window)}
    )
    targets = (
        chunk_offsets.withColumn(
            "_percent", F.explode(F.lit(sorted(set(percentiles.values()))))
        )
        .withColumn("_position", F.expr("(_all * _percent + 99) div 100 - _below"))
        .filter("_position BETWEEN 1 AND n")
        .select(*keys, "_chunk", "_percent", "_position")
    )
    running_total = F.sum("n").over(
        Window.partitionBy(*keys, "_percent").orderBy(value_col)
    )
    candidates = null_safe_join(counts, targets, [*keys, "_chunk"]).withColumn(
        "_reached", running_total
    )
    percentile_exprs = [
        F.min(F.when(F.col("_percent") == percent, F.col(value_col))).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        candidates.filter("_reached >= _position").groupBy(*keys).agg(*percentile_exprs)
    )

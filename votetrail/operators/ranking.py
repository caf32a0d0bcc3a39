"""Rank, number and replicate rows without processing a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votetrail.functions.columns import ColumnOrName
from votetrail.operators.joins import null_safe_join
from votetrail.sources.scratch import materialize

COPIES_PER_BLOCK = 100_000


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so each task shuffles
    at most ``k`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_k_per_key(df, keys, order, 1, "_rank").drop("_rank")


def assign_ordered_chunks(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort rows, adding a partition id ``_chunk`` and increasing ``_serial``.

    End ``order`` with a unique column to keep chunks even, since ties cannot be split. Partition
    boundaries are sampled, so the result is materialized to keep them stable across scans.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_chunk": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    row_number_col: str,
    look_ahead: Sequence[str] = (),
) -> DataFrame:
    """Add ``row_number`` per key, and ``lead`` of each ``look_ahead`` column as ``next_<name>``.

    Rows are numbered within the chunks from :func:`assign_ordered_chunks`, so the window over the
    whole key processes only one summary row per chunk.
    """
    chunks = assign_ordered_chunks(df, [*keys, *order])
    summaries = chunks.groupBy(*keys, "_chunk").agg(
        F.count("*").alias("_size"),
        F.max("_serial").alias("_last_serial"),
        *(F.min_by(name, "_serial").alias(name) for name in look_ahead),
    )
    key_window = Window.partitionBy(*keys).orderBy("_chunk")
    boundaries = summaries.select(
        *keys,
        "_chunk",
        "_last_serial",
        F.sum("_size").over(key_window).alias("_last_position"),
        *(
            F.lead(name).over(key_window).alias(f"_beyond_{name}")
            for name in look_ahead
        ),
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("_serial")
    offset_from_end = F.col("_last_serial") - F.col("_serial")
    return null_safe_join(chunks, boundaries, [*keys, "_chunk"]).select(
        *df.columns,
        (F.col("_last_position") - offset_from_end).alias(row_number_col),
        *(
            F.when(offset_from_end == 0, F.col(f"_beyond_{name}"))
            .otherwise(F.lead(name).over(chunk_window))
            .alias(f"next_{name}")
            for name in look_ahead
        ),
    )


def repeat_rows(
    df: DataFrame, count_col: str, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts into blocks across tasks."""
    count = F.col(count_col)
    block_starts = F.explode(F.sequence(F.lit(1), count, F.lit(block)))
    blocks = (
        df.filter(count > 0)
        .withColumn("_start", block_starts)
        .repartition(*df.columns, "_start")
    )
    copy_indices = F.sequence("_start", F.least(F.col("_start") + (block - 1), count))
    return blocks.withColumn("_copy", F.explode(copy_indices)).drop(
        count_col, "_start", "_copy"
    )

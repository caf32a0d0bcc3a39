"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.functions.columns import all_not_null

ROWS_PER_SALT = 1_000
SALTS_PER_PARTITION = 8
MAX_BROADCAST_BYTES = 256 << 20
MAX_PRUNING_VALUES = 2_000
MAX_PRUNING_FILES = 10_000
_HASH_ENTRY_BYTES = 96

RowFilter = Callable[[DataFrame], DataFrame]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the left side's key columns.

    Intended for many-to-one lookups. Adaptive query execution (AQE) splits a skewed left partition
    only if both sides come directly from a shuffle, which is not the case in a plain join with an
    aggregate on the same keys. Null-safe keys force their own shuffle, so skew handling applies.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def build_key_filter(
    keys: DataFrame,
    prune_by: str | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> RowFilter:
    """Return a function that filters a DataFrame with a null-safe semi join against ``keys``.

    ``keys`` is sized eagerly and rescanned on each use, so it should come from materialized data.
    If small enough, it is broadcast so that a large table is filtered without a shuffle; otherwise
    both sides are shuffled. ``prune_by`` names a non-null integer key whose values are also pushed
    down to the scan, as an IN list or a range, to enable file skipping.
    """
    size_expr = _estimate_hash_table_bytes(keys)
    sizes = (
        dict(keys.groupBy(prune_by).agg(size_expr).take(MAX_PRUNING_VALUES + 1))
        if prune_by
        else {}
    )
    if not sizes:
        predicate, n_bytes = "true", keys.agg(size_expr).first()[0] or 0
    elif len(sizes) <= MAX_PRUNING_VALUES:
        predicate, n_bytes = f"`{prune_by}` IN ({', '.join(map(str, sizes))})", sum(
            sizes.values()
        )
    else:
        min_key, max_key, n_bytes = keys.agg(
            F.min(prune_by), F.max(prune_by), size_expr
        ).first()
        predicate = f"`{prune_by}` BETWEEN {min_key} AND {max_key}"
    lookup = F.broadcast(keys) if n_bytes <= max_broadcast_bytes else keys.distinct()
    return lambda rows: null_safe_join(
        rows.filter(predicate), lookup, keys.columns, "left_semi"
    )


def exclude_keys(
    rows: DataFrame, keys: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Anti join ``rows`` against ``keys``, which are sized as in :func:`build_key_filter`."""
    n_bytes = keys.agg(_estimate_hash_table_bytes(keys)).first()[0] or 0
    lookup = F.broadcast(keys) if n_bytes <= max_broadcast_bytes else keys.distinct()
    return null_safe_join(rows, lookup, keys.columns, "left_anti")


def _estimate_hash_table_bytes(keys: DataFrame) -> Column:
    """Return an aggregate expression for an upper bound on the hash table size of ``keys``."""
    return F.sum(2 * F.octet_length(F.concat_ws("", *keys.columns)) + _HASH_ENTRY_BYTES)


def with_file_pruning(
    row_filter: RowFilter, max_files: int = MAX_PRUNING_FILES
) -> RowFilter:
    """Add file pruning to a selective filter over a file scan with wide rows.

    File statistics cannot prune on random ids, so a first pass reads only the key columns to find
    the matching files. Only those are read in full, unless there are more than ``max_files``.
    """

    def prune_and_filter(df: DataFrame) -> DataFrame:
        with_file = df.withColumn("_file", F.col("_metadata.file_name"))
        matching_files = (
            row_filter(with_file).select("_file").distinct().take(max_files + 1)
        )
        if len(matching_files) <= max_files:
            with_file = with_file.filter(
                F.col("_file").isin([name for (name,) in matching_files])
            )
        return row_filter(with_file.drop("_file"))

    return prune_and_filter


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a many-to-many ``inner`` or ``left`` join, salting skewed keys across tasks.

    AQE detects skew from a partition's input size, so it misses keys with a large join fan-out.
    This join counts the rows per key first. The larger side of a skewed key is salted by a hash of
    the whole row, and the smaller side is replicated to every salt. Add a unique column to inputs
    that may contain many identical rows. Null keys never match.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type: {how}")
    right = right.filter(all_not_null(*keys))
    skewed_keys = _find_skewed_keys(left, right, keys, rows_per_salt)
    split_left = F.coalesce("_deal_left", F.lit(True))
    joined = null_safe_join(
        _salt(left, skewed_keys, keys, split_left, split_left.alias("_dealt")),
        _salt(right, skewed_keys, keys, ~split_left, F.lit(True).alias("_matched")),
        [*keys, "_salt"],
        how,
    )
    # A replicated left row always matches under some salt, so drop its unmatched replicas.
    return joined.filter("_matched OR _dealt").drop("_salt", "_dealt", "_matched")


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return each skewed key with its salt count and the side to split.

    The count is capped because a few salts per shuffle partition spread a key over all partitions.
    """
    all_keys = left.select(*keys, F.lit(True).alias("_is_left")).unionByName(
        right.select(*keys, F.lit(False).alias("_is_left"))
    )
    n_left = F.count_if("_is_left")
    n_right = F.count_if(~F.col("_is_left"))
    n_salts = F.ceil(F.greatest(n_left, n_right) / rows_per_salt)
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = all_keys.groupBy(*keys).agg(
        (n_left >= n_right).alias("_deal_left"),
        F.least(n_salts, F.lit(SALTS_PER_PARTITION * n_partitions)).alias("_n_salts"),
    )
    return salt_counts.filter("_n_salts > 1")


def _salt(
    df: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    should_split: Column,
    flag: Column,
) -> DataFrame:
    n_salts = F.coalesce("_n_salts", F.lit(1))
    row_salt = F.array(F.pmod(F.xxhash64(*df.columns), n_salts))
    salts = F.when(should_split, row_salt).otherwise(F.sequence(F.lit(0), n_salts - 1))
    joined = null_safe_join(df, skewed_keys, keys, "left")
    return joined.select(*df.columns, flag, F.explode(salts).alias("_salt"))


def prefix_join(
    left: DataFrame, right: DataFrame, left_id: str, right_id: str, length: int
) -> DataFrame:
    """Left join on the first ``length`` characters of the id columns."""
    return salted_join(
        left.withColumn("_prefix", F.substring(left_id, 1, length)),
        right.withColumn("_prefix", F.substring(right_id, 1, length)),
        ["_prefix"],
        "left",
    ).drop("_prefix")

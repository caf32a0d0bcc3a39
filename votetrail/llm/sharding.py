"""Balance shards by size without splitting groups, using the largest differencing method.

Karmarkar and Karp, "The Differencing Method of Set Partitioning" (1982).
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import reduce
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.functions.columns import row_digest
from votetrail.llm.frames import rank_within
from votetrail.operators.joins import null_safe_join
from votetrail.sources.scratch import materialize, materialize_with_metrics

GROUPS_PER_BUCKET = 16_384
HEAVY_GROUP_FACTOR = 32


def assign_shards(
    df: DataFrame,
    size: Column,
    group_key: Column,
    sort_key: Column,
    n_shards: int,
    groups_per_bucket: int = GROUPS_PER_BUCKET,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Rows with the same ``group_key`` (including null) share a shard, and total ``size`` per shard is
    balanced as far as the groups allow. A null size counts as 0. Slots are ordered by ``sort_key``;
    rows with equal sort and group keys get adjacent slots. All input columns are preserved, except
    that existing ``shard`` and ``slot`` columns are replaced. With fewer groups than shards, some
    shards stay empty.
    """
    keyed = df.select(
        F.struct("*").alias("row"),
        row_digest(group_key).alias("group"),
        F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"),
        sort_key.alias("identity"),
    )
    keyed = materialize(keyed)
    groups = keyed.groupBy("group").agg(F.sum("size").alias("size"))
    assignments, _ = _assign_groups(groups, n_shards, groups_per_bucket)
    sharded = materialize(
        null_safe_join(keyed, assignments.select("group", "shard"), ["group"])
    )
    ranked = rank_within(sharded, "shard", ["identity", "group"], "slot")
    data_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    return ranked.select(
        *(F.col("row")[name].alias(name) for name in data_cols), "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def partition_by_differencing(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Return a shard index for each size, balancing the shards given their initial ``loads``.

    The initial loads form one partial partition, and each size forms another. The two with the
    largest spread are repeatedly merged, pairing the largest subset of one with the smallest of
    the other, until a single partition remains.
    """
    heap = []

    def push(tiebreaker: int, subsets: list[tuple[int, list[int]]]) -> None:
        subsets.sort(key=itemgetter(0))
        heapq.heappush(heap, (subsets[0][0] - subsets[-1][0], tiebreaker, subsets))

    # Each subset is (total size, item indices). The sentinel index -1 - n identifies shard n.
    push(-1, [(load, [-1 - shard]) for shard, load in enumerate(loads)])
    for item, size in enumerate(sizes):
        push(item, [(0, [])] * (len(loads) - 1) + [(size, [item])])
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        push(tiebreaker, list(map(_merge_subsets, first, reversed(second))))
    shards = [0] * len(sizes)
    for _, items in heap[0][2]:
        sentinel = min(items)
        for item in items:
            if item != sentinel:
                shards[item] = -1 - sentinel
    return shards


def _merge_subsets(
    left: tuple[int, list[int]], right: tuple[int, list[int]]
) -> tuple[int, list[int]]:
    shorter, longer = sorted((left[1], right[1]), key=len)
    longer += shorter
    return left[0] + right[0], longer


def _assign_groups(
    groups: DataFrame, n_shards: int, groups_per_bucket: int
) -> tuple[DataFrame, list[int]]:
    """Return each group's ``shard`` and the shard loads. Tasks process one bucket at a time.

    Heavy groups (at most one in ``HEAVY_GROUP_FACTOR``) are assigned first, recursively. The rest
    are hashed into buckets and balanced in parallel, with each bucket correcting its share of the
    existing imbalance. One bucket is reserved for a final pass over the residual imbalance.
    """
    groups, metrics = materialize_with_metrics(
        groups, n=F.count("*"), total=F.sum("size"), largest=F.max("size")
    )
    n_buckets = max(1, -(-metrics["n"] // groups_per_bucket))
    total_size = metrics["total"] or 0
    heavy_threshold = HEAVY_GROUP_FACTOR * total_size // max(1, metrics["n"])
    assignments, loads = [], [0] * n_shards
    if n_buckets > 1 and metrics["largest"] > heavy_threshold:
        heavy_groups, loads = _assign_groups(
            groups.filter(F.col("size") > heavy_threshold), n_shards, groups_per_bucket
        )
        assignments = [heavy_groups]
        groups = groups.filter(F.col("size") <= heavy_threshold)
    bucketed = groups.withColumn(
        "bucket", F.pmod(F.xxhash64("group"), F.lit(n_buckets))
    )
    for bucket_filter in ("bucket > 0", "bucket = 0")[n_buckets == 1 :]:
        assignments.append(
            materialize(
                _balance_buckets(bucketed.filter(bucket_filter), loads, total_size)
            )
        )
        added_loads = dict(assignments[-1].groupBy("shard").sum("size").collect())
        loads = [load + added_loads.get(shard, 0) for shard, load in enumerate(loads)]
    return reduce(DataFrame.unionByName, assignments), loads


def _balance_buckets(
    bucketed: DataFrame, loads: list[int], total_size: int
) -> DataFrame:
    unassigned_size = max(1, total_size - sum(loads))

    def balance_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.select(["group", "size"]).sort_by("group")
        sizes = bucket["size"].to_pylist()
        bucket_size = sum(sizes)
        shards = partition_by_differencing(
            sizes, [load * bucket_size // unassigned_size for load in loads]
        )
        return bucket.append_column("shard", pa.array(shards, pa.int32()))

    return bucketed.groupBy("bucket").applyInArrow(
        balance_bucket, "group binary, size bigint, shard int"
    )

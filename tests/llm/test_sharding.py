from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df, generate_edge_case_rows, read_table_rows
from votetrail.llm import jobs, sharding


def validate_and_get_shard_sizes(rows, size_fn, group_key_fn):
    """Return sorted shard sizes, asserting that no group spans shards and slots are contiguous."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_group = {}
    for row in rows:
        shard_sizes[row.shard] += size_fn(row)
        slots_by_shard[row.shard].append(row.slot)
        assert shard_by_group.setdefault(group_key_fn(row), row.shard) == row.shard
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(shard_sizes.values())


def test_partition_by_differencing_matches_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    shards = sharding.partition_by_differencing(sizes, [0, 0])
    assert {size for size, shard in zip(sizes, shards) if shard == shards[0]} == {8, 6}
    assert sharding.partition_by_differencing([5, 3, 2], [0, 10, 10]) == [0, 0, 0]


def test_assign_shards_balances_skewed_groups_and_isolates_oversized_group(spark):
    rng = random.Random(1)
    items = [(f"own {n}", rng.randrange(1, 1_000)) for n in range(4_000)]
    items += [("giant", 500)] * 2_000 + [
        (f"heavy {n}", 20_000 * n) for n in range(1, 6)
    ]
    items_df = spark.createDataFrame(
        enumerate(items), "id int, item struct<name: string, n: int>"
    )
    shard_args = (F.col("item.n"), F.col("item.name"), F.col("id"), 8, 500)
    sharded_rows = sharding.assign_shards(items_df, *shard_args).collect()
    *other_sizes, max_size = validate_and_get_shard_sizes(
        sharded_rows, lambda row: row.item.n, lambda row: row.item.name
    )
    assert (
        max_size == 1_000_000
        and len(other_sizes) == 7
        and other_sizes[-1] - other_sizes[0] <= 20
    )
    assert_rows_equal(
        sharding.assign_shards(items_df.repartition(3), *shard_args), sharded_rows
    )


def test_edge_case_documents_are_written_in_slot_order(spark, tmp_path):
    rows = generate_edge_case_rows()
    shard_args = (F.octet_length("text"), F.col("text"), F.col("doc_id"), 4)
    sharded_df = sharding.assign_shards(make_documents_df(spark, rows), *shard_args)
    sharded_rows = sharded_df.collect()
    assert_rows_equal(
        [(*row[:2], row.size) for row in sharded_rows],
        [(*row, "clash") for row in rows],
    )
    assert (
        len(
            validate_and_get_shard_sizes(
                sharded_rows, lambda row: len(row.text or ""), lambda row: row.text
            )
        )
        == 4
    )
    sharding.write_shards(sharded_df, f"{tmp_path}/shards")
    slots = pq.read_table(f"{tmp_path}/shards/shard=1")["slot"].to_pylist()
    assert slots == list(range(sum(row.shard == 1 for row in sharded_rows)))


def test_sample_corpus_shards_are_balanced(spark, sample_dir):
    sharded_rows = jobs.balanced_shards(spark, sample_dir).collect()
    texts = {doc_id: text.encode() for doc_id, text in read_table_rows(sample_dir)}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in sharded_rows], expected)
    shard_sizes = validate_and_get_shard_sizes(
        sharded_rows, lambda row: row.size, lambda row: texts[row.doc_id]
    )
    assert len(shard_sizes) == 16 and shard_sizes[-1] - shard_sizes[0] <= 50

"""Exact Jaccard similarity self-join of documents over word shingles.

Candidates are generated from the pigeonhole signatures in :mod:`votetrail.llm.segments`:

1. Identical texts are deduplicated into one node. A node with enough unique segments to cover its
   whole probe budget (``units``) cannot match any other node and is pruned.
2. The remaining nodes add their segments and one-deletion neighbourhoods to an inverted index, and
   each spends its probe budget on the shortest posting lists.
3. Candidates are verified against the full shingle sets in tiles of bounded size; candidate pairs
   are never materialized. When grouping, nodes that match a common anchor are not compared with
   each other, so the cost of a near-duplicate cluster is linear in its size.

Posting lists are never truncated. The only approximation is that shingles and segments are compared
by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votetrail.functions.columns import digest
from votetrail.llm.batches import (
    Batches,
    split_batches,
    list_array,
    list_view,
    offsets_to_row_indices,
    chunk_row_ranges,
)
from votetrail.llm.frames import doc_id, text_hash, text_or_empty
from votetrail.llm.segments import (
    iter_band_segments,
    build_shingle_sets,
    verify_candidate_pairs,
)
from votetrail.operators.graphs import connected_components
from votetrail.operators.joins import null_safe_join, build_key_filter
from votetrail.sources.scratch import materialize
from votetrail.sources.table import create_empty_df

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SHINGLES_PER_BLOCK = 1 << 18
MIN_NODE_WEIGHT = 256

_POSTING_LIST_KEYS = ["signature", "deleted"]


def find_similar_groups(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``text_hash`` and ``leads`` for each row.
    Two documents match if the Jaccard similarity of their shingles is at least ``percent`` percent.
    ``component_id`` is the smallest id in the component, and ``leads`` flags its representative id
    and text. A text that is null or has no words matches nothing. Rows with duplicate ids are
    treated as separate documents; a null id is the representative only if the component has no
    other id. Other columns are ignored.
    """
    doc_nodes, sets = _build_nodes(docs, n_words, percent)
    index, probes = _build_index_and_probes(sets, percent)
    cores = materialize(_assign_cores(sets, probes, percent))
    edges = _verify(
        sets, index, probes, cores, percent, shingles_per_block, every_link=False
    )
    edges = edges.union(cores)

    joined = null_safe_join(doc_nodes, connected_components(edges), ["node"], "left")
    group_key = F.coalesce("component", "node", "serial")
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    grouped = materialize(
        joined.select("n_shingles", group_key.alias("group"), sort_key.alias("claim"))
    )
    representatives = grouped.groupBy("group").agg(F.min("claim").alias("leader"))
    return null_safe_join(grouped, representatives, ["group"]).selectExpr(
        "claim.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "claim.text_hash",
        "claim <=> leader AS leads",
    )


def find_similar_pairs(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return the similar ``(node, partner)`` pairs and the ``(doc_id, node)`` mapping.

    Each matching pair of distinct texts appears once. Identical texts share a node, and a text
    without words has none. The number of pairs is quadratic in the size of a near-duplicate
    cluster; :func:`find_similar_groups` avoids that cost.
    """
    doc_nodes, sets = _build_nodes(docs, n_words, percent)
    index, probes = _build_index_and_probes(sets, percent)
    cores = create_empty_df(docs.sparkSession, "node bigint, core bigint")
    edges = _verify(
        sets, index, probes, cores, percent, shingles_per_block, every_link=True
    )
    return edges, doc_nodes.select("doc_id", "node")


def _build_nodes(
    docs: DataFrame, n_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its deduplicated ``node``, and the ``shingles`` of candidate nodes."""
    if not 0 < percent <= 100:
        raise ValueError("the similarity must be from 1 to 100 percent")
    texts = docs.select(
        doc_id(), text_hash(), digest(text_or_empty()).alias("digest"), text_or_empty()
    )
    schema = "doc_id bigint, text_hash bigint, digest binary, n_shingles bigint, units array<int>"
    doc_stats = texts.mapInArrow(
        partial(_compute_shingle_stats, n_words=n_words, percent=percent), schema
    )
    doc_stats = materialize(
        doc_stats.withColumn("serial", F.monotonically_increasing_id())
    )
    by_text = doc_stats.filter("n_shingles > 0").groupBy("digest", "text_hash", "units")
    nodes = materialize(by_text.agg(F.min("serial").alias("node")))
    signature_fn = partial(_compute_signatures, n_words=n_words, percent=percent)
    signatures = texts.select("text_hash", "text").mapInArrow(
        signature_fn, "signature bigint, owner bigint"
    )
    candidates = materialize(_find_candidate_nodes(nodes, signatures))
    candidate_texts = build_key_filter(candidates.select("digest"))(texts)
    distinct_texts = candidate_texts.groupBy("digest").agg(
        F.first("text").alias("text")
    )
    shingle_fn = partial(_compute_shingles, n_words=n_words)
    sets = distinct_texts.join(candidates, "digest").mapInArrow(
        shingle_fn, "node bigint, shingles array<bigint>"
    )
    sets = materialize(sets.withColumn("size", F.size("shingles").cast("bigint")))
    return (
        null_safe_join(doc_stats, nodes.select("digest", "node"), ["digest"], "left"),
        sets,
    )


def _find_candidate_nodes(nodes: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return nodes with fewer unique segments than probe units in at least one band.

    ``owner`` identifies a text within a band, so exact duplicates do not count as sharing a
    segment. If two nodes collide on ``owner``, both are kept as candidates.
    """
    unique_counts = (
        signatures.groupBy("signature")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("n_private"))
    )
    return (
        nodes.select("*", F.posexplode("units").alias("step", "needed"))
        .withColumn("owner", F.expr("text_hash ^ step"))
        .withColumn("n_nodes", F.count("*").over(Window.partitionBy("owner")))
        .join(unique_counts, "owner", "left")
        .filter("zeroifnull(n_private) < needed OR n_nodes > 1")
        .select("node", "digest")
        .distinct()
    )


def _build_index_and_probes(
    sets: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Build the inverted index and select the posting lists that each node probes.

    A posting list is keyed by signature and by whether it holds full segments or one-deletion
    variants. Its ``central`` node is the probing node with the most candidates.
    """

    def build_entries(deleted: bool) -> DataFrame:
        schema = "node bigint, signature bigint, segment int, units int"
        entries = sets.mapInArrow(
            partial(_generate_index_entries, percent=percent, deleted=deleted), schema
        )
        return entries.withColumn("deleted", F.lit(deleted))

    # One-deletion variants are only ever compared with full segments.
    full_entries = materialize(build_entries(deleted=False))
    full_signatures = full_entries.select("signature").distinct().hint("shuffle_hash")
    deletion_entries = null_safe_join(
        build_entries(deleted=True), full_signatures, ["signature"], "left_semi"
    )
    index = full_entries.unionByName(materialize(deletion_entries))

    posting_counts = index.groupBy("signature").agg(
        F.count_if(~F.col("deleted")).alias("n_whole"),
        F.count_if("deleted").alias("n_deleted"),
    )
    posting_counts = posting_counts.filter("n_whole + n_deleted > 1").hint(
        "shuffle_hash"
    )
    own_band_entries = null_safe_join(
        index.filter("segment IS NOT NULL"), posting_counts, ["signature"], "left"
    )
    # A segment's first unit finds exact matches; its second finds segments differing by one shingle.
    lookups = own_band_entries.selectExpr(
        *("node", "segment", "units", "signature"),
        """stack(2,
            IF(deleted, 2, 1), false, coalesce(n_whole - int(NOT deleted), 0L),
            IF(deleted, NULL, 2), true, coalesce(n_deleted, 0L)) AS (unit, deleted, cost)""",
    )
    probes = materialize(_select_cheapest_probes(lookups.filter("unit IS NOT NULL")))
    central_nodes = probes.groupBy(*_POSTING_LIST_KEYS).agg(
        F.max(F.struct("total_cost", "node")).alias("central")
    )
    return index, materialize(
        null_safe_join(
            probes.select("node", *_POSTING_LIST_KEYS),
            central_nodes,
            _POSTING_LIST_KEYS,
        )
    )


def _select_cheapest_probes(lookups: DataFrame) -> DataFrame:
    """Select each node's cheapest lookups within budget, ranking a segment's unit 2 after unit 1."""
    node_window = Window.partitionBy("node")
    segment_window = Window.partitionBy("node", "segment")
    first_cost, second_cost = (
        F.expr(f"sum(IF(unit = {unit}, cost, 0))").over(segment_window)
        for unit in (1, 2)
    )
    unit_cost = F.when(F.col("unit") == 1, first_cost).otherwise(
        F.greatest(first_cost, second_cost)
    )
    return (
        lookups.repartition("node")
        .withColumn("price", unit_cost)
        .withColumn(
            "turn", F.dense_rank().over(node_window.orderBy("price", "segment", "unit"))
        )
        .filter("turn <= units AND cost > 0")
        .select(
            "node",
            *_POSTING_LIST_KEYS,
            "cost",
            F.sum("cost").over(node_window).alias("total_cost"),
        )
    )


def _assign_cores(sets: DataFrame, probes: DataFrame, percent: int) -> DataFrame:
    """Return the nodes that match their anchor, with that anchor as ``core``.

    A node's anchor is the most central node across the posting lists it probes.
    """
    anchors = probes.groupBy("node").agg(F.max("central")["node"].alias("core"))
    anchor_sets = sets.selectExpr("node AS core", "shingles AS theirs")
    overlap = F.size(F.array_intersect("shingles", "theirs")).cast("bigint")
    is_similar = (100 + percent) * overlap >= percent * (
        F.col("size") + F.size("theirs")
    )
    return (
        anchors.join(sets, "node")
        .join(anchor_sets, "core")
        .filter(is_similar)
        .select("node", "core")
    )


def _verify(
    sets: DataFrame,
    index: DataFrame,
    probes: DataFrame,
    cores: DataFrame,
    percent: int,
    shingles_per_block: int,
    every_link: bool,
) -> DataFrame:
    """Return candidate pairs that meet the similarity threshold, skipping pairs within a core.

    Probes are joined to posting lists block by block, and each joined pair of blocks is one tile.
    """
    probed_entries = null_safe_join(
        index, probes.drop("node").distinct(), _POSTING_LIST_KEYS
    )
    postings = materialize(
        probed_entries.selectExpr(
            *probes.columns, "false AS probes", "segment IS NULL AS visits"
        ).union(probes.selectExpr("*", "true", "false"))
    )
    node_blocks = materialize(_assign_blocks(postings, sets, cores, shingles_per_block))
    # A node with no probes has no match in its own band.
    block_postings = postings.join(node_blocks, "node").filter("has_probes OR visits")
    posting_lists = block_postings.groupBy(
        *_POSTING_LIST_KEYS, "probes", "core", "block"
    )
    posting_lists = materialize(
        posting_lists.agg(F.collect_list("node").alias("nodes"))
    )
    index_side = posting_lists.filter("NOT probes").selectExpr(
        *_POSTING_LIST_KEYS, "core", "block", "nodes AS indexed"
    )
    probe_side = posting_lists.filter("probes").selectExpr(
        *_POSTING_LIST_KEYS,
        "core AS own_core",
        "block AS own_block",
        "nodes AS probing",
    )
    # Join at core level first so that blocks of the same core are never paired.
    core_pairs = null_safe_join(
        probe_side,
        index_side.select(*_POSTING_LIST_KEYS, "core").distinct(),
        _POSTING_LIST_KEYS,
    )
    block_pairs = null_safe_join(
        core_pairs.filter("(core = own_core) IS NOT TRUE"),
        index_side,
        [*_POSTING_LIST_KEYS, "core"],
    )
    tile = F.xxhash64(
        F.least("own_block", "block"), F.greatest("own_block", "block")
    ).alias("tile")
    pair_nodes = F.array_union("probing", "indexed")
    candidates = materialize(
        block_pairs.filter(F.size(pair_nodes) > 1).select(tile, "probing", "indexed")
    )
    distinct_nodes = F.array_distinct(F.flatten(F.collect_list(pair_nodes)))
    tile_nodes = candidates.groupBy("tile").agg(distinct_nodes.alias("nodes"))
    tile_sets = tile_nodes.selectExpr("tile", "explode(nodes) AS node").join(
        sets.drop("size"), "node"
    )

    def verify_tile(candidate_table: pa.Table, shingle_table: pa.Table) -> pa.Table:
        return verify_candidate_pairs(
            candidate_table, shingle_table, percent, every_link
        )

    tiles = candidates.groupBy("tile").cogroup(
        tile_sets.withColumnRenamed("tile", "of").groupBy("of")
    )
    return tiles.applyInArrow(verify_tile, "node bigint, partner bigint")


def _assign_blocks(
    postings: DataFrame, sets: DataFrame, cores: DataFrame, shingles_per_block: int
) -> DataFrame:
    """Return each node's ``core`` and ``block``, co-locating nodes that share a central node."""
    region = F.max("central")["node"].alias("region")
    nodes = postings.groupBy("node").agg(region, F.max("probes").alias("has_probes"))
    nodes = nodes.join(sets.select("node", "size"), "node").join(cores, "node", "left")
    nodes = nodes.withColumn("crowd", F.xxhash64("region", F.isnull("core")))
    total_weight = F.sum(F.greatest("size", F.lit(MIN_NODE_WEIGHT)))
    block_counts = nodes.groupBy("crowd").agg(
        F.ceil(total_weight / shingles_per_block).alias("n_blocks")
    )
    block = F.xxhash64("crowd", F.pmod(F.xxhash64("node"), "n_blocks")).alias("block")
    return null_safe_join(nodes, block_counts, ["crowd"]).select(
        "node", "has_probes", "core", block
    )


def _compute_shingle_stats(
    batches: Batches, n_words: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its shingle count and its probe budget in each of its bands."""
    for batch in split_batches(batches, "text"):
        shingles, offsets = build_shingle_sets(batch["text"], n_words)
        units = [[] for _ in range(len(batch))]
        for band in iter_band_segments(shingles, offsets, percent):
            for row, row_units in zip(band.rows.tolist(), band.units.tolist()):
                units[row].append(row_units)
        stats = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(np.diff(offsets))
        )
        yield stats.append_column("units", pa.array(units, pa.list_(pa.int32())))


def _compute_signatures(
    batches: Batches, n_words: int, percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        for step, band in enumerate(
            iter_band_segments(*build_shingle_sets(batch["text"], n_words), percent)
        ):
            hashes = batch["text_hash"].to_numpy()[
                band.rows[offsets_to_row_indices(band.segment_offsets)]
            ]
            yield pa.record_batch(
                {"signature": band.signatures, "owner": hashes ^ step}
            )


def _compute_shingles(batches: Batches, n_words: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        shingles = list_array(*build_shingle_sets(batch["text"], n_words))
        yield pa.record_batch({"node": batch["node"], "shingles": shingles})


def _generate_index_entries(
    batches: Batches, percent: int, deleted: bool
) -> Iterator[pa.RecordBatch]:
    """Yield one index entry per segment, or per shingle if ``deleted``.

    ``segment`` is null outside the node's own band.
    """
    for batch in batches:
        for start, end in chunk_row_ranges(list_view(batch["shingles"])[1], 1 << 19):
            chunk = batch.slice(start, end - start)
            for step, band in enumerate(
                iter_band_segments(*list_view(chunk["shingles"]), percent)
            ):
                segments = (
                    band.segment_of if deleted else np.arange(band.segment_offsets[-1])
                )
                rows = offsets_to_row_indices(band.segment_offsets)[segments]
                segment_positions = (segments - band.segment_offsets[rows]).astype(
                    np.int32
                )
                yield pa.record_batch(
                    {
                        "node": chunk["node"].take(band.rows[rows]),
                        "signature": band.deletions if deleted else band.signatures,
                        "segment": (
                            pa.nulls(len(rows), pa.int32())
                            if step
                            else segment_positions
                        ),
                        "units": band.units[rows].astype(np.int32),
                    }
                )

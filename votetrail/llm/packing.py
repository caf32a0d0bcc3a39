"""Pack documents into as few fixed-capacity training sequences as possible."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.llm.batches import (
    Batches,
    binary_array,
    split_batches,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from votetrail.llm.frames import doc_id, rank_within, text_or_empty
from votetrail.llm.packing_plan import PATTERN_DEPTH, Layout, plan_layouts
from votetrail.llm.tokenizer import broadcast_encoder
from votetrail.sources.scratch import materialize

CAPACITY = 4_096

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers). A null or empty text yields one piece containing only ``end_id``. Each
    row is a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_and_split(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            token_ids, offsets = get_encoder().encode(batch["text"], end_id)
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            rows = offsets_to_row_indices(piece_offsets)
            piece_indices = np.arange(len(rows)) - piece_offsets[rows]
            bounds = np.append(offsets[rows] + piece_indices * capacity, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": binary_array(token_ids, bounds),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(encode_and_split, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, depth: int = PATTERN_DEPTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns
    are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. The planner only
    receives the length histogram. The n-th piece of each length takes the plan's n-th slot of that
    length, so ties are broken by id regardless of partitioning. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        pieces.select("doc_id", "piece", "length", F.struct("*").alias("row"))
    )
    placements = _build_placements(
        pieces.sparkSession,
        plan_layouts(_length_histogram(materialized, capacity), depth),
    )
    ranked = rank_within(materialized, "length", ["doc_id", "piece"], "rank")
    joined = ranked.join(F.broadcast(placements), "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div times AS sequence_id",
        "first_offset + (rank - first_rank) % times * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, with ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_bucket = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_bucket).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _build_placements(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build one row per layout run, mapping a length and rank range to its first sequence and offset."""
    rows, next_rank_by_length, sequence_id = [], {}, 0
    for runs, n_sequences in layouts:
        offset = 0
        for length, n_pieces in runs:
            first_rank = next_rank_by_length.get(length, 0)
            next_rank_by_length[length] = first_rank + n_pieces * n_sequences
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank_by_length[length],
                    n_pieces,
                    sequence_id,
                    offset,
                )
            )
            offset += length * n_pieces
        sequence_id += n_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_PLACEMENT_COLUMNS, columns))))

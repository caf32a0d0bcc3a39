from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    token_ids_to_bytes,
    reference_token_ids,
    generate_edge_case_rows,
    read_table_rows,
)
from votetrail.llm import jobs, packing, packing_plan
from votetrail.llm.tokenizer import get_tokenizer_path


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*reference_token_ids(jobs.WORD_TOKENIZER, text), 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_token_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_token_ids), token_ids_to_bytes(
                piece_token_ids
            )


def validate_and_count_sequences(packed_rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_least_squares_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    matrix = rng.random((12, 60))
    target = rng.normal(1, 1, 12)
    solution = packing_plan.non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and gradient.max() < 1e-8
    assert np.abs(gradient[solution > 0]).max() < 1e-8


def test_plan_uses_fewer_sequences_than_best_fit_decreasing():
    histogram = np.zeros(65, int)
    histogram[[33, 18, 17, 14]] = [600, 600, 600, 1200]
    assert (
        sum(layout.repeats for layout in packing_plan.best_fit_decreasing(histogram))
        == 1100
    )
    assert sum(layout.repeats for layout in packing_plan.plan_layouts(histogram)) == 900


@pytest.mark.parametrize(
    "counts",
    [
        {},
        {1: 10**10},
        {4096: 3, 4095: 2, 1: 1},
        {2049: 5, 2048: 5},
        dict.fromkeys(range(1, 4097), 7),
    ],
)
def test_plan_allocates_one_slot_per_piece(counts):
    histogram = np.zeros(4097, np.int64)
    histogram[list(counts)] = list(counts.values())
    slot_counts = Counter()
    for runs, repeats in packing_plan.plan_layouts(histogram):
        assert 0 < sum(length * count for length, count in runs) <= 4096 and repeats > 0
        for length, count in runs:
            slot_counts[length] += count * repeats
    assert slot_counts == counts


def test_packing_round_trip_preserves_edge_case_documents(spark):
    rows = generate_edge_case_rows()
    tokenizer_path = get_tokenizer_path(jobs.WORD_TOKENIZER)
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(
            make_documents_df(spark, rows), tokenizer_path, 1, 200
        ),
        200,
    )
    packed_rows = packed_df.collect()
    assert_rows_equal([row[:5] for row in packed_rows], expected_pieces(rows, 200))
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_rows, 200)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in packed_rows
    )


def test_rejects_piece_exceeding_capacity(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 11)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        packing.pack_pieces(pieces_df, 10)


def test_packing_is_near_optimal_on_sample_corpus(spark, sample_dir):
    packed_rows = jobs.pack_documents(spark, sample_dir).collect()
    pieces = expected_pieces(read_table_rows(sample_dir), 4096)
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*row[:4], zlib.crc32(row[4])) for row in pieces],
    )
    assert (
        validate_and_count_sequences(packed_rows, 4096)
        <= sum(row.length for row in packed_rows) / 4096 + 2
    )

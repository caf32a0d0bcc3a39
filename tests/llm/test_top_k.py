from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import add_conflicting_columns
from votetrail.llm import top_k


def brute_force_top_k(queries, candidates, k):
    def get_distinct_valid_rows(rows):
        non_null_rows = (row for row in rows if None not in row and None not in row[1])
        return {(vec_id, tuple(vector)) for vec_id, vector in non_null_rows}

    for query_id, query in get_distinct_valid_rows(queries):
        other_candidates = (
            row for row in get_distinct_valid_rows(candidates) if row[0] != query_id
        )
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in other_candidates
        )
        yield from (
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(ranked[:k])
        )


@pytest.mark.parametrize(("n_plain", "k"), [(900, 5), (2, 50)])
def test_search_matches_brute_force(spark, n_plain, k):
    rng = np.random.default_rng(1)
    scales = rng.lognormal(3, 1.5, (n_plain, 1))
    random_vectors = (
        (rng.normal(size=(n_plain, 9)) * scales / np.arange(1, 10)).astype(int).tolist()
    )
    edge_cases = [
        [0] * 9,
        [],
        [5],
        [-(10**9)] * 2,
        [-(10**9), 1 - 10**9],
        None,
        [1, None],
    ]
    rows = [
        *enumerate(edge_cases + random_vectors + [random_vectors[0]] * (n_plain // 2)),
        (None, [9]),
        (2, [5]),
    ]
    queries = rows[:9] + rows[9:-2:17]
    input_dfs = (
        add_conflicting_columns(
            spark.createDataFrame(input_rows, "vec_id bigint, vector array<bigint>")
        )
        for input_rows in (queries, rows)
    )
    result_df = top_k.top_k_inner_products(
        *input_dfs, k, candidates_per_block=300, queries_per_block=40
    )
    assert_rows_equal(result_df, brute_force_top_k(queries, rows, k))


def test_search_prunes_most_inner_products(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(8_000, 32)) * 1_000 / np.arange(1, 33)).astype(int)
    norms = np.linalg.norm(vectors, axis=1)
    table = pa.table(
        {"vec_id": range(8_000), "vector": vectors.tolist(), "norm": norms}
    )
    block = top_k._VectorBlock(table, np.linalg.svd(vectors.T @ vectors)[0], 8)
    score_counts = []
    original_exact_scores = top_k._exact_scores

    def exact_scores_spy(*args):
        score_counts.append(len(args[-1]))
        return original_exact_scores(*args)

    monkeypatch.setattr(top_k, "_exact_scores", exact_scores_spy)
    top_k._search_top_k(block.like(table[:50]), block, np.full(50, -np.inf), 10)
    assert sum(score_counts) < 0.1 * 50 * 8_000


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    embeddings_df = spark.createDataFrame(
        enumerate(vectors), "id int, embedding array<float>"
    )
    expected = [[512, -1], [], None, None, None, None]
    assert_rows_equal(
        embeddings_df.select("id", top_k.quantize(F.col("embedding"), 1024)),
        enumerate(expected),
    )

"""Exact top-k maximum inner product search with upper-bound pruning.

Vectors are scanned by descending norm (Teflioudi et al., "LEMP", 2015) and their scores bounded by
partial inner products in the singular vector basis (Li et al., "FEXIPRO", 2017). The bounds are
used only for pruning: every returned score is computed with integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.llm.batches import (
    Batches,
    list_view,
    lengths_to_offsets,
    offsets_to_row_indices,
    cache_per_worker,
)
from votetrail.operators.ranking import top_k_per_key
from votetrail.sources.scratch import materialize_with_metrics

CANDIDATES_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 4_096
CANDIDATES_PER_STEP = 256
HEAD_ENERGY = 0.9
BANDS_PER_DOUBLING = 4

# Relative to the product of two norms, and well above the rounding error of a bound.
_BOUND_TOLERANCE = 1e-9
_VALUES_PER_PRODUCT = 1 << 21


def quantize(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    values = embedding.cast("array<double>")
    all_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` candidates.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and a query
    never matches its own id. Rows with a null id, vector or component are dropped, duplicate rows
    count once, and queries that share an id share a ranking. Shorter vectors are zero-padded. Other
    columns are ignored. A score that overflows 64 bits raises an error.

    A first pass over the largest-norm candidates gives each query a score threshold. The query is
    then shuffled only to blocks whose norms are large enough to reach that threshold. Neither input
    is broadcast in full.
    """
    spark = candidates.sparkSession
    metrics = {"n": F.count("*"), "width": F.max(F.size("vector"))}
    queries, query_stats = materialize_with_metrics(
        _prepare_vectors(queries), **metrics
    )
    candidates, candidate_stats = materialize_with_metrics(
        _prepare_vectors(candidates), **metrics
    )
    basis = _compute_singular_basis(
        candidates, max(query_stats["width"] or 1, candidate_stats["width"] or 1)
    )
    top_by_norm = (
        candidates.orderBy(F.desc("norm"), "vec_id")
        .limit(candidates_per_block)
        .toArrow()
    )
    get_seed_block = cache_per_worker(spark, _VectorBlock, top_by_norm, *basis)

    def add_thresholds(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            thresholds = np.full(len(batch), -np.inf)
            _search_top_k(get_seed_block().like(batch), get_seed_block(), thresholds, k)
            yield batch.append_column("floor", pa.array(thresholds))

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        thresholds = query_table["floor"].to_numpy().copy()
        return _search_top_k(
            get_seed_block().like(query_table),
            get_seed_block().like(candidate_table),
            thresholds,
            k,
        )

    n_query_blocks = max(1, -(-query_stats["n"] // queries_per_block))
    candidate_block, n_blocks_to_search = _block_by_norm(
        candidates, candidates_per_block
    )
    with_thresholds = queries.mapInArrow(
        add_thresholds, f"{queries.schema.toDDL()}, floor double"
    )
    tiled_queries = with_thresholds.filter(n_blocks_to_search > 0).select(
        "*",
        F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_query_blocks)).alias(
            "query_block"
        ),
        F.explode(F.sequence(F.lit(0), n_blocks_to_search - 1)).alias("block"),
    )
    tiled_candidates = candidates.select(
        "*",
        F.explode(F.expr(f"sequence(0L, {n_query_blocks - 1}L)")).alias("query_block"),
        candidate_block.alias("block"),
    )
    tiles = tiled_queries.groupBy("query_block", "block").cogroup(
        tiled_candidates.groupBy("query_block", "block")
    )
    matches = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    top_matches = top_k_per_key(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid = typed.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).distinct()
    squared_norm = F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    return valid.withColumn("norm", F.sqrt(squared_norm))


def _compute_singular_basis(rows: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors as columns and how many capture ``HEAD_ENERGY``."""

    def compute_partial_gram(batches: Batches) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            vectors = _to_matrix(batch["vector"], width).astype(float)
            gram += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_grams = rows.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    cells = partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(width * width)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    singular_vectors, energy, _ = np.linalg.svd(gram.reshape(width, width))
    return singular_vectors, 1 + int(
        np.searchsorted(np.cumsum(energy), HEAD_ENERGY * energy.sum())
    )


def _block_by_norm(candidates: DataFrame, block_size: int) -> tuple[Column, Column]:
    """Return a candidate's block id and how many leading blocks can reach a query's ``floor``.

    Blocks are numbered by descending norm band, and each band is hash-partitioned into blocks.
    """

    def to_band(norm: Column) -> Column:
        return F.floor(BANDS_PER_DOUBLING * F.log2(F.greatest(norm, F.lit(1.0)))).cast(
            "int"
        )

    candidate_band = to_band(F.col("norm"))
    band_sizes = dict(candidates.groupBy(candidate_band).count().collect())
    n_bands = max(band_sizes, default=0) + 1
    blocks_per_band = [
        -(-band_sizes.get(band, 0) // block_size) for band in reversed(range(n_bands))
    ]
    band_offsets = F.lit(lengths_to_offsets(blocks_per_band)[::-1].tolist()).cast(
        "array<bigint>"
    )
    start = band_offsets[candidate_band + 1]
    end = band_offsets[candidate_band]
    min_band = to_band(F.try_divide("floor", "norm") * (1 - _BOUND_TOLERANCE))
    block = start + F.pmod(F.xxhash64("vec_id", "vector"), end - start)
    return block, band_offsets[F.least(min_band, F.lit(n_bands))]


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    values, offsets = list_view(vectors)
    rows = offsets_to_row_indices(offsets)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[rows, np.arange(len(values)) - offsets[rows]] = values
    return matrix


class _VectorBlock:
    """A block of vectors with sketches whose inner products are upper bounds on the exact ones.

    A ``sketch`` holds the leading rotated components and the norm of the rest (Cauchy-Schwarz).
    """

    def __init__(
        self, rows: pa.Table | pa.RecordBatch, singular_vectors: np.ndarray, n_head: int
    ):
        self._basis = singular_vectors, n_head
        self.ids = rows["vec_id"].to_numpy()
        self.norms = rows["norm"].to_numpy()
        self.vectors = _to_matrix(rows["vector"], len(singular_vectors))
        rotated = self.vectors.astype(float) @ singular_vectors
        tail_norms = np.linalg.norm(rotated[:, n_head:], axis=1)
        self.sketch = np.column_stack(
            [rotated[:, :n_head], tail_norms, self.norms * _BOUND_TOLERANCE**0.5]
        )

    def like(self, rows: pa.Table | pa.RecordBatch) -> _VectorBlock:
        """Build a block from ``rows`` using this block's basis."""
        return type(self)(rows, *self._basis)


def _search_top_k(
    queries: _VectorBlock, candidates: _VectorBlock, thresholds: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates that score at or above its threshold.

    ``thresholds`` is updated in place with the k-th best score found so far.
    """
    top_matches = np.empty((3, 0), np.int64)
    order = np.argsort(-candidates.norms)
    for start in range(0, len(order), CANDIDATES_PER_STEP):
        chunk = order[start : start + CANDIDATES_PER_STEP]
        active = np.flatnonzero(
            queries.norms * candidates.norms[chunk[0]] * (1 + _BOUND_TOLERANCE)
            >= thresholds
        )
        if not len(active):
            break
        upper_bounds = queries.sketch[active] @ candidates.sketch[chunk].T
        rows, columns = np.nonzero(upper_bounds >= thresholds[active, None])
        ids_differ = queries.ids[active[rows]] != candidates.ids[chunk[columns]]
        rows = active[rows[ids_differ]]
        columns = chunk[columns[ids_differ]]
        scores = _exact_scores(queries, candidates, rows, columns)
        matches = np.stack([rows, candidates.ids[columns], scores])
        top_matches = np.hstack([top_matches, matches[:, scores >= thresholds[rows]]])
        top_matches = top_matches[
            :, np.lexsort((top_matches[1], -top_matches[2], top_matches[0]))
        ]
        rank = (
            1
            + np.arange(top_matches.shape[1])
            - np.searchsorted(top_matches[0], top_matches[0])
        )
        thresholds[top_matches[0, rank == k]] = top_matches[2, rank == k]
        top_matches = top_matches[:, rank <= k]
    return pa.table(
        {
            "query_id": queries.ids[top_matches[0]],
            "vec_id": top_matches[1],
            "score": top_matches[2],
        }
    )


def _exact_scores(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    chunk_size = max(1, _VALUES_PER_PRODUCT // queries.vectors.shape[1])
    may_overflow = queries.norms.max() * candidates.norms.max() >= 2.0**62
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        left = queries.vectors[rows[chunk]]
        right = candidates.vectors[columns[chunk]]
        if (
            may_overflow
            and np.abs((left.astype(float) * right).sum(axis=1)).max() >= 2.0**63
        ):
            raise OverflowError("an inner product does not fit into 64 bits")
        scores[chunk] = np.einsum("ij,ij->i", left, right)
    return scores

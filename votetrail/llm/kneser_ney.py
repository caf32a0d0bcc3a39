"""Interpolated modified Kneser-Ney n-gram model, stored and evaluated as DataFrames.

Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

Symbols are UTF-8 bytes, so every script is covered and no vocabulary cutoff is needed. Each n-gram
is encoded losslessly as an integer whose base-256 digits are a leading 1 followed by its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votetrail.llm.batches import (
    Batches,
    RaggedArray,
    binary_array,
    split_batches,
    byte_view,
    filter_values,
    list_array,
    cache_per_worker,
    row_sums,
)
from votetrail.llm.frames import most_frequent_filter, text_or_empty
from votetrail.sources.scratch import materialize, materialize_with_metrics

ORDER = 5
MAX_ORDER = 7
MAX_COMMON_GRAMS = 500_000
N_SYMBOLS = 256

# Keep batches small: each input byte expands to several 64-bit values.
TEXT_BATCH_BYTES = 1 << 20

# Discounts for counts of 1, 2 and 3+, used when counts of counts are too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Sentinel bytes that never occur in valid UTF-8.
BEGIN, END, STUTTER = 0xFF, 0xFE, 0xFD

# Costs are fixed-point integers so that their sums do not depend on partitioning.
_COST_PER_NAT = 1 << 24


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model with one table row per ``gram``, across all orders.

    ``discounted`` is the n-gram's discounted probability, and ``backoff`` its weight as a context.
    """

    order: int
    table: DataFrame


def train(texts: DataFrame, order: int = ORDER) -> KneserNeyModel:
    """Fit the model on the full ``text`` of every row. Empty input gives a uniform distribution."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    metric_exprs = {f"n{freq}": F.count_if(F.col("n") == freq) for freq in (1, 2, 3, 4)}
    counts = _count_ngrams(texts, order)
    counts_by_order = []
    for length in range(order, 0, -1):
        counts, counts_of_counts = materialize_with_metrics(counts, **metric_exprs)
        d1, d2, d3_plus = discounts(counts_of_counts)
        discount = (
            F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3_plus)
        )
        counts_by_order.append(counts.withColumn("discount", discount))
        # Lower orders use continuation counts: the number of distinct preceding symbols.
        suffix = _suffix(F.col("gram"), length - 1).alias("gram")
        counts = counts.groupBy(suffix).agg(F.count("*").alias("n"))

    # Window partitions are bounded: each context has at most N_SYMBOLS rows.
    context = F.shiftright("gram", 8)
    context_window = Window.partitionBy(context)
    total = F.sum("n").over(context_window)
    probabilities = reduce(DataFrame.unionByName, counts_by_order).select(
        "gram",
        context.alias("context"),
        ((F.col("n") - F.col("discount")) / total).alias("discounted"),
        (F.sum("discount").over(context_window) / total).alias("backoff"),
    )
    stacked = probabilities.selectExpr(
        "stack(2, gram, discounted, NULL, context, NULL, backoff) AS (gram, discounted, backoff)"
    )
    table = stacked.groupBy("gram").agg(
        *(F.max(name).alias(name) for name in stacked.columns[1:])
    )
    return KneserNeyModel(order, materialize(table))


def discounts(counts_of_counts: Mapping[str, int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the counts of counts ``n1`` to ``n4``."""
    n = [0, *(counts_of_counts[f"n{freq}"] for freq in (1, 2, 3, 4))]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def compute_perplexities(
    docs: DataFrame,
    model: KneserNeyModel,
    keep_cols: list[Column],
    max_common_grams: int = MAX_COMMON_GRAMS,
) -> DataFrame:
    """Return ``keep_cols`` and the per-byte ``perplexity`` of each row's full ``text``.

    The end-of-text marker is also scored, so it is the only symbol in a null or empty text.

    The cost of each distinct n-gram in ``docs`` comes from a join with the model, partitioned by
    n-gram. Up to ``max_common_grams`` frequent n-grams are then broadcast to avoid shuffling hot
    keys, and all other occurrences are joined. The limit affects performance only, not results.
    """
    order = model.order
    costs = materialize(_add_ngram_costs(_count_ngrams(docs, order), model))
    is_common = most_frequent_filter(costs, "n", max_common_grams)
    common = (
        costs.where(is_common)
        .toArrow()
        .sort_by([("n", "descending")])
        .drop_columns("n")
    )
    get_cost_lookup = cache_per_worker(docs.sparkSession, _build_cost_lookup, common)

    def sum_common_costs(batches: Batches) -> Iterator[pa.RecordBatch]:
        index, common_costs = get_cost_lookup()
        for batch in split_batches(batches, "text", TEXT_BATCH_BYTES):
            grams, offsets = extract_byte_ngrams(batch["text"], order)
            positions = index.get_indexer(grams)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "n_symbols": np.diff(offsets),
                    "cost": row_sums(common_costs[positions], offsets),
                    "rare": list_array(*filter_values(grams, offsets, positions < 0)),
                }
            )

    texts = docs.select(F.struct(*keep_cols).alias("row"), text_or_empty())
    schema = (
        f"{texts.schema[:1].toDDL()}, n_symbols bigint, cost bigint, rare array<bigint>"
    )
    partial_costs = texts.mapInArrow(sum_common_costs, schema)
    partial_costs = materialize(
        partial_costs.withColumn("serial", F.monotonically_increasing_id())
    )
    rare_costs = (
        partial_costs.select("serial", F.explode("rare").alias("gram"))
        .join(costs.where(~is_common), "gram")
        .groupBy("serial")
        .agg(F.sum("cost").alias("rare_cost"))
    )
    nats = (F.col("cost") + F.zeroifnull("rare_cost")) / _COST_PER_NAT
    scored = partial_costs.join(rare_costs, "serial", "left")
    return scored.select("row.*", F.exp(nats / F.col("n_symbols")).alias("perplexity"))


def extract_byte_ngrams(texts: pa.Array, order: int) -> RaggedArray:
    """Return each text's n-grams, one ending at each byte and one at the end-of-text marker."""
    parts = (bytes([BEGIN] * (order - 1)), texts.cast(pa.binary()), bytes([END]))
    data, offsets = byte_view(pc.binary_join_element_wise(*parts, b""))
    symbols = np.concatenate([data, np.zeros(8, np.uint8)])
    symbols[_find_word_repeats(data)] = STUTTER
    windows = np.ndarray(len(data), ">u8", symbols, strides=(1,))
    in_bounds = np.ones(len(data), bool)
    in_bounds[offsets[1:, None] - np.arange(1, order)] = False
    grams = (windows >> np.uint64(64 - 8 * order)).view(np.int64)[in_bounds]
    grams |= 1 << 8 * order
    return grams, offsets - (order - 1) * np.arange(len(offsets))


def _find_word_repeats(data: np.ndarray) -> np.ndarray:
    """Return the position of the space before each word that equals both preceding words.

    The word must also be followed by a space. A short n-gram window cannot detect repeated words,
    so a dedicated symbol at these positions lets the model learn how rare they are in training.
    """
    spaces = np.flatnonzero(data == ord(" "))
    if len(spaces) < 4:
        return spaces[:0]
    words = binary_array(data, spaces)
    is_repeat = pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    return spaces[2:-1][is_repeat[1:] & is_repeat[:-1]]


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    count_fn = partial(_count_batch_ngrams, order=order)
    counts = texts.select(text_or_empty()).mapInArrow(count_fn, "gram bigint, n bigint")
    return counts.groupBy("gram").agg(F.sum("n").alias("n"))


def _count_batch_ngrams(batches: Batches, order: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", TEXT_BATCH_BYTES):
        grams, counts = np.unique(
            extract_byte_ngrams(batch["text"], order)[0], return_counts=True
        )
        yield pa.record_batch({"gram": grams, "n": counts})


def _suffix(gram: Column, length: int) -> Column:
    return gram % N_SYMBOLS**length + N_SYMBOLS**length


def _add_ngram_costs(counts: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add ``cost``, the negative log-probability of each n-gram's last symbol given its context."""
    lengths = range(1, model.order + 1)
    suffixes = [_suffix(F.col("gram"), length) for length in lengths]
    join_keys = [
        key for suffix in suffixes for key in (suffix, F.shiftright(suffix, 8))
    ]
    lookups = counts.select(
        "gram", "n", F.posexplode(F.array(*join_keys)).alias("at", "key")
    )
    joined = lookups.join(model.table.withColumnRenamed("gram", "key"), "key", "left")

    def get_model_value(pos: int, column: str, default: float) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("at") == pos, F.col(column))), F.lit(default)
        )

    probability = F.lit(1 / N_SYMBOLS)
    for pos in range(0, len(join_keys), 2):
        backoff_term = get_model_value(pos + 1, "backoff", 1.0) * probability
        probability = get_model_value(pos, "discounted", 0.0) + backoff_term
    cost = F.rint(-F.log(probability) * _COST_PER_NAT).cast("bigint")
    return joined.groupBy("gram", "n").agg(cost.alias("cost"))


def _build_cost_lookup(common: pa.Table) -> tuple[pd.Index, np.ndarray]:
    """Build an n-gram hash index and a cost array with a trailing 0 for misses (index -1)."""
    return pd.Index(common["gram"].to_numpy()), np.append(common["cost"].to_numpy(), 0)

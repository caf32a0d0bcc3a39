"""Frequent itemset mining with a maximum itemset size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.sources.scratch import materialize


def frequent_itemsets(
    baskets: DataFrame,
    items_col: str,
    weight_cols: Sequence[str],
    is_frequent: Column,
    max_size: int,
) -> DataFrame:
    """Return each ``itemset`` of up to ``max_size`` items whose weight sums pass ``is_frequent``.

    ``items_col`` must hold sorted arrays without duplicates, and ``is_frequent`` must be
    anti-monotone: an itemset can be frequent only if its subsets are. Only frequent itemsets are
    extended, one item at a time (Apriori), so a large basket is not expanded into all of its
    subsets. FP-growth has no size limit and would enumerate them all.
    """
    empty_itemset = F.slice(items_col, 1, 0)
    prefixes = baskets.select(
        empty_itemset.alias("itemset"), F.col(items_col).alias("rest"), *weight_cols
    )
    weight_sums = [F.sum(name).alias(name) for name in weight_cols]
    levels = []
    for _ in range(max_size):
        candidates = prefixes.select(
            "*", F.posexplode("rest").alias("index", "item")
        ).selectExpr(
            "array_append(itemset, item) AS itemset",
            "slice(rest, index + 2, size(rest)) AS rest",
            *weight_cols,
        )
        levels.append(
            materialize(
                candidates.groupBy("itemset").agg(*weight_sums).filter(is_frequent)
            )
        )
        prefixes = candidates.join(levels[-1], "itemset", "left_semi")
    return reduce(DataFrame.unionByName, levels)

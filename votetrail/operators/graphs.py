"""Graph algorithms as iterative joins, with an iteration count logarithmic in the path length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.operators.joins import null_safe_join
from votetrail.sources.scratch import materialize, materialize_with_metrics


def find_roots(parents: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth``, given one ``(node, parent)`` row per node.

    A null parent marks a root. Nodes whose path leads into a cycle are dropped. Each iteration uses
    pointer jumping to double the distance covered by unresolved nodes. Depths are contiguous, so
    once an iteration resolves no nodes, all remaining nodes lead into cycles.
    """
    paths = parents.select(
        "node",
        F.coalesce("parent", "node").alias("ancestor"),
        F.col("parent").isNotNull().cast("bigint").alias("hops"),
        F.col("parent").isNull().alias("arrived"),
    )
    resolved_parts = []
    while True:
        paths, metrics = materialize_with_metrics(
            paths, n=F.count("*"), arrived=F.count_if("arrived")
        )
        resolved_parts.append(paths.filter("arrived"))
        if metrics["arrived"] in (0, metrics["n"]):
            resolved = reduce(DataFrame.unionByName, resolved_parts)
            return resolved.selectExpr("node", "ancestor AS root", "int(hops) AS depth")
        unresolved = paths.filter("NOT arrived")
        ancestor_paths = reduce(
            DataFrame.unionByName, resolved_parts, unresolved
        ).selectExpr(
            "node AS ancestor",
            "ancestor AS further",
            "hops AS more_hops",
            "arrived AS at_root",
        )
        paths = null_safe_join(unresolved, ancestor_paths, ["ancestor"]).selectExpr(
            "node",
            "further AS ancestor",
            "hops + more_hops AS hops",
            "at_root AS arrived",
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for a two-column edge list.

    Each component is identified by its smallest node, which gets no row of its own. This is the
    alternating large-star and small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). The edge count never grows, and neighbours are only aggregated
    with ``min``, so high-degree nodes are not a bottleneck.
    """
    endpoint_cols = edges.columns
    ordered_edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    ordered_edges = materialize(ordered_edges.filter("high > low").distinct())
    while not _is_star_forest(ordered_edges):
        ordered_edges = materialize(_small_star(_large_star(ordered_edges)))
    return ordered_edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return null_safe_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = null_safe_join(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.bool_or("is_high").alias("leaf")
    )
    return degrees.filter("leaf AND n > 1").isEmpty()

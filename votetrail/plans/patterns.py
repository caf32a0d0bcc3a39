"""Analyze feedback on generated SQL by pattern, shape and referenced columns.

A *pattern* is the hash that the service logs with a statement.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.functions.columns import digest, all_not_null
from votetrail.functions.lsql import (
    split_qualified_column,
    extract_lsql_hash,
    lsql_shape,
    used_columns,
)
from votetrail.functions.records import is_sql_line
from votetrail.functions.sentiment import (
    has_known_sentiment,
    is_negative,
    is_positive,
    vote_counts,
)
from votetrail.operators.effects import fit_item_effects
from votetrail.operators.graphs import connected_components
from votetrail.operators.itemsets import frequent_itemsets
from votetrail.operators.joins import null_safe_join
from votetrail.operators.ranking import top_k_per_key
from votetrail.plans.datasets import sql_request_lines
from votetrail.plans.prompts import PROMPT_KEY, with_prompt
from votetrail.sources.scratch import materialize, materialize_with_metrics

Z_95 = 1.96


def worst_patterns_by_model(dataset: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` worst-rated patterns per model, using each user's latest vote per pattern.

    Patterns are ranked by the Wilson lower bound of their negative rate, so that many negative
    votes outrank a single one.
    """
    pattern_keys = ["datamodel_name", "lsql_hash"]
    last_negative_time = F.max(F.when(is_negative(), F.col("feedback_time")))
    counts = (
        dataset.filter(has_known_sentiment() & all_not_null("lsql_hash"))
        .groupBy(*pattern_keys, "user_id")
        .agg((last_negative_time == F.max("feedback_time")).alias("dislikes"))
        .groupBy(*pattern_keys)
        .agg(F.count("*").alias("n_users"), F.count_if("dislikes").alias("n_negative"))
        .filter("n_negative > 0")
    )
    n = F.col("n_users").cast("double")
    n_negative = F.col("n_negative")
    margin = Z_95 * F.sqrt(n_negative * (n - n_negative) / n + Z_95**2 / 4)
    scored = counts.withColumn(
        "lower_bound", (n_negative + Z_95**2 / 2 - margin) / (n + Z_95**2)
    )
    order_by = [F.desc("lower_bound"), "lsql_hash"]
    worst_patterns = top_k_per_key(
        scored, ["datamodel_name"], order_by, k, "pattern_rank"
    )
    return worst_patterns.select(
        *pattern_keys, "pattern_rank", "n_users", "n_negative", "lower_bound"
    )


def pattern_exposure(dataset: DataFrame, records: DataFrame) -> DataFrame:
    """For each negatively rated pattern, count its runs and the users who ran it without voting."""
    voters = materialize(
        dataset.filter(all_not_null("lsql_hash"))
        .groupBy("lsql_hash", "user_id")
        .agg(
            F.count_if(is_negative()).alias("n_negative"),
            F.min(F.when(is_negative(), F.col("feedback_time"))).alias(
                "first_negative"
            ),
        )
    )
    negative_patterns = (
        voters.filter("n_negative > 0")
        .groupBy("lsql_hash")
        .agg(
            F.sum("n_negative").alias("n_negative"),
            F.min("first_negative").alias("first_negative"),
        )
    )
    sql_lines = sql_request_lines(records).filter(all_not_null("lsql_hash"))
    runs = sql_lines.withColumn("lsql", digest("lsql")).distinct()
    runs_per_user = (
        null_safe_join(runs, negative_patterns, ["lsql_hash"])
        .groupBy(*negative_patterns.columns, "user_id")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(F.col("event_time") > F.col("first_negative")).alias(
                "n_runs_after"
            ),
        )
    )
    voter_flags = voters.select("lsql_hash", "user_id", F.lit(True).alias("voted"))
    return (
        runs_per_user.join(voter_flags, ["lsql_hash", "user_id"], "left")
        .groupBy(*negative_patterns.columns)
        .agg(
            F.sum("n_runs").alias("n_runs"),
            F.sum("n_runs_after").alias("n_runs_after"),
            F.count("user_id").alias("n_users"),
            F.count_if(all_not_null("user_id") & F.isnull("voted")).alias(
                "n_silent_users"
            ),
        )
    )


def find_frequent_patterns(
    records: DataFrame, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return the patterns that make up at least ``min_share`` of all generated SQL.

    Counts are partially aggregated within each task, so exact counts cost no more than a sketch.
    """
    hashes = records.filter(is_sql_line()).select(
        extract_lsql_hash("message").alias("lsql_hash")
    )
    counts, metrics = materialize_with_metrics(
        hashes.groupBy("lsql_hash").agg(F.count("lsql_hash").alias("n_estimated")),
        n_total=F.coalesce(F.sum("n_estimated"), F.lit(0)),
    )
    frequent_patterns = counts.filter(
        F.col("n_estimated") >= max(1, ceil(min_share * metrics["n_total"]))
    )
    return frequent_patterns.withColumn(
        "n_total", F.lit(metrics["n_total"]).cast("bigint")
    )


def lsql_shapes(dataset: DataFrame) -> DataFrame:
    """Count votes per SQL shape, grouping statements that differ only in their literals."""
    return (
        dataset.filter(all_not_null("lsql"))
        .groupBy(lsql_shape("lsql").alias("shape"))
        .agg(F.count_distinct("lsql_hash").alias("n_patterns"), *vote_counts())
    )


def lsql_column_feedback(dataset: DataFrame) -> DataFrame:
    """Count votes per data model column referenced by the generated SQL."""
    column_refs = dataset.withColumn("column", F.explode(used_columns("lsql")))
    counts = column_refs.groupBy("column").agg(*vote_counts())
    return counts.select(*split_qualified_column("column"), *counts.columns[1:])


def failing_column_sets(
    dataset: DataFrame,
    max_size: int = 4,
    min_negative: int = 2,
    min_share: Fraction = Fraction(1, 500),
) -> DataFrame:
    """Return the sets of columns that co-occur in at least ``min_share`` of negatively rated SQL."""
    baskets, metrics = materialize_with_metrics(
        dataset.filter(has_known_sentiment() & all_not_null("lsql"))
        .groupBy(used_columns("lsql").alias("columns"))
        .agg(
            F.count_if(is_negative()).alias("n_negative"),
            F.count_if(is_positive()).alias("n_positive"),
        ),
        n_negative=F.coalesce(F.sum("n_negative"), F.lit(0)),
    )
    is_frequent = F.col("n_negative") >= max(
        min_negative, ceil(min_share * metrics["n_negative"])
    )
    itemsets = frequent_itemsets(
        baskets, "columns", ["n_negative", "n_positive"], is_frequent, max_size
    )
    return itemsets.selectExpr(
        "array_join(itemset, ', ') AS column_set",
        "size(itemset) AS set_size",
        "n_negative",
        "n_positive",
        "n_negative / (n_negative + n_positive) AS negative_rate",
    )


def failure_clusters(dataset: DataFrame) -> DataFrame:
    """Cluster negatively rated patterns into connected components linked by shared prompts.

    Each of a prompt's patterns gets one edge to the prompt's minimum hash, avoiding pairwise edges.
    """
    negative_votes = dataset.filter(
        is_negative() & all_not_null("datamodel_name", "lsql_hash")
    )
    failure_counts = materialize(
        with_prompt(negative_votes)
        .groupBy(*PROMPT_KEY, "lsql_hash")
        .agg(F.count("*").alias("n"))
    )
    hubs = failure_counts.groupBy(*PROMPT_KEY).agg(F.min("lsql_hash").alias("hub"))
    edges = null_safe_join(failure_counts, hubs, PROMPT_KEY).select("lsql_hash", "hub")
    components = connected_components(edges)
    members = (
        failure_counts.groupBy(F.col("lsql_hash").alias("node"))
        .agg(F.sum("n").alias("n"))
        .join(components, "node", "left")
        .selectExpr("node AS lsql_hash", "coalesce(component, node) AS cluster_id", "n")
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("n_patterns"), F.sum("n").alias("n_negative")
    )
    return null_safe_join(members, clusters, ["cluster_id"]).drop("n")


def rater_adjusted_quality(
    dataset: DataFrame, penalty: float = 5.0, tolerance: float = 0.001
) -> DataFrame:
    """Estimate each pattern's positive vote rate, adjusted for per-user rating bias."""
    ratings = dataset.filter(has_known_sentiment() & all_not_null("lsql_hash")).select(
        F.col("user_id").alias("rater"),
        F.col("lsql_hash").alias("item"),
        is_positive().cast("double").alias("score"),
    )
    scores = fit_item_effects(ratings, penalty, tolerance)
    return scores.toDF("lsql_hash", "n_votes", "raw_rate", "adjusted_rate")

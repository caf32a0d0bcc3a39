"""Reports on failure patterns in generated SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votetrail.jobs.common import (
    read_dataset,
    read_sql_records,
    materialize_vote_evidence,
)
from votetrail.plans import patterns
from votetrail.plans.datasets import build_vote_dataset


def worst_patterns_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model's top five SQL patterns by failure confidence, counting each user once."""
    return patterns.worst_patterns_by_model(read_dataset(spark, data_dir))


def pattern_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who received each negatively rated SQL pattern but never voted on it."""
    records = materialize_vote_evidence(spark, data_dir)
    return patterns.pattern_exposure(build_vote_dataset(records), records)


def approx_heavy_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the SQL patterns that account for at least 0.5% of all generated statements."""
    return patterns.find_frequent_patterns(
        read_sql_records(spark, data_dir, ["message"])
    )


def lsql_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes by query shape, ignoring literal values."""
    return patterns.lsql_shapes(read_dataset(spark, data_dir))


def lsql_column_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute votes to the data model columns referenced by the generated SQL."""
    return patterns.lsql_column_feedback(read_dataset(spark, data_dir))


def failing_column_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of up to four columns from negatively rated SQL."""
    return patterns.failing_column_sets(read_dataset(spark, data_dir))


def failure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster negatively rated SQL patterns that are connected by shared questions."""
    return patterns.failure_clusters(read_dataset(spark, data_dir))


def rater_adjusted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each SQL pattern, adjusting for per-user rating bias."""
    return patterns.rater_adjusted_quality(read_dataset(spark, data_dir))

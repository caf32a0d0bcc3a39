"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votetrail.operators.joins import build_key_filter, exclude_keys
from votetrail.sources.scratch import materialize, materialize_with_metrics

NUM_RANK_SALTS = 1_024


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_hash() -> Column:
    """Hash ``text`` to distinguish documents sharing a ``doc_id`` when joining results back."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def drop_documents(
    docs: DataFrame, rejected: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Anti-join ``docs`` against ``rejected``, leaving the remaining rows unchanged.

    The join keys are ``doc_id``, :func:`text_hash` and any ``extra_keys`` that the filter decision
    depends on. Texts are shuffled only if there are too many rejected keys to broadcast.
    """
    keyed = _with_join_keys(docs, *extra_keys)
    return exclude_keys(keyed, materialize(rejected.select(keyed.columns[:-1]))).select(
        "row.*"
    )


def filter_and_deduplicate(
    docs: DataFrame, decisions: DataFrame, keep_column: str
) -> DataFrame:
    """Keep one document per ``doc_id`` and :func:`text_hash` for which ``keep_column`` is true.

    ``decisions`` has one row per row of ``docs``, so it also identifies duplicates. Only duplicated
    rows are shuffled for deduplication.
    """
    aggregations = (F.bool_or(keep_column).alias("kept"), F.count("*").alias("n"))
    keys = decisions.groupBy("doc_id", "text_hash").agg(*aggregations)
    flagged_keys = materialize(keys.filter("NOT kept OR n > 1").drop("n"))
    keyed = _with_join_keys(docs)
    unique_docs = exclude_keys(keyed, flagged_keys.drop("kept"))
    duplicates = build_key_filter(flagged_keys.filter("kept").drop("kept"))(keyed)
    return unique_docs.union(duplicates.dropDuplicates(["doc_id", "text_hash"])).select(
        "row.*"
    )


def _with_join_keys(docs: DataFrame, *extra_keys: Column) -> DataFrame:
    return docs.select(doc_id(), text_hash(), *extra_keys, F.struct("*").alias("row"))


def rank_within(
    df: DataFrame, key: str, id_columns: Sequence[str], rank_column: str
) -> DataFrame:
    """Assign 0-based ranks within each non-null ``key``, in an order determined by ``id_columns``.

    To avoid skew, each key's rows are salted and ranked per salt bucket; only the bucket sizes are
    processed in a single task. ``df`` is read twice, so it should be materialized first.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*id_columns), F.lit(NUM_RANK_SALTS))
    )
    sizes = salted.groupBy(key, "_salt").agg(F.count("*").alias("_size"))
    offset = F.sum("_size").over(Window.partitionBy(key).orderBy("_salt")) - F.col(
        "_size"
    )
    local_rank = (
        F.row_number().over(Window.partitionBy(key, "_salt").orderBy(*id_columns)) - 1
    )
    return (
        salted.join(sizes.select(key, "_salt", offset.alias("_before")), [key, "_salt"])
        .withColumn(rank_column, F.col("_before") + local_rank)
        .select(*df.columns, rank_column)
    )


def most_frequent_filter(counts: DataFrame, count_column: str, max_rows: int) -> Column:
    """Build a predicate matching up to ``max_rows`` of the most frequent rows with count >= 2."""
    bucket = F.floor(8 * F.log2(count_column))
    histogram = counts.groupBy(bucket).agg(
        F.min(count_column).alias("least"), F.count("*").alias("n")
    )
    condition, total_rows = F.lit(False), 0
    for min_count, n in sorted(histogram.select("least", "n").collect(), reverse=True):
        total_rows += n
        if total_rows > max_rows or min_count < 2:
            break
        condition = F.col(count_column) >= min_count
    return condition


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows by hashing a unique ``key``."""
    df, metrics = materialize_with_metrics(df, n=F.count("*"))
    key_hash = F.xxhash64(key)
    candidates = df.filter(
        F.pmod(key_hash, F.lit(max(1, metrics["n"] // (2 * max_rows)))) == 0
    )
    return candidates.orderBy(key_hash, key).limit(max_rows)

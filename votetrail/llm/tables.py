"""Readers for the corpus tables, each a ``<name>.parquet`` file or folder in one data directory.

``documents``   doc_id, text, lang, source, n_chars
``labels``      doc_id, quality and toxic (0, 1 or null) for a subset of the documents
``embeddings``  vec_id, embedding
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.llm.toxicity import sample_labelled_texts
from votetrail.operators.joins import build_key_filter
from votetrail.sources.scratch import materialize

N_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the held-out fold used for toxicity evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents with at least one positive quality label and no negative ones."""
    labels = read_table(spark, data_dir, "labels").filter("doc_id IS NOT NULL")
    trusted = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .filter("quality = 1")
    )
    filter_trusted = build_key_filter(materialize(trusted.select("doc_id")))
    return filter_trusted(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )


def read_toxicity_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read texts with their toxicity labels, excluding the :func:`held_out` fold."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return sample_labelled_texts(read_table(spark, data_dir, "documents"), labels)

"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the remaining documents and the input table directory, which holds the
labelled training data for the two filters. All stages but the last only filter rows, preserving
the schema and values. Filter decisions are keyed by both id and text, so rows with null or
duplicate ids are evaluated individually. Null text is treated as empty, and empty input produces
empty output.

Stages apply ``LONG_TEXT_SETTINGS`` as defaults for unset session configs. They are not restored
afterwards, because the returned plan is evaluated lazily; they do not affect results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.llm import jaccard, packing, quality, toxicity
from votetrail.llm.frames import drop_documents, filter_and_deduplicate
from votetrail.llm.jobs import PACKING_END_ID, WORD_TOKENIZER
from votetrail.llm.tables import (
    read_table,
    read_toxicity_examples,
    read_trusted_documents,
)
from votetrail.llm.tokenizer import get_tokenizer_path
from votetrail.session import set_defaults
from votetrail.sources.scratch import materialize

LONG_TEXT_SETTINGS = {
    # Each Arrow batch has several off-heap copies, in the JVM and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # With vectored reads, each I/O thread can retain a direct buffer as large as a column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents above the per-language perplexity threshold derived from trusted text."""
    set_defaults(spark, LONG_TEXT_SETTINGS)
    quality_df = quality.classify_quality(docs, read_trusted_documents(spark, sf_dir))
    return drop_documents(
        docs, quality_df.filter("NOT kept"), F.col("lang").cast("string")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier."""
    set_defaults(spark, LONG_TEXT_SETTINGS)
    model = toxicity.fit_toxicity(docs, read_toxicity_examples(spark, sf_dir))
    return toxicity.drop_toxic_documents(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id in each group."""
    set_defaults(spark, LONG_TEXT_SETTINGS)
    return filter_and_deduplicate(docs, jaccard.find_similar_groups(docs), "leads")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece's token ids and sequence position."""
    set_defaults(spark, LONG_TEXT_SETTINGS)
    pieces_df = packing.tokenize_and_split(
        docs, get_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID
    )
    return packing.pack_pieces(pieces_df).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

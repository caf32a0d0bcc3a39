"""Predefined corpus jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The jobs run the operators with production settings and return checksums instead of large outputs,
so that runs can be compared. Tokenizer files are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.functions.columns import digest
from votetrail.llm import (
    bpe,
    jaccard,
    packing,
    quality,
    records,
    rules,
    sharding,
    token_counts,
    top_k,
    toxicity,
)
from votetrail.llm.frames import doc_id, text_or_empty
from votetrail.llm.tables import (
    held_out,
    read_table,
    read_toxicity_examples,
    read_trusted_documents,
)
from votetrail.llm.tokenizer import ID_TYPE, get_tokenizer_path
from votetrail.sources.scratch import materialize, create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
PACKING_END_ID = 1
RECORD_END_ID = 0
N_SHARDS = 16
N_NEIGHBOURS = 10
QUERY_ID_DIVISOR = 100
VECTOR_SCALE = 1_024
JOIN_SHINGLE_WORDS = 4
JOIN_MIN_PERCENT = 85


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(
        docs, get_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "ids",
    )
    decoded = bpe.decode(encoded, tokenizer_path)
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_toxicity_examples(spark, data_dir))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model fit on trusted documents."""
    docs = read_table(spark, data_dir, "documents")
    return quality.classify_quality(docs, read_trusted_documents(spark, data_dir)).drop(
        "text_hash"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, identifying each group by its smallest id."""
    docs = read_table(spark, data_dir, "documents")
    groups = jaccard.find_similar_groups(docs, JOIN_SHINGLE_WORDS, JOIN_MIN_PERCENT)
    return groups.select("doc_id", "n_shingles", "component_id")


def token_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the documents as binary token records, then read back and summarize each record."""
    path = work_dir or create_scratch_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    records.write_records(docs, get_tokenizer_path(BYTE_TOKENIZER), RECORD_END_ID, path)
    return records.read_records(spark, path).selectExpr(
        "doc_id",
        "start",
        f"octet_length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th vector, excluding itself."""
    quantized = top_k.quantize(F.col("embedding"), VECTOR_SCALE)
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_DIVISOR == 0)
    return top_k.top_k_inner_products(queries, vectors, N_NEIGHBOURS)


def document_token_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document. Pass the same ``work_dir`` to reuse the cache."""
    docs = read_table(spark, data_dir, "documents")
    cache_dir = work_dir or create_scratch_folder(spark)
    counts = token_counts.count_tokens(
        docs, get_tokenizer_path(PIECE_TOKENIZER), cache_dir
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > packing.CAPACITY)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and keep flag under the current policy."""
    rule_results = materialize(
        rules.evaluate_rules(read_table(spark, data_dir, "documents"))
    )
    base_failed = ~rules.BASE_POLICY.keeps(F.col("failures"))
    return rules.apply_policy(rule_results).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "failures", "policy_version"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards balanced by byte size, co-locating identical texts."""
    text = text_or_empty()
    docs = read_table(spark, data_dir, "documents").select(
        doc_id(),
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        digest(text).alias("digest"),
    )
    sharded = sharding.assign_shards(
        docs, docs["size"], docs["digest"], docs["doc_id"], N_SHARDS
    )
    return sharded.selectExpr(
        *("doc_id", "size", "text_crc32"),
        *("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"),
    )

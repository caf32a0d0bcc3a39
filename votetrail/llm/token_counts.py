"""Cached token counting, so each text is encoded only once per tokenizer version."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.functions.columns import digest
from votetrail.llm.batches import Batches, split_batches, cache_per_worker
from votetrail.llm.frames import doc_id, text_or_empty
from votetrail.llm.tokenizer import load_tokenizer
from votetrail.operators.joins import null_safe_join
from votetrail.sources.filesystem import Folder
from votetrail.sources.scratch import materialize, materialize_with_metrics

CACHE_SCHEMA = "content_digest binary, n_tokens bigint"


class SentencePieceCounter:
    """Counts tokens using a SentencePiece model."""

    library = f"sentencepiece {sentencepiece.__version__}"

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def normalise(self, text: str) -> str:
        return self._processor.normalize(text)

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))


class TokenCounter:
    """Counts tokens using a Hugging Face ``tokenizers`` definition."""

    library = f"tokenizers {tokenizers.__version__}"

    def __init__(self, model: bytes):
        self._tokenizer = load_tokenizer(model.decode())
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def normalise(self, text: str) -> str:
        """Normalise text for use in a cache key.

        Added tokens are matched before normalisation, so text containing one is not normalised.
        """
        normalizer = self._tokenizer.normalizer
        if normalizer is None or any(token in text for token in self._added):
            return f"raw {text}"
        return f"normal {normalizer.normalize_str(text)}"

    def count(self, text: str) -> int:
        return len(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        )


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without adding special tokens.

    The Parquet cache is partitioned by a digest of the tokenizer file and library version, and
    keyed by the SHA-256 of the tokenizer-normalised text. Cache misses are encoded once each and
    appended. Jobs can share the cache: each writes to its own folder, and duplicate entries are
    deduplicated on read.

    Null text is treated as empty, with zero bytes and tokens. Rows with null or duplicate ids are
    counted independently. Other columns are ignored.
    """
    spark = docs.sparkSession
    model = Path(tokenizer_path).read_bytes()
    counter_cls = (
        SentencePieceCounter if tokenizer_path.endswith(".model") else TokenCounter
    )
    counter = cache_per_worker(spark, counter_cls, model)
    tokenizer_digest = sha256(counter_cls.library.encode() + model).hexdigest()
    cache = Folder(spark, f"{cache_dir}/tokenizer_digest={tokenizer_digest}")
    cache.create()

    texts = docs.select(doc_id(), text_or_empty()).withColumn(
        "text_digest", digest("text")
    )
    with_sizes = texts.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    schema = "doc_id bigint, text_digest binary, n_bytes bigint, content_digest binary"
    keys = materialize(
        with_sizes.mapInArrow(partial(_add_content_digests, counter=counter), schema)
    )

    def read_cache() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache.uri)

    distinct_keys = keys.groupBy("content_digest").agg(
        F.min("text_digest").alias("text_digest")
    )
    misses = distinct_keys.join(read_cache(), "content_digest", "left_anti").select(
        "text_digest"
    )
    misses, metrics = materialize_with_metrics(misses, n=F.count("*"))
    if metrics["n"]:
        # With few cache misses, Spark filters the scan; otherwise it reuses the aggregate's shuffle.
        distinct_texts = texts.groupBy("text_digest").agg(F.first("text").alias("text"))
        uncached = distinct_texts.join(misses, "text_digest", "left_semi").select(
            "text"
        )
        entries = uncached.mapInArrow(
            partial(_build_cache_entries, counter=counter), CACHE_SCHEMA
        )
        entries.hint("rebalance").write.parquet(f"{cache.uri}/run={uuid4()}")

    counts = (
        read_cache().groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    return null_safe_join(keys, counts, ["content_digest"], "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _add_content_digests(
    batches: Batches, counter: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        digests = _compute_digests(counter(), batch["text"].to_pylist())
        yield batch.drop_columns("text").append_column("content_digest", digests)


def _build_cache_entries(
    batches: Batches, counter: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        texts = batch["text"].to_pylist()
        counts = pa.array(map(counter().count, texts), pa.int64())
        yield pa.record_batch(
            {"content_digest": _compute_digests(counter(), texts), "n_tokens": counts}
        )


def _compute_digests(
    counter: SentencePieceCounter | TokenCounter, texts: list[str]
) -> pa.Array:
    digests = (sha256(counter.normalise(text).encode()).digest() for text in texts)
    return pa.array(digests, pa.binary())

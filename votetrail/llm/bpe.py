"""Join-based byte-level BPE, using word-to-token-ID and token-ID-to-bytes lookup tables."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from votetrail.llm.batches import (
    Batches,
    binary_array,
    split_batches,
    byte_view,
    list_array,
    lengths_to_offsets,
    cache_per_worker,
)
from votetrail.llm.frames import doc_id, most_frequent_filter, text_hash, text_or_empty
from votetrail.llm.tokenizer import (
    ID_TYPE,
    encode_texts,
    is_wordwise,
    load_tokenizer,
    read_tokenizer_definition,
    split_words,
)
from votetrail.operators.joins import null_safe_join
from votetrail.sources.scratch import materialize

MAX_COMMON_WORDS = 500_000
MAX_COMMON_WORD_BYTES = 32
TEXT_BATCH_BYTES = 4 << 20
PARTIAL_ENCODING_BATCH_BYTES = 1 << 19
IDS_PER_ROW = 16


def encode(
    docs: DataFrame, tokenizer_path: str, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Encode each row as token ``ids``, also packed as ``id_bytes`` (32-bit little-endian).

    Each distinct word in the corpus is encoded once. Up to ``max_common_words`` short, frequent
    words are broadcast to avoid shuffling hot keys. Each document is shuffled as a partial encoding
    (``draft``): its common-word indices, with placeholders for rare words. Rare words are joined
    with the word table and replace the placeholders in position order. ``max_common_words`` affects
    performance only.

    Null or empty text produces no IDs. Special token strings in the text are encoded as those
    tokens, but no special tokens are added. Rows with a null or duplicate ``doc_id`` each produce
    their own output row. Other columns are ignored.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    if not is_wordwise(definition):
        raise ValueError(f"tokens of {tokenizer_path} may span words")
    texts = docs.select(doc_id(), text_hash(), text_or_empty())
    word_table = materialize(_build_word_table(texts, definition))
    is_short = F.octet_length("word") <= MAX_COMMON_WORD_BYTES
    is_common = is_short & most_frequent_filter(
        word_table.filter(is_short), "n", max_common_words
    )
    common_words = word_table.filter(is_common).toArrow()
    common_words = common_words.sort_by([("n", "descending"), ("word", "ascending")])
    columns = {name: common_words[name].combine_chunks() for name in ("word", "ids")}
    common = docs.sparkSession.sparkContext.broadcast(columns)

    key_ddl = "doc_id bigint, text_hash bigint"
    rare = texts.mapInArrow(
        partial(_extract_rare_words, common=common),
        f"{key_ddl}, pos bigint, word string",
    )
    ordered_ids = F.sort_array(F.collect_set(F.struct("pos", "ids")))["ids"].alias(
        "fillings"
    )
    matched = rare.join(word_table.filter(~is_common), "word").repartition(
        "doc_id", "text_hash"
    )
    rare_ids = matched.groupBy("doc_id", "text_hash").agg(ordered_ids)
    partial_encodings = texts.mapInArrow(
        partial(_drafts, common=common), f"{key_ddl}, draft binary"
    )
    joined = null_safe_join(
        partial_encodings, materialize(rare_ids), ["doc_id", "text_hash"], "left"
    )
    schema = "doc_id bigint, ids array<int>, id_bytes binary"
    return joined.mapInArrow(partial(_merge_rare_word_ids, common=common), schema)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    Null and unknown IDs are skipped, and a null or empty list decodes to an empty string. Invalid
    UTF-8 is replaced with U+FFFD. Other columns are preserved, except an existing ``text`` column.
    """
    pieces = encoded.sparkSession.createDataFrame(
        _build_piece_table(read_tokenizer_definition(tokenizer_path))
    )
    pieces = materialize(pieces)
    other_columns = [
        encoded[i]
        for i, name in enumerate(encoded.columns)
        if name not in ("ids", "text")
    ]
    # The nondeterministic ID makes Spark evaluate the struct once per row instead of per chunk.
    row = F.struct(
        F.monotonically_increasing_id().alias("_decoding_serial"), *other_columns
    )
    starts = F.expr(f"sequence(0, greatest(size(ids) - 1, 0), {IDS_PER_ROW})")
    chunks = encoded.select(row.alias("row"), "ids").select(
        "*", F.explode_outer(starts).alias("pos")
    )

    # Per-row overhead far exceeds lookup cost, so each row holds a chunk of IDs, joined one by one.
    positions = range(IDS_PER_ROW)
    chunks = chunks.selectExpr(
        "row", "pos", *(f"get(ids, pos + {n}) AS id_{n}" for n in positions)
    )
    for n in positions:
        chunks = chunks.join(
            F.broadcast(pieces).toDF(f"id_{n}", f"piece_{n}"), f"id_{n}", "left"
        )
    part = F.concat(*(F.coalesce(f"piece_{n}", F.lit(b"")) for n in positions))
    decoded = _concatenate(
        chunks.select(F.expr("IF(pos = 0, row, NULL) AS row"), part.alias("part"))
    )
    text = F.make_valid_utf8(F.col("joined").cast("string"))
    return decoded.select("row.*", text.alias("text")).drop("_decoding_serial")


def _build_word_table(texts: DataFrame, definition: str) -> DataFrame:
    """Build a lookup table of each distinct ``word``, its count ``n`` and its token ``ids``."""
    get_tokenizer = cache_per_worker(texts.sparkSession, load_tokenizer, definition)

    def encode_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "word", 1 << 20):
            distinct_words = batch["word"].to_numpy(zero_copy_only=False)
            yield batch.append_column(
                "ids", encode_texts(get_tokenizer(), distinct_words)
            )

    def split_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TEXT_BATCH_BYTES):
            yield pa.record_batch({"words": list_array(*split_words(batch["text"]))})

    words = texts.select("text").mapInArrow(split_texts, "words array<string>")
    counts = (
        words.selectExpr("explode(words) AS word")
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.mapInArrow(encode_words, "word string, n bigint, ids binary")


def _build_piece_table(definition: str) -> pa.Table:
    """Map each token ``id`` in a byte-level vocabulary to its raw bytes (``piece``)."""
    config = json.loads(definition)
    if (config["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError("only byte-level vocabularies can be decoded")
    # Visible Latin-1 bytes map to themselves; the rest map to consecutive code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_byte = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    vocabulary = config["model"]["vocab"].items()
    pieces = {
        id_: piece.translate(to_byte).encode("latin-1") for piece, id_ in vocabulary
    }
    pieces |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.table(
        {"id": pa.array(pieces.keys(), pa.int32()), "piece": list(pieces.values())}
    )


def _concatenate(parts: DataFrame) -> DataFrame:
    """Concatenate ``part`` values into ``joined``, starting a new group at each non-null ``row``.

    Explode and broadcast joins keep a row's parts contiguous and ordered, so no shuffle is needed.
    """

    def concat_groups(batches: Batches) -> Iterator[pa.RecordBatch]:
        pending_row, pending_bytes = [], bytearray()
        for batch in batches:
            data, offsets = byte_view(batch["part"])
            group_starts = pc.indices_nonzero(batch["row"].is_valid()).to_numpy()
            continuation, *groups = np.split(data, offsets[group_starts])
            pending_bytes += continuation.data
            if groups:
                rows = pa.concat_arrays([*pending_row, batch["row"].take(group_starts)])
                completed_groups = [pending_bytes] * len(pending_row) + groups[:-1]
                yield build_batch(rows[:-1], completed_groups)
                pending_row = [rows[-1:]]
                pending_bytes = bytearray(groups[-1].data)
        for row in pending_row:
            yield build_batch(row, [pending_bytes])

    def build_batch(rows: pa.Array, groups: list) -> pa.RecordBatch:
        return pa.record_batch(
            {"row": rows, "joined": pa.array(map(bytes, groups), pa.binary())}
        )

    schema = StructType([parts.schema["row"]]).add("joined", BinaryType())
    return parts.mapInArrow(concat_groups, schema)


def _index_words(
    texts: pa.Array, common: Broadcast
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the words, their 1-based common-word indices (0 if rare) and the row offsets."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    # Hashing the batch's distinct words is cheaper than rehashing all common words.
    positions = (
        pc.index_in(common.value["word"], encoded.dictionary).fill_null(-1).to_numpy()
    )
    word_indices = np.zeros(len(encoded.dictionary) + 1, np.int32)
    word_indices[positions] = np.arange(1, len(positions) + 1)
    return words, word_indices[encoded.indices.to_numpy()], offsets


def _extract_rare_words(
    batches: Batches, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", TEXT_BATCH_BYTES):
        words, word_indices, offsets = _index_words(batch["text"], common)
        rare_positions = np.flatnonzero(word_indices == 0)
        row_indices = np.searchsorted(offsets, rare_positions, "right") - 1
        keys = batch.drop_columns("text").take(row_indices)
        keys_with_pos = keys.append_column(
            "pos", pa.array(rare_positions - offsets[row_indices])
        )
        yield keys_with_pos.append_column("word", words.take(rare_positions))


def _drafts(batches: Batches, common: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", TEXT_BATCH_BYTES):
        _, word_indices, offsets = _index_words(batch["text"], common)
        compressed = pa.array(
            map(_compress, np.split(word_indices, offsets[1:-1])), pa.binary()
        )
        yield batch.drop_columns("text").append_column("draft", compressed)


def _merge_rare_word_ids(
    batches: Batches, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "draft", PARTIAL_ENCODING_BATCH_BYTES):
        partial_encodings = [
            _decompress(compressed) for compressed in batch["draft"].to_pylist()
        ]
        word_indices = np.concatenate(partial_encodings) - 1
        is_rare = word_indices < 0
        common_ids = common.value["ids"].take(pa.array(word_indices, mask=is_rare))
        data, offsets = byte_view(
            pc.replace_with_mask(common_ids, is_rare, batch["fillings"].flatten())
        )
        offsets = offsets[
            lengths_to_offsets([len(encoding) for encoding in partial_encodings])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": list_array(data.view(np.int32), offsets // ID_TYPE.itemsize),
                "id_bytes": binary_array(data, offsets),
            }
        )


def _compress(numbers: np.ndarray) -> bytes:
    """Compress 32-bit integers to reduce shuffle size, grouping bytes of equal significance."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(numbers.nbytes)
    blocks = (
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in numbers.view(np.uint8).reshape(-1, 4).T
    )
    return b"".join(blocks) + compressor.flush()


def _decompress(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).reshape(-1).view(np.int32)

"""Tokenizer loading and executor-side text encoding with a per-word token cache."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from votetrail.llm.batches import (
    RaggedArray,
    binary_array,
    byte_view,
    lengths_to_offsets,
    cache_per_worker,
)

ID_TYPE = np.dtype("<u4")
WORDS_PER_CALL = 4_096
MAX_REMEMBERED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 40

# Tokenizer settings that guarantee no token crosses a `split_words` boundary.
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a ``tokenizers`` file. Its content is broadcast, so executors need no local copy."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Parallelism is off by default because each Spark task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_wordwise(definition: str) -> bool:
    """Return whether pre-splitting with :func:`split_words` is known to preserve token ids."""
    config = json.loads(definition)
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *splits, last = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        last.get("type") == "ByteLevel"
        and not last["add_prefix_space"]
        and splits == ([] if last.get("use_regex", True) else [_WORDWISE_SPLIT])
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and not any(
            re.search(r"[\s.,]", token["content"])
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config["added_tokens"]
        )
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return the words with each text's offset into them.

    Words keep their leading whitespace. Boundaries fall before a space or line feed that follows a
    visible character, and before a period or comma that follows a lowercase ASCII letter. Finer
    splitting is left to the tokenizer.
    """
    data, offsets = byte_view(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    # Detect U+00C0 to U+07FF by their UTF-8 leading byte; none of them is whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_lowercase = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_lowercase & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.Array:
    """Encode each text as token ids packed into ``ID_TYPE`` bytes, adding no special tokens."""
    chunks = [pa.array([], pa.binary())]
    for start in range(0, len(texts), WORDS_PER_CALL):
        batch = list(texts[start : start + WORDS_PER_CALL])
        ids = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        values = np.fromiter(chain.from_iterable(ids), ID_TYPE)
        chunks.append(
            binary_array(
                values, lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
            )
        )
    return pa.concat_arrays(chunks)


class TextEncoder:
    """Encoder with a bounded word cache that produces the same ids as the underlying tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._wordwise = is_wordwise(definition)
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each text with ``end_id`` appended."""
        words, text_offsets = (
            split_words(texts) if self._wordwise else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = words.dictionary_encode()
        data, offsets = byte_view(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        offsets = offsets[text_offsets] // ID_TYPE.itemsize
        return np.insert(data.view(ID_TYPE), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        hit_indices = pc.index_in(self._known["word"], distinct_words)
        cached_ids = self._known["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_ids = encode_texts(
            self._tokenizer, new_words.to_numpy(zero_copy_only=False)
        )
        if remaining_capacity := MAX_REMEMBERED_WORDS - len(self._known):
            new_entries = pa.table([new_words, new_ids], schema=self._known.schema)
            cacheable = new_entries.filter(
                pc.less_equal(pc.binary_length(new_words), MAX_CACHED_WORD_BYTES)
            )
            self._known = pa.concat_tables(
                [self._known, cacheable[:remaining_capacity]]
            )
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Return a function that tasks call to get their worker's cached :class:`TextEncoder`."""
    return cache_per_worker(spark, TextEncoder, read_tokenizer_definition(path))

"""Match word stems in texts and mine the stems that predict a label."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.llm.batches import (
    Batches,
    binary_array,
    split_batches,
    byte_view,
    offsets_to_row_indices,
    split_on_whitespace,
)
from votetrail.sources.scratch import materialize

PASSAGE_WORDS = 200
STEM_LENGTHS = range(3, 12)
MAX_EVIDENCE_PER_TEXT = 3
MIN_POSITIVE_TEXTS = 2.5
CONFIDENCE_Z = 3.0
MIN_PRECISION_GAIN = 0.25
CANDIDATES_PER_STEM = 40

# Non-ASCII quotation marks, dashes and other punctuation to trim from words.
ATTACHED_PUNCTUATION = "¡¿«»‘’‚“”„–—… "

# Translation table that keeps ASCII alphanumerics and non-ASCII bytes and maps the rest to spaces.
_WORD_BYTES = np.array(
    [b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8
)


class StemMatches(NamedTuple):
    """Parallel arrays of each match's row index, word position, word code and stem index."""

    rows: np.ndarray
    places: np.ndarray
    words: np.ndarray
    stems: np.ndarray


class TokenizedTexts:
    """Texts split into lowercase words. Each ends in a space so a stem can match a whole word."""

    def __init__(self, texts: pa.Array):
        data, offsets = byte_view(texts)
        normalized = binary_array(_WORD_BYTES[data], offsets).view(pa.string())
        vocab, self.codes, self.offsets = split_on_whitespace(
            pc.ascii_lower(normalized)
        )
        trimmed = pc.utf8_trim(pc.utf8_lower(vocab), ATTACHED_PUNCTUATION)
        self.distinct = pc.binary_join_element_wise(trimmed, "", " ")

    def find(self, stems: Sequence[str]) -> StemMatches:
        """Find all occurrences of words that start with a stem, using the longest prefix match."""
        word_to_stem = np.full(len(self.distinct), -1)
        if stems:
            alternation = "|".join(map(re.escape, sorted(stems, key=len, reverse=True)))
            pattern = f"^(?P<stem>{alternation})"
            match_indices = pc.indices_nonzero(
                pc.match_substring_regex(self.distinct, pattern)
            )
            matched_stems = pc.extract_regex(
                self.distinct.take(match_indices), pattern
            ).field("stem")
            word_to_stem[match_indices.to_numpy()] = pc.index_in(
                matched_stems, pa.array(stems)
            ).to_numpy()
        positions = np.flatnonzero((word_to_stem >= 0)[self.codes])
        rows = np.searchsorted(self.offsets, positions, "right") - 1
        word_codes = self.codes[positions]
        return StemMatches(
            rows, positions - self.offsets[rows], word_codes, word_to_stem[word_codes]
        )


def max_hits_per_passage(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their peak hit counts in any ``PASSAGE_WORDS``-word window.

    Unlike a total, the peak does not grow with scattered hits. Unlike a rate, it is not diluted by
    additional text.
    """
    distinct_keys, key_indices = np.unique(keys, return_inverse=True)
    packed_hits = np.sort(key_indices << 32 | positions)
    window_counts = np.searchsorted(
        packed_hits, packed_hits + PASSAGE_WORDS
    ) - np.arange(len(packed_hits))
    max_hits = np.zeros(len(distinct_keys), np.int64)
    np.maximum.at(max_hits, packed_hits >> 32, window_counts)
    return distinct_keys, max_hits


def mine_stems(examples: DataFrame, max_stems: int) -> list[str]:
    """Return the stems that best predict the positive class.

    ``examples`` needs ``text`` and a ``label`` from 0 to 1. A stem qualifies if the Wilson lower
    bound of its precision is well above the base rate over all words. Stems are returned strongest
    first, and none is a prefix of another.
    """
    schema = "stem string, n double, positive double, positive_texts double"
    partial_counts = examples.select("text", "label").mapInArrow(
        _count_stem_occurrences, schema
    )
    sum_exprs = [
        F.round(F.sum(name), 6).alias(name) for name in partial_counts.columns[1:]
    ]
    stem_counts = partial_counts.groupBy("stem").agg(*sum_exprs)
    stem_counts = materialize(
        stem_counts.filter(F.col("positive_texts") >= MIN_POSITIVE_TEXTS)
    )
    base_rate = (
        stem_counts.filter("stem = ''")
        .agg(F.max(F.col("positive") / F.col("n")))
        .first()[0]
    )
    if base_rate is None:
        return []
    n = F.col("n")
    positive = F.col("positive")
    z = CONFIDENCE_Z
    margin = z * F.sqrt(positive * (n - positive) / n + z * z / 4)
    gain = (positive + z * z / 2 - margin) / (n + z * z) - base_rate
    candidates = stem_counts.filter(gain > MIN_PRECISION_GAIN * (1 - base_rate))
    ranked = candidates.orderBy(F.desc(gain * gain * positive), F.desc("stem")).select(
        "stem"
    )
    stems: list[str] = []
    for (stem,) in ranked.take(CANDIDATES_PER_STEM * max_stems):
        prefix_overlaps = (
            stem.startswith(other) or other.startswith(stem) for other in stems
        )
        if len(stems) < max_stems and not any(prefix_overlaps):
            stems.append(stem)
    return stems


def _count_stem_occurrences(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count distinct words per stem, capped at ``MAX_EVIDENCE_PER_TEXT`` for each text.

    The empty stem counts all distinct words in each text, without a cap.
    """
    for batch in split_batches(batches, "text"):
        words = TokenizedTexts(batch["text"])
        labels = batch["label"].to_numpy().astype(float)
        row_word_keys = np.sort(
            offsets_to_row_indices(words.offsets) << 32 | words.codes
        )
        row_word_keys = row_word_keys[np.diff(row_word_keys, prepend=-1) > 0]
        rows = row_word_keys >> 32
        codes = row_word_keys & 0xFFFFFFFF
        yield _aggregate_stem_counts(
            pa.array([""]), np.zeros_like(rows), np.ones(len(rows)), labels[rows]
        )
        n_chars = pc.utf8_length(words.distinct).to_numpy()
        for length in STEM_LENGTHS:
            long_enough = n_chars[codes] >= length
            rows = rows[long_enough]
            codes = codes[long_enough]
            stems = pc.utf8_slice_codeunits(
                words.distinct, 0, length
            ).dictionary_encode()
            row_stem_keys, counts = np.unique(
                rows << 32 | stems.indices.to_numpy()[codes], return_counts=True
            )
            weights = np.minimum(counts, MAX_EVIDENCE_PER_TEXT)
            yield _aggregate_stem_counts(
                stems.dictionary,
                row_stem_keys & 0xFFFFFFFF,
                weights,
                labels[row_stem_keys >> 32],
            )


def _aggregate_stem_counts(
    stems: pa.Array, codes: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> pa.RecordBatch:
    columns = {"n": weights, "positive": weights * labels, "positive_texts": labels}
    sums = {
        name: np.bincount(codes, values, len(stems)) * 1.0
        for name, values in columns.items()
    }
    return pa.record_batch({"stem": stems, **sums}).filter(sums["n"] > 0)

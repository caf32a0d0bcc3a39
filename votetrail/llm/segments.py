"""Executor-side logic for the Jaccard join: shingling, signatures and exact verification.

If two sets differ in at most H elements and the universe is partitioned into more than H segments,
they match on at least one segment. More generally, if each segment is allocated 0, 1 or 2 units,
totalling H + 1, then some segment has fewer differing elements than units. See Deng et al., "An
Efficient Partition Based Method for Exact Set Similarity Joins" (2015).

The segment count depends on the size band; band b covers set sizes with bit length b + 1. Pairs
are matched in the smaller set's band, so the larger set is also processed in that band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from votetrail.llm.batches import (
    RaggedArray,
    filter_values,
    list_view,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_on_whitespace,
)

# Extra segments as a percentage of the minimum, so a set can skip empty or frequent segments.
EXTRA_SEGMENTS = 20


def build_shingle_sets(texts: pa.Array, n_words: int) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``n_words`` words.

    Text is ASCII-lowercased and split on ASCII whitespace. A non-blank text with fewer than
    ``n_words`` words is padded to a single shingle.
    """
    vocab, codes, offsets = split_on_whitespace(pc.ascii_lower(texts))
    vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        codes
    ]
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(n_words - lengths, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    offsets = lengths_to_offsets(lengths + padding)

    hashes = np.zeros(len(word_hashes), np.uint64)
    for shift in range(n_words):
        hashes = _splitmix64(hashes + np.roll(word_hashes, -shift))
    is_complete = np.arange(len(word_hashes)) + n_words <= np.repeat(
        offsets[1:], np.diff(offsets)
    )
    hashes, offsets = filter_values(hashes, offsets, is_complete)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return filter_values(hashes.view(np.int64), offsets, is_first[:-1])


def iter_band_segments(
    shingles: np.ndarray, offsets: np.ndarray, percent: int
) -> Iterator[BandSegments]:
    """Yield non-empty sets in their own size band, then in each lower band that could match."""
    sizes = np.diff(offsets)
    bands = _size_band(sizes)
    min_bands = _size_band(-(-sizes * percent // 100))
    while (is_active := (sizes > 0) & (bands >= min_bands)).any():
        active_shingles = shingles.view(np.uint64)[np.repeat(is_active, sizes)]
        yield BandSegments(
            np.flatnonzero(is_active),
            bands[is_active],
            active_shingles,
            sizes[is_active],
            percent,
        )
        bands = bands - 1


@dataclass(frozen=True)
class BandSegments:
    """The shingle sets at ``rows`` of a batch, each partitioned into segments for one size band."""

    rows: np.ndarray
    bands: np.ndarray
    shingles: np.ndarray
    sizes: np.ndarray
    percent: int

    @cached_property
    def units(self) -> np.ndarray:
        """Each set's maximum symmetric difference from a match in this band, plus one."""
        return self._units(np.minimum(self.sizes, self._largest_size))

    @cached_property
    def segment_offsets(self) -> np.ndarray:
        """Each set's offset into the flattened segment array."""
        return lengths_to_offsets(
            self._units(self._largest_size) * (100 + EXTRA_SEGMENTS) // 100
        )

    @cached_property
    def segment_of(self) -> np.ndarray:
        """The segment index of each shingle."""
        n_segments = np.repeat(np.diff(self.segment_offsets), self.sizes)
        high_bits = (self.shingles >> np.uint64(32)).view(np.int64)
        return np.repeat(self.segment_offsets[:-1], self.sizes) + (
            high_bits * n_segments >> 32
        )

    @cached_property
    def signatures(self) -> np.ndarray:
        """A hash of each segment's band, position within its set, and shingles."""
        set_indices = offsets_to_row_indices(self.segment_offsets)
        positions = np.arange(len(set_indices)) - self.segment_offsets[set_indices]
        hashes = _splitmix64(
            (positions << 8 | self.bands[set_indices] + 1).view(np.uint64)
        )
        np.add.at(hashes, self.segment_of, self.shingles)
        return hashes.view(np.int64)

    @cached_property
    def deletions(self) -> np.ndarray:
        """The 1-deletion signatures: each shingle's segment signature with that shingle removed."""
        return self.signatures[self.segment_of] - self.shingles.view(np.int64)

    @property
    def _largest_size(self) -> np.ndarray:
        return (2 << self.bands) - 1

    def _units(self, smaller_size: np.ndarray) -> np.ndarray:
        return smaller_size * (100 - self.percent) // self.percent + 1


def verify_candidate_pairs(
    matches: pa.Table, sets: pa.Table, percent: int, all_edges: bool
) -> pa.Table:
    """Return edges for candidate pairs whose Jaccard similarity is at least ``percent`` percent.

    Each row of ``matches`` pairs its ``probing`` nodes with its ``indexed`` nodes. Unless
    ``all_edges`` is set, pairs already in the same connected component are skipped.
    """
    sets = sets.sort_by("node")
    nodes = sets["node"].to_numpy()
    shingles, offsets = list_view(sets["shingles"])
    sizes = np.diff(offsets)
    bitsets = _build_bitsets(shingles, offsets)
    candidates = np.zeros((len(nodes), len(nodes)), bool)
    sides = (
        _find_node_indices(nodes, matches[side]) for side in ("probing", "indexed")
    )
    for probing, indexed in zip(*sides):
        candidates[np.ix_(probing, indexed)] = True
    candidates = np.triu(candidates | candidates.T, 1)

    components = np.arange(len(nodes))
    edges = [np.empty((2, 0), np.int64)]
    for src in np.flatnonzero(candidates.any(axis=1)):
        targets = np.flatnonzero(candidates[src] & (components != components[src]))
        overlap = np.bitwise_count(bitsets[targets] & bitsets[src]).sum(
            axis=1, dtype=np.int64
        )
        targets = targets[
            100 * overlap >= percent * (sizes[src] + sizes[targets] - overlap)
        ]
        if len(targets) and not all_edges:
            merged_components, first_indices = np.unique(
                components[targets], return_index=True
            )
            targets = targets[first_indices]
            components[np.isin(components, merged_components)] = components[src]
        edges.append(np.stack([np.full(len(targets), nodes[src]), nodes[targets]]))
    return pa.table(list(np.hstack(edges)), names=["node", "partner"])


def _find_node_indices(
    nodes: np.ndarray, node_lists: pa.ChunkedArray
) -> list[np.ndarray]:
    node_ids, offsets = list_view(node_lists)
    return np.split(np.searchsorted(nodes, node_ids), offsets[1:-1])


def _build_bitsets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitset per set, with a bit for each shingle that occurs in multiple sets."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    codes, offsets = filter_values(codes, offsets, is_shared[codes])
    columns = (np.cumsum(is_shared) - 1)[codes]
    bitsets = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.int64)
    np.add.at(
        bitsets.reshape(-1),
        offsets_to_row_indices(offsets) * bitsets.shape[1] + columns // 64,
        1 << columns % 64,
    )
    return bitsets.view(np.uint64)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)

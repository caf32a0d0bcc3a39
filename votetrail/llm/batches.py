"""Conversions between Arrow batches and flat NumPy views for use in Spark tasks.

A ragged column is represented by its concatenated ``values`` and its row start ``offsets``.
The final offset is the total length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]
RaggedArray = tuple[np.ndarray, np.ndarray]
Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for tasks that lazily caches ``factory(*args)`` in each Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def split_batches(
    batches: Batches, column: str, max_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches into slices holding at most ``max_bytes`` of ``column``, plus one row."""
    for batch in batches:
        _, offsets = byte_view(batch[column])
        for start, end in chunk_row_ranges(offsets, max_bytes):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks and would otherwise retain their largest batch's memory.
    pa.default_memory_pool().release_unused()


def chunk_row_ranges(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Return half-open row ranges holding at most ``max_values`` values, plus one row."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // max_values, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def byte_view(array: pa.Array) -> RaggedArray:
    """Return a zero-copy view of a string or binary column's bytes, with its row offsets."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_view(array: pa.Array) -> RaggedArray:
    """Return the values and offsets of a numeric list column, treating null lists as empty."""
    lengths = pc.list_value_length(array).fill_null(0).to_numpy()
    return pc.list_flatten(array).to_numpy(), lengths_to_offsets(lengths)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each row's values."""
    return np.diff(lengths_to_offsets(values)[offsets])


def filter_values(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> RaggedArray:
    """Keep the values where ``mask`` is true and adjust the offsets, preserving all rows."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the word dictionary, word codes and row offsets."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    empty_code = encoded.dictionary.index("").as_py()
    return encoded.dictionary, *filter_values(
        codes, words.offsets.to_numpy(), codes != empty_code
    )

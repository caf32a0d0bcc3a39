"""Store token ids as length-delimited binary records, with an offset index for random access.

A dataset is a folder with ``records/*.rec`` and a Parquet ``index``. All numbers are little-endian:

    record   payload length (u64), length checksum (u32), payload, payload checksum (u32)
    payload  doc_id (i64), doc_id presence flag (u8), bytes per token (u8), token ids (u16 or u32)

Checksums are zlib's CRC-32, rotated right by 15 bits, plus ``MASK_DELTA``. Masking keeps them
effective on data with embedded checksums. The index is written last and acts as the manifest, so
files from failed or duplicate task attempts are never read.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votetrail.llm.batches import (
    BATCH_BYTES,
    Batches,
    binary_array,
    split_batches,
    lengths_to_offsets,
    chunk_row_ranges,
)
from votetrail.llm.frames import doc_id, text_hash, text_or_empty
from votetrail.llm.tokenizer import ID_TYPE, TextEncoder, broadcast_encoder
from votetrail.sources.file_tasks import open_file_system
from votetrail.sources.filesystem import Folder
from votetrail.sources.scratch import materialize

MAX_FILE_BYTES = 256 << 20
MASK_DELTA = 0xA282EAD8

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER = "<q?B"
_INDEX_SCHEMA = """
    doc_id bigint, file string, offset bigint, n_bytes bigint, n_tokens bigint, start bigint"""


def write_records(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    path: str,
    max_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write a new dataset with one record per row: its token ids followed by ``end_id``.

    Records are sorted by ``doc_id`` across files in filename order, with nulls first and ties
    broken by text hash. Null or empty text produces only ``end_id``. Records are never split, so
    one larger than ``max_bytes`` gets its own file. Empty input produces an empty index. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.has("index"):
        raise FileExistsError(f"{path} already holds a dataset")
    folder.create("records")
    sort_keys = ("doc_id", "text_hash")
    texts = docs.select(doc_id(), text_hash(), text_or_empty())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encoder = broadcast_encoder(spark, tokenizer_path)
    write = partial(
        _write, encoder=encoder, end_id=end_id, root=folder.uri, max_bytes=max_bytes
    )
    entries = materialize(
        sorted_texts.mapInArrow(write, f"{_INDEX_SCHEMA}, part bigint")
    )

    # One row per write task keeps both the unpartitioned window and the broadcast small.
    totals = entries.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_start = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    index = entries.join(
        F.broadcast(totals.select("part", partition_start.alias("before"))), "part"
    )
    index = index.withColumn("start", F.col("start") + F.col("before")).drop(
        "part", "before"
    )
    index.write.parquet(f"{folder.uri}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: ``doc_id``, ``file``, ``offset``, ``n_bytes``, ``n_tokens`` and ``start``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's ``doc_id``, ``start`` (global token offset) and ``ids`` (32 bits each).

    Files are read sequentially by default. With ``shuffle_seed``, records are read in a
    reproducible random order. A corrupt record raises an error that reports its file and offset.
    """
    index = read_index(spark, path)
    if shuffle_seed is None:
        index = index.repartition("file").sortWithinPartitions("start")
    else:
        index = index.orderBy(F.xxhash64(F.lit(shuffle_seed), "start"), "start")
    read = partial(_read_record_batches, root=Folder(spark, path).uri)
    return index.mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def frame_record(payload: bytes) -> bytes:
    """Frame a payload with a length prefix and checksums."""
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def unframe_record(record: bytes) -> bytes:
    """Validate a complete record's length and checksums, and return its payload."""
    payload = record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if frame_record(payload) != record:
        raise ValueError("its length or a checksum is wrong")
    return payload


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def _serialize(document_id: int | None, token_ids: np.ndarray) -> bytes:
    width = 2 if token_ids.max() <= 0xFFFF else 4
    header = struct.pack(_HEADER, document_id or 0, document_id is not None, width)
    return header + token_ids.astype(f"<u{width}").tobytes()


def _deserialize(payload: bytes) -> tuple[int | None, np.ndarray]:
    document_id, has_document_id, width = struct.unpack_from(_HEADER, payload)
    token_ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEADER))
    return document_id if has_document_id else None, token_ids


def _write(
    batches: Batches,
    encoder: Callable[[], TextEncoder],
    end_id: int,
    root: str,
    max_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's files and yield index entries with a partition-relative ``start``."""
    fs, base_path = open_file_system(root)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid4().hex[:12]
    filename = None
    n_files = 0
    file_size = 0
    n_tokens = 0
    with ExitStack() as stack:
        for batch in split_batches(batches, "text"):
            token_ids, offsets = encoder().encode(batch["text"], end_id)
            locations = []
            for document_id, doc_tokens in zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            ):
                record = frame_record(_serialize(document_id, doc_tokens))
                if filename is None or file_size + len(record) > max_bytes:
                    stack.close()
                    filename, n_files, file_size = (
                        f"{partition_id:07d}-{n_files:05d}-{attempt_id}.rec",
                        n_files + 1,
                        0,
                    )
                    stream = fs.open_output_stream(
                        f"{base_path}/records/{filename}", buffer_size=1 << 20
                    )
                    stack.enter_context(stream)
                stream.write(record)
                locations.append((filename, file_size, len(record)))
                file_size += len(record)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **dict(
                        zip(("file", "offset", "n_bytes"), map(list, zip(*locations)))
                    ),
                    "n_tokens": np.diff(offsets),
                    "start": n_tokens + offsets[:-1],
                    "part": np.full(len(batch), partition_id),
                }
            )
            n_tokens += len(token_ids)


def _read_record_batches(batches: Batches, root: str) -> Iterator[pa.RecordBatch]:
    fs, base_path = open_file_system(root)
    for batch in batches:
        for start, end in chunk_row_ranges(
            lengths_to_offsets(batch["n_bytes"].to_numpy()), BATCH_BYTES
        ):
            entries = batch.slice(start, end - start)
            locations = zip(
                *(entries[name].to_pylist() for name in ("file", "offset", "n_bytes"))
            )
            records = []
            for name, file_locations in groupby(locations, itemgetter(0)):
                with fs.open_input_file(f"{base_path}/records/{name}") as file:
                    records += _read_file_records(file, list(file_locations))
            document_ids, token_ids = zip(*records)
            offsets = lengths_to_offsets([len(doc_tokens) for doc_tokens in token_ids])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(document_ids, pa.int64()),
                    "start": entries["start"],
                    "ids": binary_array(
                        np.concatenate(token_ids, dtype=ID_TYPE), offsets
                    ),
                }
            )


def _read_file_records(
    file: pa.NativeFile, locations: list[tuple[str, int, int]]
) -> Iterator[tuple]:
    """Yield decoded records from one file, using a single read if they are contiguous."""
    base_offset = min(offset for _, offset, _ in locations)
    span_bytes = max(offset + size for _, offset, size in locations) - base_offset
    if span_bytes == sum(size for _, _, size in locations):
        file = pa.BufferReader(file.read_at(span_bytes, base_offset))
    else:
        base_offset = 0
    for filename, offset, size in locations:
        try:
            yield _deserialize(unframe_record(file.read_at(size, offset - base_offset)))
        except ValueError as error:
            raise ValueError(
                f"damaged record in {filename} at byte {offset}: {error}"
            ) from error

"""Executor-side file and byte operations that have no built-in Spark equivalent."""

from __future__ import annotations

import gzip
import io
import posixpath
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 4 << 20
GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 3
FOLDERS_PER_TASK = 1_000

# Holds files until they are fully written. This is the only folder excluded from listings.
STAGING_FOLDER = "_votetrail_staging"

_ENTRY_SCHEMA = pa.schema(
    {
        "object_name": pa.string(),
        "created": pa.timestamp("us"),
        "size_bytes": pa.int64(),
    }
)


def open_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@")
    )


def list_folders(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Yield ``(object_name, created, size_bytes)`` for files in folders under the URI ``root``.

    Each task descends into at most ``FOLDERS_PER_TASK`` subfolders. The rest are returned with a
    null size for the caller to list.
    """
    fs, base_path = open_file_system(root)
    folder_budget = FOLDERS_PER_TASK
    for (folder,) in _iter_rows(batches):
        pending_folders = [f"{base_path}/{folder}".rstrip("/")]
        while pending_folders:
            entries = []
            for entry in fs.get_file_info(
                arrow_fs.FileSelector(pending_folders.pop(), True)
            ):
                name = entry.path[len(base_path) + 1 :]
                if entry.is_file:
                    entries.append((name, entry.mtime_ns // 1000, entry.size))
                elif (
                    entry.type != arrow_fs.FileType.Directory
                    or entry.base_name == STAGING_FOLDER
                ):
                    continue
                elif folder_budget:
                    folder_budget -= 1
                    pending_folders.append(entry.path)
                else:
                    entries.append((name, None, None))
            if entries:
                yield pa.record_batch(list(zip(*entries)), _ENTRY_SCHEMA)


def unpack_objects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split plain or gzip ``(name, bytes)`` into line-aligned ``(source_file, block, text)``."""
    return _read_block_batches(
        (name, io.BytesIO(content)) for name, content in _iter_rows(batches)
    )


def unpack_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Like :func:`unpack_objects`, but stream named files under the URI ``root`` block by block."""
    fs, base_path = open_file_system(root)
    names = (name for (name,) in _iter_rows(batches))
    return _read_block_batches(
        (name, fs.open_input_stream(f"{base_path}/{name}", None)) for name in names
    )


def write_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Write ``(name, bytes)`` rows under the URI ``root`` and yield the count as ``n_files``.

    Each write is atomic and existing files are skipped, so retries are idempotent.
    """
    fs, base_path = open_file_system(root)
    n_files = 0
    for name, content in _iter_rows(batches):
        if not fs.get_file_info(_resolve_path(base_path, name)).is_file:
            _publish_staged_file(
                fs, base_path, _write_staging_file(fs, base_path, content), name
            )
            n_files += 1
    yield pa.record_batch({"n_files": [n_files]})


def stage_lines(
    batches: Iterable[pa.RecordBatch], root: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Stage ``(folder, line)`` rows, sorted by folder, as gzip files; yield ``(folder, draft)``."""
    fs, base_path = open_file_system(root)
    for folder, text in _split_into_files(batches, max_bytes):
        staged_name = _write_staging_file(
            fs, base_path, gzip.compress(text, GZIP_LEVEL, mtime=0)
        )
        yield pa.record_batch({"folder": [folder], "draft": [staged_name]})


def publish_drafts(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Move staged ``(draft, name)`` files, skipping existing targets, and yield ``n_files``."""
    fs, base_path = open_file_system(root)
    n_files = 0
    for staged_name, name in _iter_rows(batches):
        if not fs.get_file_info(_resolve_path(base_path, name)).is_file:
            _publish_staged_file(fs, base_path, staged_name, name)
            n_files += 1
    yield pa.record_batch({"n_files": [n_files]})


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _read_blocks(name: str, source: BinaryIO) -> Iterator[bytes]:
    with io.BufferedReader(source) as stream:
        is_gzip = stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC)
        reader = gzip.GzipFile(fileobj=stream, mode="rb") if is_gzip else stream
        try:
            while text := reader.read(BLOCK_BYTES) + reader.readline():
                yield text
        except (gzip.BadGzipFile, EOFError, zlib.error) as error:
            raise ValueError(f"damaged gzip file: {name}") from error


def _read_block_batches(
    sources: Iterable[tuple[str, BinaryIO]],
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for name, source in sources:
        for block_index, text in enumerate(_read_blocks(name, source)):
            pending.append({"source_file": name, "block": block_index, "text": text})
            pending_bytes += len(text)
            if pending_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending)


def _split_into_files(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[str, bytes]]:
    """Split each folder's lines into chunks of up to ``max_bytes``. A longer line gets its own."""
    current_folder, buffer = None, bytearray()
    for batch in batches:
        lines = pa.concat_arrays([batch["line"].cast(pa.large_binary())])
        offsets = np.frombuffer(lines.buffers()[1], np.int64, len(lines) + 1)
        data = lines.buffers()[2]
        runs = pc.run_end_encode(batch["folder"])
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for folder, (start, run_end) in zip(runs.values.to_pylist(), bounds):
            while start < run_end:
                max_stop = (
                    np.searchsorted(
                        offsets, offsets[start] + max_bytes - len(buffer), "right"
                    )
                    - 1
                )
                if buffer and (folder != current_folder or max_stop <= start):
                    yield current_folder, buffer
                    buffer = bytearray()
                else:
                    stop = min(run_end, max(max_stop, start + 1))
                    buffer += data[offsets[start] : offsets[stop]]
                    current_folder, start = folder, stop
    if buffer:
        yield current_folder, buffer


def _resolve_path(base_path: str, name: str) -> str:
    if ".." in name.split("/"):
        raise ValueError(f"an object name must not lead out of its folder: {name}")
    return posixpath.normpath(f"{base_path}/{name}")


def _write_staging_file(fs: arrow_fs.FileSystem, base_path: str, content: bytes) -> str:
    staged_name = uuid4().hex
    fs.create_dir(f"{base_path}/{STAGING_FOLDER}")
    with fs.open_output_stream(
        f"{base_path}/{STAGING_FOLDER}/{staged_name}", compression=None
    ) as stream:
        stream.write(content)
    return staged_name


def _publish_staged_file(
    fs: arrow_fs.FileSystem, base_path: str, draft: str, name: str
) -> None:
    path = _resolve_path(base_path, name)
    fs.create_dir(posixpath.dirname(path))
    fs.move(f"{base_path}/{STAGING_FOLDER}/{draft}", path)

from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    token_ids_to_bytes,
    reference_token_ids,
    generate_edge_case_rows,
    read_table_rows,
)
from votetrail.llm import jobs, records
from votetrail.llm.jobs import BYTE_TOKENIZER
from votetrail.llm.tokenizer import get_tokenizer_path


def write(spark, rows, path, end_id=0):
    docs = make_documents_df(spark, rows)
    records.write_records(
        docs, get_tokenizer_path(BYTE_TOKENIZER), end_id, str(path), max_bytes=2_000
    )


def masked_crc(data):
    crc = zlib.crc32(data)
    return struct.pack("<I", (crc // 2**15 + crc * 2**17 + 0xA282EAD8) % 2**32)


def parse_payloads(data):
    while data:
        (length,) = struct.unpack_from("<Q", data)
        payload = data[12 : 12 + length]
        assert data[8:12] == masked_crc(data[:8]) and data[12 + length :][
            :4
        ] == masked_crc(payload)
        yield payload
        data = data[16 + length :]


def test_edge_case_documents_are_written_in_id_order_and_support_shuffled_reads(
    spark, tmp_path, override
):
    override({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = generate_edge_case_rows()
    write(spark, rows[::-1], tmp_path)
    actual_rows = sorted(
        records.read_records(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, token_ids_to_bytes([*reference_token_ids(BYTE_TOKENIZER, text), 0]))
        for doc_id, text in rows
    ]
    assert_rows_equal([(row.doc_id, row.ids) for row in actual_rows], expected)
    assert [row.start for row in actual_rows] == [
        0,
        *accumulate(len(row.ids) // 4 for row in actual_rows[:-1]),
    ]

    files = sorted(tmp_path.glob("records/*.rec"))
    payloads = [
        payload for file in files for payload in parse_payloads(file.read_bytes())
    ]
    written_doc_ids = [
        struct.unpack_from("<q", payload)[0] if payload[8] else None
        for payload in payloads
    ]
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert len(files) > 8 and written_doc_ids == [
        row.doc_id for row in actual_rows
    ] == [None, None, *non_null_doc_ids]

    shuffled_dfs = (
        records.read_records(spark, str(tmp_path), seed) for seed in (1, 1, 2)
    )
    shuffled_rows, same_seed_rows, other_seed_rows = (
        df.collect() for df in shuffled_dfs
    )
    assert (
        shuffled_rows == same_seed_rows != other_seed_rows
        and sorted(shuffled_rows, key=lambda row: row.start) == actual_rows
    )


def test_read_detects_corruption_and_ignores_orphan_files(spark, tmp_path):
    write(spark, [(1, "a")], tmp_path, end_id=70_000)
    with pytest.raises(FileExistsError):
        write(spark, [(2, "b")], tmp_path)
    (file,) = tmp_path.glob("records/*.rec")
    # Simulate an orphan file from a lost task, then a corrupt record.
    (tmp_path / "records/0000000-00000-lost.rec").write_bytes(b"half a record")
    assert_rows_equal(
        records.read_records(spark, str(tmp_path)),
        [(1, 0, token_ids_to_bytes([64, 70_000]))],
    )
    file.write_bytes(
        file.read_bytes().replace(token_ids_to_bytes([64]), token_ids_to_bytes([65]))
    )
    with pytest.raises(
        PythonException, match=f"damaged record in {file.name} at byte 0"
    ):
        records.read_records(spark, str(tmp_path)).collect()


def test_records_round_trip_preserves_sample_corpus(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_table_rows(sample_dir)):
        ids = [*reference_token_ids(BYTE_TOKENIZER, text), 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(token_ids_to_bytes(ids))))
        start += len(ids)
    assert_rows_equal(jobs.token_records(spark, sample_dir), expected)

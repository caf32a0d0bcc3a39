from __future__ import annotations

from hashlib import sha256

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    token_ids_to_bytes,
    library,
    reference_token_ids,
    generate_edge_case_rows,
    read_table_rows,
)
from votetrail.llm import bpe, jobs
from votetrail.llm.jobs import BYTE_TOKENIZER
from votetrail.llm.tokenizer import get_tokenizer_path


@pytest.mark.parametrize("max_common_words", [0, 100])
def test_encode_matches_reference_regardless_of_max_common_words(
    spark, override, max_common_words
):
    override({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rows = generate_edge_case_rows()
    encoded_df = bpe.encode(
        make_documents_df(spark, rows),
        get_tokenizer_path(BYTE_TOKENIZER),
        max_common_words,
    )
    expected = [
        (doc_id, reference_token_ids(BYTE_TOKENIZER, text)) for doc_id, text in rows
    ]
    assert_rows_equal(
        encoded_df, [(doc_id, ids, token_ids_to_bytes(ids)) for doc_id, ids in expected]
    )


def test_decode_matches_reference_for_arbitrary_ids(spark, override):
    override({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    truncated_char_ids = reference_token_ids(BYTE_TOKENIZER, "🙂漢")[:-1]
    id_lists = [[], [50256, 13], truncated_char_ids, [99_999, 64], list(range(50_257))]
    expected_texts = [
        library(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]
    id_lists, expected_texts = [*id_lists, None, [None, 64]], [*expected_texts, "", "a"]
    rows = [(i, "clash", ids) for i, ids in enumerate(id_lists)]
    encoded_df = spark.createDataFrame(rows, "pos int, text string, ids array<int>")
    assert_rows_equal(
        bpe.decode(encoded_df, get_tokenizer_path(BYTE_TOKENIZER)),
        enumerate(expected_texts),
    )


def test_bpe_round_trip_preserves_sample_corpus(spark, sample_dir):
    expected = []
    for doc_id, text in read_table_rows(sample_dir):
        ids = reference_token_ids(BYTE_TOKENIZER, text)
        digests = (
            sha256(data).hexdigest()
            for data in (token_ids_to_bytes(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(jobs.bpe_round_trip(spark, sample_dir), expected)

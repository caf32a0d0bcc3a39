from __future__ import annotations

import pytest
import sentencepiece

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    generate_edge_case_rows,
    read_table_rows,
)
from votetrail.llm import jobs
from votetrail.llm.token_counts import count_tokens
from votetrail.llm.tokenizer import get_tokenizer_path


def expected_counts(tokenizer_name, rows):
    texts = [text or "" for _, text in rows]
    if tokenizer_name == jobs.PIECE_TOKENIZER:
        encodings = sentencepiece.SentencePieceProcessor(
            get_tokenizer_path(tokenizer_name)
        ).encode(texts)
    else:
        encodings = [reference_token_ids(tokenizer_name, text) for text in texts]
    return [
        (row[0], len(text.encode()), len(token_ids))
        for row, text, token_ids in zip(rows, texts, encodings)
    ]


@pytest.fixture
def n_cached_after(spark, tmp_path):
    def check_counts_and_get_cache_size(tokenizer_name, rows):
        counts_df = count_tokens(
            make_documents_df(spark, rows),
            get_tokenizer_path(tokenizer_name),
            str(tmp_path),
        )
        assert_rows_equal(counts_df, expected_counts(tokenizer_name, rows))
        return spark.read.parquet(str(tmp_path)).count()

    return check_counts_and_get_cache_size


def test_only_distinct_misses_are_added_to_the_cache(n_cached_after):
    rows = generate_edge_case_rows()
    n_distinct = len({text or "" for _, text in rows})
    assert n_cached_after(jobs.PIECE_TOKENIZER, rows) == n_distinct
    extended_rows = [*rows, (900, "new"), (901, "new")]
    assert n_cached_after(jobs.PIECE_TOKENIZER, extended_rows) == n_distinct + 1


def test_cache_is_keyed_by_normalized_text_and_tokenizer(n_cached_after):
    rows = list(
        enumerate(["Café  Noir", "cafe\u0301\nnoir", "<|endoftext|>", "<|ENDOFTEXT|>"])
    )
    assert n_cached_after(jobs.WORD_TOKENIZER, rows) == 3
    assert n_cached_after(jobs.BYTE_TOKENIZER, rows) == 3 + 4


def test_sample_corpus_token_counts_match_reference(spark, sample_dir):
    expected = expected_counts(jobs.PIECE_TOKENIZER, read_table_rows(sample_dir))
    counts_df = jobs.document_token_counts(spark, sample_dir)
    assert_rows_equal(counts_df, [(*row, row[2] > 4096) for row in expected])

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df
from votetrail.llm.frames import (
    doc_id,
    drop_documents,
    filter_and_deduplicate,
    text_hash,
)


def test_drop_documents_removes_only_matching_rows(spark):
    rejected_rows = [(1, "same", "de"), (1, "same", "de"), (None, None, "de")]
    expected_rows = [
        (1, "same", "en"),
        (1, "other", None),
        (None, None, None),
        (2, "same", "en"),
    ]
    docs = make_documents_df(spark, rejected_rows + expected_rows)
    rejected_df = docs.filter("lang = 'de'").select(doc_id(), text_hash(), "lang")
    result_df = drop_documents(docs, rejected_df, F.col("lang"))
    assert result_df.columns == docs.columns
    assert_rows_equal(result_df.select("doc_id", "text", "lang"), expected_rows)


def test_filter_and_deduplicate_keeps_one_copy_of_each_accepted_row(spark):
    expected_rows = [(1, "once"), (1, "thrice"), (None, None), (2, "thrice")]
    docs = make_documents_df(
        spark, [*expected_rows, *expected_rows[1:] * 2, (1, "gone"), *[(3, "gone")] * 2]
    )
    keep_flag = F.expr("text IS DISTINCT FROM 'gone' AS wanted")
    result_df = filter_and_deduplicate(
        docs, docs.select(doc_id(), text_hash(), keep_flag), "wanted"
    )
    assert result_df.columns == docs.columns
    assert_rows_equal(result_df.select("doc_id", "text"), expected_rows)

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    token_ids_to_bytes,
    reference_token_ids,
    read_table_rows,
)
from votetrail.llm.jobs import WORD_TOKENIZER


def test_each_stage_drops_only_expected_documents(spark, sample_dir, tmp_path):
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    clean_doc_ids = {
        doc_id for doc_id, quality, toxic in labels if quality and not toxic
    }
    sample_rows = read_table_rows(sample_dir, "documents", "doc_id", "text", "lang")
    first, second, third, fourth = [
        row for row in sample_rows if row[0] in clean_doc_ids and row[1][2000:]
    ][:4]
    # The low-quality and toxic texts are synthetic test data.
    dropped_by_stage = {
        "quality": [
            (first[0], first[1].upper().replace(" ", "!! "), "en"),
            (-1, None, None),
        ],
        "toxicity": [
            (-2, second[1] + " idiot, stupid loser, pathetic scum" * 2, second[2])
        ],
        "near_duplicates": [
            third,
            (9001, *third[1:]),
            (9002, third[1] + " the end", third[2]),
        ],
    }
    retained_rows = [first, second, third, (None, fourth[1], None)]
    expected_counts = Counter(retained_rows + sum(dropped_by_stage.values(), []))
    docs = make_documents_df(spark, expected_counts.elements())
    input_columns = docs.columns
    for stage_name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_dir).write.parquet(f"{tmp_path}/{stage_name}")
        docs = spark.read.parquet(f"{tmp_path}/{stage_name}")
        if stage_name in dropped_by_stage:
            expected_counts -= Counter(dropped_by_stage[stage_name])
            assert (
                docs.columns == input_columns
                and Counter(row[:3] for row in docs.collect()) == expected_counts
            )

    pieces = docs.orderBy("piece").collect()
    for doc_id, text, _ in retained_rows:
        token_bytes = b"".join(row.ids for row in pieces if row.doc_id == doc_id)
        assert token_bytes == token_ids_to_bytes(
            [*reference_token_ids(WORD_TOKENIZER, text), 1]
        )

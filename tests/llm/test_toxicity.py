"""Tests for toxicity scoring. All abusive text here is synthetic test data."""

from __future__ import annotations

import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    generate_edge_case_rows,
    generate_text,
    read_table_rows,
)
from votetrail.llm import jobs, toxicity
from votetrail.llm.label_model import fit_label_model
from votetrail.llm.voters import VOTER_NAMES, Voters

INSULTS = ["idiot", "moron", "loser", "pathetic", "scum", "disgusting"]
SYNTHETIC_INSULTS = [
    f"zorbl{suffix}" for suffix in ("at", "ix", "ung", "é", "oo", "ek", "ima")
]


def generate_toxic_text(rng, insults, n_words=80):
    return f"{generate_text(rng, n_words)} {' '.join(rng.sample(insults, 4))}"


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(100_000) < 0.3
    accuracies = np.array([0.9, 0.85, 0.8, 0.9, 0.75, 0.7])
    votes = true_labels[:, None] == (rng.random((len(true_labels), 6)) < accuracies)
    votes = np.column_stack([votes, votes[:, 5], votes[:, 5]])
    patterns, counts = np.unique(votes @ (1 << np.arange(8)), return_counts=True)
    model = fit_label_model(patterns, counts, np.zeros((2, len(patterns))), 8)
    assert model.accuracies()[:6] == pytest.approx(accuracies, abs=0.03)
    assert model.correlations()[5, 6] > 0.95 and abs(model.correlations()[0, 1]) < 0.15
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b11100000, 0b00001011])
    )
    assert correlated_posterior < 0.1 < 0.8 < independent_posterior


def test_each_voter_type_fires_on_matching_text():
    cases = {
        "": set(),
        "a dumbbell in the trashcan": set(),
        "What an IDIOT.": {"insults"},
        "«Estúpido»": {"other_languages"},
        "You are such a f**k, shut up": {"name_calling", "masked_swearing", "threat"},
        "GET OUT NOW!": {"shouting"},
        "scum, losers, morons": {
            "disgust",
            "contempt",
            "insults",
            "repeated_abuse",
            "dense_abuse",
        },
    }
    vote_masks = Voters().vote(pa.array(list(cases)))
    fired_voters = [
        {name for bit, name in enumerate(VOTER_NAMES) if mask >> bit & 1}
        for mask in vote_masks
    ]
    assert fired_voters == list(cases.values())


def test_weakly_supervised_classifier_generalizes_beyond_voter_vocabulary(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 80) for _ in range(300)]
    texts += [
        f"{generate_toxic_text(rng, INSULTS)} {generate_toxic_text(rng, SYNTHETIC_INSULTS, 1)}"
        for _ in range(40)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    model = toxicity.fit_toxicity(
        docs_df, toxicity.sample_labelled_texts(docs_df, make_labels_df(spark, []))
    )
    unseen_texts = pa.array(
        [generate_toxic_text(rng, SYNTHETIC_INSULTS), generate_text(rng, 80)]
    )
    assert not model.voters.vote(unseen_texts).any()
    assert (model.classifier.score(unseen_texts) >= 0.5).tolist() == [True, False]


def test_edge_case_scores_depend_only_on_full_text(spark):
    rng = random.Random(3)
    clean_rows = generate_edge_case_rows(200)
    labels = [(doc_id, 0) for doc_id, _ in clean_rows] + [(1, None), (1000, 0)]
    toxic_rows = [
        *((1000 + n, generate_toxic_text(rng, SYNTHETIC_INSULTS)) for n in range(30))
    ]
    labels += [(doc_id, 1) for doc_id, _ in toxic_rows]
    toxic_rows += [
        (None, toxic_rows[0][1]),
        (2000, generate_toxic_text(rng, SYNTHETIC_INSULTS, 30_000)),
    ]
    docs_df = make_documents_df(spark, clean_rows + toxic_rows)
    model = toxicity.fit_toxicity(
        docs_df, toxicity.sample_labelled_texts(docs_df, make_labels_df(spark, labels))
    )
    scored_rows = toxicity.score_toxicity(docs_df, model).collect()
    expected = [(row[0], 0) for row in clean_rows] + [(row[0], 1) for row in toxic_rows]
    assert_rows_equal([(row.doc_id, row.predicted) for row in scored_rows], expected)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert_rows_equal(
        toxicity.drop_toxic_documents(docs_df, model).select("doc_id", "text"),
        clean_rows,
    )
    assert len({(row.text_hash, row.score) for row in scored_rows}) == len(
        {row[1] for row in scored_rows}
    )


def test_held_out_labels_are_predicted_without_leakage(spark, sample_dir, tmp_path):
    scored_by_id = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scored_by_id.items()
    )
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "toxic"))
    is_correct = [
        scored_by_id[doc_id].predicted == labels[doc_id]
        for doc_id in labels
        if scored_by_id[doc_id].held_out
    ]
    assert sum(is_correct) >= 0.96 * len(is_correct)

    flipped_labels = [
        toxic ^ scored_by_id[doc_id].held_out for doc_id, toxic in labels.items()
    ]
    relabelled_table = pa.table({"doc_id": list(labels), "toxic": flipped_labels})
    pq.write_table(relabelled_table, tmp_path / "labels.parquet")
    shutil.copyfile(f"{sample_dir}/documents.parquet", tmp_path / "documents.parquet")
    for row in jobs.toxicity_scores(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(scored_by_id[row.doc_id].score, abs=1e-6)

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    generate_edge_case_rows,
    generate_text,
    read_table_rows,
)
from votetrail.llm import jobs, kneser_ney
from votetrail.llm.quality import classify_quality


def extract_ngrams(text, order):
    words = (text or "").encode().split(b" ")
    symbols = b"\xff" * (order - 1) + words[0]
    for i in range(1, len(words)):
        is_repetition = (
            3 <= i < len(words) - 1 and words[i] == words[i - 1] == words[i - 2]
        )
        symbols += (b"\xfd" if is_repetition else b" ") + words[i]
    symbols += b"\xfe"
    return [symbols[i : i + order] for i in range(len(symbols) - order + 1)]


class ReferenceKneserNeyModel:
    """Recursive, dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = kneser_ney.discounts(
                {f"n{n}": counts_of_counts[n] for n in range(1, 5)}
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = {
            observed_ngram: self.discounts[len(ngram)][min(count, 3) - 1]
            for observed_ngram, count in counts.items()
        }
        discounted_count = counts.get(ngram, 0) - discounts.get(ngram, 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        counts = Counter(extract_ngrams(text, self.order))
        neg_log_likelihood = -sum(
            count * math.log(self.probability(ngram)) for ngram, count in counts.items()
        )
        return math.exp(neg_log_likelihood / counts.total())


def test_discounts_are_estimated_from_counts_of_counts():
    estimated = kneser_ney.discounts({"n1": 100, "n2": 50, "n3": 30, "n4": 20})
    assert estimated == pytest.approx((0.5, 1.1, 5 / 3))
    sparse_counts = {"n1": 9, "n2": 0, "n3": 1, "n4": 1}
    assert kneser_ney.discounts(sparse_counts) == kneser_ney.FALLBACK_DISCOUNTS


def test_marks_repeated_words_from_third_occurrence_within_each_text():
    texts = ["so a a b", "so a a a a b", "x a a", " a a b"]
    ngrams, offsets = kneser_ney.extract_byte_ngrams(pa.array(texts), 1)
    repetition_mask = ngrams % 256 == kneser_ney.STUTTER
    assert [
        repetition_mask[start:end].sum() for start, end in zip(offsets, offsets[1:])
    ] == [0, 2, 0, 0]


@pytest.mark.parametrize(("order", "max_common_grams"), [(2, 0), (5, 300)])
def test_perplexities_match_reference_model(spark, order, max_common_grams):
    rng = random.Random(2)
    training_texts = [generate_text(rng, 100) for _ in range(20)] + [
        "",
        "so so so so so",
    ]
    reference_model = ReferenceKneserNeyModel(training_texts, order)
    context = b"kalo"[5 - order :]
    assert sum(
        reference_model.probability(context + bytes([n])) for n in range(256)
    ) == pytest.approx(1)

    model = kneser_ney.train(make_documents_df(spark, enumerate(training_texts)), order)
    docs = make_documents_df(spark, generate_edge_case_rows())
    scored_rows = kneser_ney.compute_perplexities(
        docs, model, [F.col("text")], max_common_grams
    ).collect()
    assert len(scored_rows) == docs.count()
    for text, perplexity in scored_rows:
        assert perplexity == pytest.approx(reference_model.perplexity(text), rel=1e-6)


def test_each_language_has_its_own_threshold(spark):
    rng = random.Random(3)

    def generate_noise():
        return "".join(rng.choices("bcfghjqwxyz ", k=400))

    trusted_rows = [(n, generate_text(rng, 80), "plain") for n in range(300)]
    trusted_rows += [(n, generate_noise(), "noisy") for n in range(300)]
    noisy_text = generate_noise()
    uppercase_text = generate_text(rng, 80).upper()
    cases = {
        (1, generate_text(rng, 80), "plain"): True,
        (1, noisy_text, "plain"): False,
        (None, noisy_text, "noisy"): True,
        (2, noisy_text, None): True,
        (3, uppercase_text, "unknown"): False,
        (4, "kalo " * 80, "plain"): False,
        (5, generate_text(rng, 2_000) + uppercase_text * 30, "plain"): False,
        (6, None, "plain"): False,
    }
    classified_rows = classify_quality(
        make_documents_df(spark, cases), make_documents_df(spark, trusted_rows)
    ).collect()
    expected = {(doc_id, lang): is_kept for (doc_id, _, lang), is_kept in cases.items()}
    assert {(row.doc_id, row.lang): row.kept for row in classified_rows} == expected


def test_keeps_all_documents_when_trusted_corpus_is_empty(spark):
    classified_rows = classify_quality(
        make_documents_df(spark, generate_edge_case_rows()),
        make_documents_df(spark, []),
    ).collect()
    outcomes = {
        (round(row.perplexity), row.threshold, row.kept) for row in classified_rows
    }
    assert outcomes == {(256, None, True)}


def test_predictions_match_sample_corpus_labels_within_tolerance(spark, sample_dir):
    predictions = {
        row.doc_id: row.kept
        for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, predictions[doc_id]) for doc_id, quality in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]

"""Toxicity scoring with weak supervision.

Lexicon and regex voters (labelling functions) vote on every document. A label model estimates the
voters' accuracies and correlations from all votes, and a linear classifier is trained on its
posterior labels. Hand labels are optional: they extend the lexicons and anchor the label model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.llm.batches import (
    Batches,
    split_batches,
    list_array,
    list_view,
    offsets_to_row_indices,
)
from votetrail.llm.frames import bounded_sample, doc_id, text_hash, text_or_empty
from votetrail.llm.label_model import LabelModel, fit_label_model
from votetrail.llm.lexicons import (
    PASSAGE_WORDS,
    TokenizedTexts,
    mine_stems,
    max_hits_per_passage,
)
from votetrail.llm.voters import VOTER_NAMES, Voters, get_seed_stems
from votetrail.sources.scratch import materialize

MAX_LABELLED_DOCS = 10_000
MAX_TRAINING_DOCS = 10_000
MAX_STEMS = 128
L2_PENALTY = 0.1
NEWTON_STEPS = 50
TOXICITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on the peak per-passage frequency of ``stems`` in a text."""

    stems: tuple[str, ...]
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = _extract_features(texts, self.stems)
        return _sigmoid(np.bincount(rows, values * self.weights[columns], len(texts)))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier with the voters and label model that produced its training labels."""

    voters: Voters
    label_model: LabelModel
    classifier: Classifier


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int = MAX_LABELLED_DOCS
) -> DataFrame:
    """Return ``text`` and ``label`` for a sample of up to ``max_docs`` ids with a ``toxic`` label.

    Null ids and labels are skipped, and an id with conflicting labels counts as toxic.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    valid_labels = valid_labels.groupBy(doc_id()).agg(
        F.max("toxic").cast("double").alias("label")
    )
    sample = F.broadcast(bounded_sample(valid_labels, "doc_id", max_docs))
    return (
        docs.select(doc_id(), text_or_empty())
        .join(sample, "doc_id")
        .select("text", "label")
    )


def fit_toxicity(
    docs: DataFrame, labelled: DataFrame, max_training_docs: int = MAX_TRAINING_DOCS
) -> ToxicityModel:
    """Fit a model on ``docs`` and the output of :func:`sample_labelled_texts`; either may be empty.

    The label model is fitted on the votes for all documents. The classifier is fitted on the
    labelled texts plus a sample of at most ``max_training_docs`` others, all with posterior labels.
    """
    labelled = materialize(labelled.select(text_or_empty(), "label").distinct())
    voters = Voters(tuple(mine_stems(labelled, MAX_STEMS)))
    texts = docs.select(text_or_empty(), F.lit(None).alias("label")).unionByName(
        labelled
    )
    texts = texts.withColumn("text_hash", text_hash())

    def apply_voters(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            votes = pa.array(voters.vote(batch["text"]))
            yield batch.drop_columns("text").append_column("votes", votes)

    doc_votes = materialize(
        texts.mapInArrow(apply_voters, "label double, text_hash bigint, votes bigint")
    )
    label_model, patterns = _fit_label_model_to_votes(doc_votes)
    posteriors = pa.table({"votes": patterns, "label": label_model.posterior(patterns)})

    votes_by_hash = doc_votes.select("text_hash", "votes")
    sample = bounded_sample(votes_by_hash.distinct(), "text_hash", max_training_docs)
    sample = sample.unionByName(
        doc_votes.filter("label IS NOT NULL").drop("label")
    ).distinct()
    targets = sample.join(
        F.broadcast(docs.sparkSession.createDataFrame(posteriors)), "votes"
    )
    training_set = texts.drop("label").join(F.broadcast(targets), "text_hash")
    training_set = materialize(training_set.select("text", "label").distinct())
    return ToxicityModel(voters, label_model, _fit_classifier(training_set, voters))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``score`` and ``predicted`` for each row.

    ``score`` ranges from 0 to 1 and depends only on the full text; ``predicted`` is 1 when it is at
    least 0.5. Null text is scored as an empty string. Rows with a null or duplicate id are scored
    independently. Other columns are ignored.
    """
    scored = docs.select(
        doc_id(), text_hash(), _score_column(model.classifier).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` would flag, without a shuffle."""
    return docs.filter(_score_column(model.classifier) < TOXICITY_THRESHOLD)


def _score_column(classifier: Classifier) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate(
                [[], *(classifier.score(batch["text"]) for batch in batches)]
            )
        )

    return F.arrow_udf(score, "double")(text_or_empty())


def _fit_label_model_to_votes(doc_votes: DataFrame) -> tuple[LabelModel, np.ndarray]:
    """Return the fitted label model and the observed vote patterns (at most 2 ** n_voters)."""
    conditions = ("label IS NULL", "label = 0", "label = 1")
    counts = doc_votes.groupBy("votes").agg(
        *(F.count_if(F.expr(condition)) for condition in conditions)
    )
    columns = counts.toArrow().sort_by("votes").columns
    patterns, unlabelled_counts, *labelled_counts = (
        column.to_numpy() for column in columns
    )
    return (
        fit_label_model(
            patterns, unlabelled_counts, np.stack(labelled_counts), len(VOTER_NAMES)
        ),
        patterns,
    )


def _fit_classifier(training_set: DataFrame, voters: Voters) -> Classifier:
    """Fit the classifier, mining again with the posterior labels to find stems the voters lack."""
    stems = tuple(
        sorted({*get_seed_stems(), *voters.mined, *mine_stems(training_set, MAX_STEMS)})
    )

    def featurize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            rows, columns, values = _extract_features(batch["text"], stems)
            order = np.argsort(rows, kind="stable")
            offsets = np.searchsorted(rows[order], np.arange(len(batch) + 1))
            features = {"columns": columns[order], "values": values[order]}
            features = {
                name: list_array(array, offsets) for name, array in features.items()
            }
            yield pa.record_batch({**features, "label": batch["label"]})

    schema = "columns array<bigint>, values array<double>, label double"
    examples = training_set.mapInArrow(featurize, schema).groupBy("columns", "values")
    examples = examples.agg(
        F.count("*").alias("n"), F.avg("label").alias("label")
    ).toArrow()
    (columns, offsets), (values, _) = list_view(examples["columns"]), list_view(
        examples["values"]
    )
    matrix = np.zeros((len(examples), _n_features(len(stems))))
    matrix[offsets_to_row_indices(offsets), columns] = values
    weights = _fit_logistic_regression(
        matrix, examples["label"].to_numpy(), examples["n"].to_numpy()
    )
    return Classifier(stems, weights)


def _n_features(n_stems: int) -> int:
    return 2 + 2 * (n_stems + 1)


def _extract_features(
    texts: pa.Array, vocabulary: tuple[str, ...]
) -> tuple[np.ndarray, ...]:
    """Return the sparse feature matrix in COO format: row indices, column indices and values.

    The first two features are the intercept and the passage length. Each stem, followed by all
    stems combined, adds two more: its maximum count in any passage of the text, and that count
    normalized for passage length.
    """
    words = TokenizedTexts(texts)
    hits = words.find(vocabulary)
    width = len(vocabulary) + 1
    keys = np.concatenate(
        [hits.rows * width + hits.stems, hits.rows * width + len(vocabulary)]
    )
    keys, counts = max_hits_per_passage(keys, np.tile(hits.places, 2))
    rows, stem_indices = np.divmod(keys, width)
    n_words = np.minimum(np.diff(words.offsets), PASSAGE_WORDS)
    all_rows = np.arange(len(n_words))
    feature_groups = (
        (all_rows, np.zeros_like(all_rows), np.ones(len(all_rows))),
        (all_rows, np.ones_like(all_rows), np.log1p(n_words)),
        (rows, 2 + 2 * stem_indices, np.log1p(counts)),
        (rows, 3 + 2 * stem_indices, np.log1p(10 * counts / np.sqrt(n_words[rows]))),
    )
    return tuple(map(np.concatenate, zip(*feature_groups)))


def _fit_logistic_regression(
    matrix: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels with Newton's method.

    The L2 penalty shrinks towards a prior that flags a passage with two or more stem hits as toxic.
    """
    prior = np.zeros(matrix.shape[1])
    prior[0], prior[-2] = -4, 4

    def loss(weights: np.ndarray) -> float:
        logits = matrix @ weights
        cross_entropy = counts @ (np.logaddexp(0, logits) - labels * logits)
        return cross_entropy + L2_PENALTY / 2 * np.square(weights - prior).sum()

    weights = prior
    for _ in range(NEWTON_STEPS):
        probabilities = _sigmoid(matrix @ weights)
        gradient = (counts * (probabilities - labels)) @ matrix + L2_PENALTY * (
            weights - prior
        )
        hessian = (matrix.T * (counts * probabilities * (1 - probabilities))) @ matrix
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(prior)), gradient)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

"""Test the trained models on held-out votes, using synthetic comments and questions."""

from __future__ import annotations

import pytest

from tests.builders import START, time_at, dataset
from tests.compare import assert_rows_equal
from votetrail.jobs import learning as jobs
from votetrail.plans import learning
from votetrail.sources.inputs import read_input

PAST = {"feedback_time": time_at(-1)}
LIKED = {"feedback_category": "positive"}
DISLIKED = {"feedback_category": "negative"}


def make_negative_vote(comment, reason=None, **fields):
    return {
        **DISLIKED,
        "feedback_details": comment,
        "feedback_reason": reason,
        **fields,
    }


def test_risk_meets_auc_and_calibration_thresholds_on_held_out_votes(spark, large_dir):
    predictions = jobs.predict_negative_vote(spark, large_dir).toPandas()
    n_negative = predictions.is_negative.sum()
    n_positive = (~predictions.is_negative).sum()
    u_statistic = (
        predictions.risk.rank()[predictions.is_negative].sum()
        - n_negative * (n_negative + 1) / 2
    )
    assert u_statistic / (n_negative * n_positive) >= 0.7
    assert predictions.risk.between(0, 1).all()
    assert predictions.risk.mean() == pytest.approx(
        predictions.is_negative.mean(), abs=0.1
    )


def test_risk_has_no_label_leakage(spark, awkward_dir, tmp_path):
    votes = [
        *30 * [{**DISLIKED, **PAST, "utterance": "takings"}],
        *30 * [{**LIKED, **PAST, "utterance": "revenue"}],
        {**LIKED, "feedback_ecid": "liked", "utterance": "takings", "user_id": "ann"},
        make_negative_vote(
            "awful", "OTHER", feedback_ecid="disliked", utterance="Takings?"
        ),
        {**DISLIKED, "feedback_ecid": "safe", "utterance": "revenue"},
        {**LIKED, "feedback_ecid": None, "datamodel_name": None},
    ]
    terms_df = read_input(spark, awkward_dir, "model_terms")
    predictions_df = learning.predict_negative_vote(
        dataset(spark, votes), terms_df, START, f"{tmp_path}/risk"
    )
    risk_by_ecid = {row.feedback_ecid: row.risk for row in predictions_df.collect()}
    assert (
        risk_by_ecid["liked"]
        == risk_by_ecid["disliked"]
        > risk_by_ecid[None]
        > risk_by_ecid["safe"]
    )


def test_risk_falls_back_to_base_rate_for_single_class_training_data(
    spark, awkward_dir, tmp_path
):
    votes_df = dataset(spark, [{**LIKED, **PAST}, {**LIKED, **PAST}, DISLIKED])
    terms_df = read_input(spark, awkward_dir, "model_terms")
    predictions_df = learning.predict_negative_vote(
        votes_df, terms_df, START, f"{tmp_path}/model"
    )
    assert_rows_equal(predictions_df, [("v2", True, 0.25)])


def test_inferred_reasons_match_held_out_labels(spark, sample_dir):
    predictions = jobs.infer_missing_reasons(spark, sample_dir).toPandas()
    assert predictions.predicted_reason.notna().all()
    held_out = predictions.dropna(subset="given_reason")
    assert (held_out.given_reason == held_out.predicted_reason).mean() >= 0.8


def test_reason_classifier_trains_only_on_comments_before_cutoff(spark):
    votes = [
        make_negative_vote("took ages", "too_slow", **PAST),
        make_negative_vote("wrong total", "INCORRECT_ANSWER", **PAST),
        make_negative_vote("wrong numbers", "INCORRECT_ANSWER", **PAST),
        make_negative_vote("AGES!", "other", feedback_ecid="later"),
        make_negative_vote(
            "ages", "OTHER", feedback_ecid="timeless", feedback_time=None
        ),
        make_negative_vote("ages", feedback_ecid=None, **PAST),
        make_negative_vote("unheard of", feedback_ecid="unseen"),
        make_negative_vote("👎", feedback_ecid="wordless"),
    ]
    assert_rows_equal(
        learning.infer_missing_reasons(dataset(spark, votes), START),
        [
            ("later", "OTHER", "TOO_SLOW"),
            ("timeless", "OTHER", "TOO_SLOW"),
            (None, None, "TOO_SLOW"),
            ("unseen", None, "INCORRECT_ANSWER"),
        ],
    )
    untrained_predictions_df = learning.infer_missing_reasons(
        dataset(spark, votes[3:4]), START
    )
    assert_rows_equal(untrained_predictions_df, [("later", "OTHER", None)])


def test_unsupervised_topics_align_with_reason_labels(spark, sample_dir):
    topics = jobs.complaint_topics(spark, sample_dir).toPandas()
    assert topics.topic_id.between(0, 19).all()
    assert (topics.groupby("topic_id").topic_words.nunique() == 1).all()
    assert (
        topics.topic_words.str.split()
        .map(lambda words: 1 <= len(set(words)) <= 5)
        .all()
    )
    labeled = topics.dropna(subset="feedback_reason")
    majority_counts = (
        labeled.groupby(["topic_id", "feedback_reason"])
        .size()
        .groupby("topic_id")
        .max()
    )
    assert (
        majority_counts.sum() - labeled.feedback_reason.value_counts().max()
        >= 0.3 * len(labeled)
    )


def test_comments_with_identical_tokens_form_one_topic(spark):
    votes_df = dataset(
        spark,
        [
            make_negative_vote("Too slow!"),
            make_negative_vote("too, SLOW"),
            make_negative_vote("?"),
        ],
    )
    assert_rows_equal(
        learning.complaint_topics(votes_df),
        [("v0", None, 0, "slow too"), ("v1", None, 0, "slow too")],
    )

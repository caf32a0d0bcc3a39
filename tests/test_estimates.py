"""Validate jobs that approximate, sample or have multiple valid outputs against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import dataset
from tests.compare import connect
from votetrail.jobs import charts, patterns, get_reference_sql, tuning
from votetrail.plans.prompts import review_sample


def query_exact_rows(
    data_dir: str, query_name: str, columns: str, predicate: str
) -> list[tuple]:
    return (
        connect(data_dir)
        .sql(get_reference_sql(query_name))
        .filter(predicate)
        .select(columns)
        .fetchall()
    )


def test_elapsed_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    columns = "datamodel_name, feedback_category, elapsed_time"
    elapsed_by_group = defaultdict(list)
    for *key, seconds in query_exact_rows(
        data_dir, "dataset", columns, "elapsed_time IS NOT NULL"
    ):
        elapsed_by_group[tuple(key)].append(seconds)
    rows = charts.approx_elapsed_quantiles(spark, data_dir).collect()
    assert len(rows) == len(elapsed_by_group)
    for model, sentiment, n, *estimates in rows:
        values = sorted(elapsed_by_group[model, sentiment])
        assert n == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


def test_adjusted_rates_approximate_closed_form_ridge_solution(spark, data_dir):
    predicate = "(liked OR disliked) AND lsql_hash IS NOT NULL"
    users, hashes, liked = zip(
        *query_exact_rows(data_dir, "dataset", "user_id, lsql_hash, liked", predicate)
    )
    distinct_hashes = sorted(set(hashes))
    indicators = [
        np.equal.outer(hashes, distinct_hashes),
        np.equal.outer(users, list(set(users))),
    ]
    design = np.hstack(indicators, dtype=float)
    scores = np.array(liked, dtype=float)
    gram = design.T @ design + 5 * np.eye(design.shape[1])
    ridge_rates = scores.mean() + np.linalg.solve(
        gram, design.T @ (scores - scores.mean())
    )

    rows = sorted(patterns.rater_adjusted_quality(spark, data_dir).collect())
    assert [row[:2] for row in rows] == sorted(Counter(hashes).items())
    raw_rates = design.T @ scores / design.sum(axis=0)
    assert [row.raw_rate for row in rows] == pytest.approx(
        raw_rates[: len(distinct_hashes)]
    )
    assert [row.adjusted_rate for row in rows] == pytest.approx(
        ridge_rates[: len(distinct_hashes)], abs=0.001
    )


def test_similar_liked_prompts_returns_one_match_per_prompt_with_high_recall(
    spark, data_dir
):
    def get_prompts(vote_filter: str) -> set[tuple]:
        predicate = (
            f"{vote_filter} AND datamodel_name IS NOT NULL AND prompt IS NOT NULL"
        )
        return set(
            query_exact_rows(data_dir, "dataset", "datamodel_name, prompt", predicate)
        )

    liked_prompts = get_prompts("liked")
    jaccard_by_pair = {}
    for model, prompt in get_prompts("disliked"):
        for candidate in (
            text
            for liked_model, text in liked_prompts
            if liked_model == model and text != prompt
        ):
            words = set(prompt.split())
            candidate_words = set(candidate.split())
            if 10 * len(words & candidate_words) >= 7 * len(words | candidate_words):
                jaccard_by_pair[model, prompt, candidate] = len(
                    words & candidate_words
                ) / len(words | candidate_words)
    rows = tuning.similar_liked_prompts(spark, data_dir).collect()
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        >= 0.95 * len({key[:2] for key in jaccard_by_pair})
    )
    assert all(row.similarity == jaccard_by_pair[row[:3]] for row in rows)


def test_review_sample_draws_up_to_five_input_votes_per_stratum(spark, data_dir):
    columns = "feedback_ecid, datamodel_name, feedback_reason, utterance, lsql"
    negative_votes = query_exact_rows(data_dir, "dataset", columns, "disliked")
    stratum_sizes = Counter(row[1:3] for row in negative_votes)
    rows = tuning.review_sample(spark, data_dir).collect()
    assert len({row[:5] for row in rows} & set(negative_votes)) == len(rows)
    assert Counter(row[1:3] for row in rows) == {
        key: min(n, 5) for key, n in stratum_sizes.items()
    }
    assert all(row.stratum_size == stratum_sizes[row[1:3]] for row in rows)


def test_review_sample_is_uniform_and_deterministic_per_seed(spark):
    reasons = (str(i // 10) for i in range(4000))
    votes = [
        {"feedback_category": "negative", "feedback_reason": reason}
        for reason in reasons
    ]
    votes_df = dataset(spark, votes)

    def sample_vote_ids(df, seed):
        return {row.feedback_ecid for row in review_sample(df, seed=seed).collect()}

    sampled_ids = sample_vote_ids(votes_df, seed=1)
    assert (
        sampled_ids
        == sample_vote_ids(votes_df.repartition(3), seed=1)
        != sample_vote_ids(votes_df, seed=2)
    )
    counts_by_position = Counter(vote_id[-1] for vote_id in sampled_ids)
    assert list(counts_by_position.values()) == pytest.approx([200] * 10, abs=35)

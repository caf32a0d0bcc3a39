"""Test each operator against a brute-force or single-machine reference implementation."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, groupby, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import time_at
from tests.compare import assert_rows_equal
from votetrail.operators import joins, similarity
from votetrail.operators.asof import asof_join, interval_join
from votetrail.operators.effects import fit_item_effects
from votetrail.operators.graphs import connected_components, find_roots
from votetrail.operators.itemsets import frequent_itemsets
from votetrail.operators.joins import build_key_filter, salted_join, exclude_keys
from votetrail.operators.quantiles import exact_percentiles, histogram
from votetrail.operators.ranking import number_rows, repeat_rows

SET_SCHEMA = (
    "id bigint, scope int, tokens array<int>, is_probe boolean, is_target boolean"
)

# Use multiples of ten minutes, +/- one microsecond, to exercise time bucket and window boundaries.
timestamp_strategy = st.builds(
    lambda step, jitter: time_at(600 * step) + timedelta(microseconds=jitter),
    st.integers(-4, 12),
    st.integers(-1, 1),
)
keyed_rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "a", "b", None]), timestamp_strategy),
    min_size=15,
    max_size=40,
).map(lambda rows: [(*row, row_id) for row_id, row in enumerate([*rows, ("a", None)])])


def make_join_inputs(spark, left, right):
    return (
        spark.createDataFrame(left, "key string, asked timestamp_ntz, left_id int"),
        spark.createDataFrame(right, "key string, found timestamp_ntz, right_id int"),
    )


def find_key_matches(row, right):
    return [
        right_row
        for right_row in right
        if row[0] and row[1] and right_row[0] == row[0] and right_row[1]
    ]


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("minutes", [None, 0, 10, 50])
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(left=keyed_rows_strategy, right=keyed_rows_strategy, strict=st.booleans())
def test_asof_join_finds_the_nearest_row(
    spark, direction, minutes, left, right, strict
):
    tolerance = None if minutes is None else timedelta(minutes=minutes)
    min_gap = timedelta(microseconds=strict)
    max_gap = timedelta.max if tolerance is None else tolerance
    sign = 1 if direction == "backward" else -1
    expected = []
    for row in left:
        matches = [
            right_row
            for right_row in find_key_matches(row, right)
            if min_gap <= sign * (row[1] - right_row[1]) <= max_gap
        ]
        nearest = min(
            matches,
            key=lambda right_row: (abs(row[1] - right_row[1]), -right_row[2]),
            default=[None] * 3,
        )
        expected.append((*row, *nearest[1:]))
    join_options = {"direction": direction, "tolerance": tolerance, "strict": strict}
    assert_rows_equal(
        asof_join(
            *make_join_inputs(spark, left, right),
            "key",
            "asked",
            "found",
            **join_options,
        ),
        expected,
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(left=keyed_rows_strategy, right=keyed_rows_strategy)
def test_interval_join_finds_all_rows_in_lookback_window(spark, left, right):
    lookback = timedelta(minutes=10)
    expected = []
    for row in left:
        matches = [
            right_row
            for right_row in find_key_matches(row, right)
            if row[1] - lookback <= right_row[1] <= row[1]
        ]
        expected += [(*row, *right_row[1:]) for right_row in matches or [[None] * 3]]
    joined_df = interval_join(
        *make_join_inputs(spark, left, right), "key", "asked", "found", lookback
    )
    assert_rows_equal(joined_df, expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_counts = {
        "both": (30, 40),
        "left": (50, 1),
        "right": (2, 7),
        "alone": (20, 0),
        None: (9, 9),
    }
    left_df, right_df = (
        spark.createDataFrame(
            [
                (key, i // 2)
                for key, counts in key_counts.items()
                for i in range(counts[side])
            ],
            f"key string, value_{side} int",
        )
        for side in (0, 1)
    )
    salted_df = salted_join(left_df, right_df, ["key"], how, rows_per_salt=2)
    assert_rows_equal(salted_df, left_df.join(right_df, "key", how).collect())


def test_detects_all_skewed_keys(spark):
    df = spark.range(36_000).selectExpr("id div 3 AS key", "id")
    assert joins._find_skewed_keys(df, df, ["key"], rows_per_salt=2).count() == 12_000


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_key_filter_result_is_independent_of_pruning_and_broadcast_limits(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_PRUNING_VALUES", limit)
    schema = "user string, slot bigint"
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), (None, 2), ("b", 1)], schema
    )
    keys_df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("c", 3)], schema)
    key_filter = build_key_filter(keys_df, prune_by="slot", max_broadcast_bytes=limit)
    assert_rows_equal(key_filter(df), [("a", 1), ("a", 1), (None, 2)])


@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_exclude_keys_drops_matching_rows_with_or_without_broadcast(spark, limit):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, n int"
    )
    keys_df = spark.createDataFrame(
        [("b",), ("b",), (None,), ("absent",)], "key string"
    )
    assert_rows_equal(exclude_keys(df, keys_df, limit), [("a", 1), ("a", 1)])


def test_rows_are_numbered_across_partitions(spark, override):
    override({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    keys = rng.choices(["hot", "cold", None], weights=[8, 1, 1], k=400)
    rows = [(key, time, rng.choice([None, time])) for time, key in enumerate(keys)]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), lambda row: row[0]
    ):
        group_rows = list(group)
        lead_values = [row[2] for row in group_rows[1:]] + [None]
        expected += [(*row, i + 1, lead_values[i]) for i, row in enumerate(group_rows)]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, time int, value int"
    )
    assert_rows_equal(
        number_rows(df, ["key"], ["time"], "position", ["value"]), expected
    )


def test_rows_are_repeated_in_blocks(spark):
    df = spark.createDataFrame(
        [("a", 7), ("b", 3), ("c", 0), ("d", -2)], "name string, n bigint"
    )
    assert_rows_equal(repeat_rows(df, "n", block=3), [("a",)] * 7 + [("b",)] * 3)


def test_percentiles_are_exact_across_bins(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.randrange(-(10**9), 10**9) for _ in range(300)],
        "heaped": [5] * 19 + [10**12],
        None: [-1],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    histogram_df = histogram(
        spark.createDataFrame(rows, "key string, value bigint"), ["key"], "value"
    )
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[(len(values) * p + 99) // 100 - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_percentiles(histogram_df, ["key"], "value", percentiles), expected
    )


def test_find_roots_resolves_long_chains_and_excludes_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 70))]
    leaves = [(node, 5) for node in range(100, 130)]
    cycle = [(200, 201), (201, 202), (202, 203), (203, 200), (204, 200)]
    parents_df = spark.createDataFrame(
        [*chain, *leaves, *cycle, (300, None)], "node int, parent int"
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, 0, 6) for node, _ in leaves
    ]
    assert_rows_equal(find_roots(parents_df), [*expected, (300, 300, 0)])


def test_connected_components_handles_path_star_and_cycle_graphs(spark):
    path = random.Random(3).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 140))]
    edges += [(200, 201), (201, 202), (202, 200), (300, 300)]
    expected = [(node, 0) for node in range(1, 60)] + [(201, 200), (202, 200)]
    expected += [(node, 100) for node in [*range(101, 140), 199]]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "one int, other int")),
        expected,
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(4)
    item_lists = [sorted(rng.sample("abcdefg", rng.randrange(7))) for _ in range(40)]
    baskets = [(items, rng.randrange(3)) for items in item_lists]
    support_counts = Counter()
    for items, weight in baskets:
        for size in (1, 2, 3):
            support_counts.update(dict.fromkeys(combinations(items, size), weight))
    df = spark.createDataFrame(baskets, "items array<string>, weight bigint")
    assert_rows_equal(
        frequent_itemsets(df, "items", ["weight"], F.col("weight") >= 6, max_size=3),
        [
            (list(items), weight)
            for items, weight in support_counts.items()
            if weight >= 6
        ],
    )


def test_item_effects_converge_to_ridge_regression_solution(spark):
    rng = random.Random(5)
    pairs = [
        (min(rng.randrange(30), rng.randrange(30)), rng.randrange(12))
        for _ in range(600)
    ]
    pairs += [(0, 0)] * 3000
    scores = np.array(
        [float(rng.random() < 0.2 + rater / 80 + item / 30) for rater, item in pairs]
    )
    design_matrix = np.zeros((len(pairs), 42))
    for row_index, (rater, item) in enumerate(pairs):
        design_matrix[row_index, [rater, 30 + item]] = 1
    gram_matrix = design_matrix.T @ design_matrix + 5 * np.eye(42)
    effects = np.linalg.solve(gram_matrix, design_matrix.T @ (scores - scores.mean()))

    rows = [(*pair, float(score)) for pair, score in zip(pairs, scores)]
    ratings_df = spark.createDataFrame(rows, "rater int, item int, score double")
    fitted = (
        fit_item_effects(ratings_df, penalty=5.0, tolerance=1e-4)
        .orderBy("item")
        .collect()
    )
    expected = scores.mean() + effects[30:]
    assert [row.adjusted_score for row in fitted] == pytest.approx(expected, abs=1e-4)


def assert_finds_similar_sets(spark, token_sets, threshold):
    rng = random.Random(6)
    rows = [
        (set_id, set_id // 2 % 2, tokens, rng.random() < 0.7, rng.random() < 0.7)
        for set_id, tokens in enumerate(token_sets)
    ]
    expected_scores = {}
    for probe, target in permutations(rows, 2):
        if probe[3] and target[4] and probe[1] == target[1]:
            jaccard = Fraction(
                len({*probe[2]} & {*target[2]}), len({*probe[2], *target[2]})
            )
            if jaccard >= threshold:
                expected_scores[probe[0], target[0]] = float(jaccard)
    matches = similarity.find_similar_partners(
        spark.createDataFrame(rows, SET_SCHEMA), threshold
    ).collect()
    assert (
        len({row.id for row in matches})
        == len(matches)
        >= 0.95 * len({probe_id for probe_id, _ in expected_scores})
    )
    assert all(
        row.similarity == expected_scores[row.id, row.partner_id] for row in matches
    )


def test_similarity_search_handles_varying_set_sizes(spark):
    threshold = Fraction(7, 10)
    rng = random.Random(7)
    token_sets = [rng.sample(range(22), rng.randrange(1, 11)) for _ in range(400)]
    token_sets += [
        [*range(1000, 1050), *rng.sample(range(2000, 2100), 12)] for _ in range(100)
    ]
    for size in range(30, 62):
        tokens = rng.sample(range(400), size)
        token_sets += [tokens, tokens[: int(size * threshold) + rng.randrange(2)]]
    assert_finds_similar_sets(spark, token_sets, threshold)


def test_similarity_search_handles_heavily_overlapping_sets(spark):
    rng = random.Random(8)
    token_sets = [rng.sample(range(14), rng.randrange(1, 8)) for _ in range(300)]
    assert_finds_similar_sets(spark, token_sets, Fraction(7, 10))


def test_candidate_pairs_scale_linearly_with_number_of_large_sets(spark, monkeypatch):
    original_best_partner = similarity._best_partner
    pair_counts = []

    def best_partner_spy(candidates_df, *args):
        pair_counts[-1] += candidates_df.count()
        return original_best_partner(candidates_df, *args)

    monkeypatch.setattr(similarity, "_best_partner", best_partner_spy)
    rng = random.Random(9)
    for n_sets in (1_000, 2_000):
        unrelated_sets = [rng.sample(range(300), 45) for _ in range(n_sets // 2)]
        similar_sets = [
            [*range(42), *rng.sample(range(50, 300), 3)] for _ in range(n_sets // 2)
        ]
        rows = [
            (set_id, 0, tokens, True, True)
            for set_id, tokens in enumerate(unrelated_sets + similar_sets)
        ]
        pair_counts.append(0)
        similarity.find_similar_partners(
            spark.createDataFrame(rows, SET_SCHEMA), Fraction(7, 10)
        )
    assert pair_counts[1] < 2.1 * pair_counts[0]

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    generate_edge_case_rows,
    generate_text,
    read_table_rows,
)
from votetrail.llm import jaccard, jobs


def shingles(text, n_words):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n_words + 1, 1))
    return {tuple(words[start : start + n_words]) for start in starts} - {()}


def brute_force_similar_pairs(shingle_sets, percent):
    for i, j in combinations(range(len(shingle_sets)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if min_size and 100 * min_size >= percent * max_size:
            intersection_size = len(shingle_sets[i] & shingle_sets[j])
            if 100 * intersection_size >= percent * (
                min_size + max_size - intersection_size
            ):
                yield i, j


def brute_force_groups(rows, n_words, percent):
    shingle_sets = [shingles(text, n_words) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in brute_force_similar_pairs(shingle_sets, percent):
        if groups[i] is not groups[j]:
            groups[i] |= groups[j]
            for member in groups[i]:
                groups[member] = groups[i]
    group_doc_ids = ({rows[member][0] for member in group} - {None} for group in groups)
    return [
        (row[0], len(shingle_set), min(doc_ids, default=None))
        for row, shingle_set, doc_ids in zip(rows, shingle_sets, group_doc_ids)
    ]


def generate_near_threshold_texts():
    """Generate near-threshold texts of varying length: truncations, edits, chains and a dense cluster."""
    rng = random.Random(2)
    texts = []
    for n_words in [*range(4, 45), 66, 70, 130, 140, 260, 290]:
        words = generate_text(rng, n_words).split()
        texts += [
            " ".join(words[: round(n_words * fraction)])
            for fraction in (1, 0.86, 0.8, 0.72)
        ]
        words[rng.randrange(n_words)] = "edited"
        texts.append(" ".join(words).upper())
    base_words = generate_text(rng, 120).split()
    for _ in range(150):
        edits = {
            rng.randrange(120): rng.choice(["", "the", "a"])
            for _ in range(rng.randint(1, 4))
        }
        texts.append(" ".join(edits.get(i, word) for i, word in enumerate(base_words)))
    return texts


def test_groups_match_brute_force_on_edge_case_and_near_threshold_rows(spark):
    rows = generate_edge_case_rows()
    longest_text = max((text or "" for _, text in rows), key=len)
    text_with_new_suffix = longest_text[:120_000] + generate_text(
        random.Random(3), 9_000
    )
    rows += enumerate(
        [
            *generate_near_threshold_texts(),
            longest_text + " end",
            text_with_new_suffix,
            "ONE",
            "No id",
        ],
        100,
    )
    actual_rows = jaccard.find_similar_groups(
        make_documents_df(spark, rows), shingles_per_block=5_000
    ).collect()
    assert_rows_equal([row[:3] for row in actual_rows], brute_force_groups(rows, 5, 80))
    assert {row.doc_id for row in actual_rows if row.leads} == {
        row.component_id for row in actual_rows
    }


@pytest.mark.parametrize(("n_words", "percent"), [(4, 85), (1, 40)])
def test_finds_each_similar_pair_exactly_once(spark, n_words, percent):
    texts = sorted(set(generate_near_threshold_texts()))
    docs = make_documents_df(spark, enumerate(texts))
    pairs_df, members_df = jaccard.find_similar_pairs(
        docs, n_words, percent, shingles_per_block=5_000
    )
    doc_id_by_node = {row.node: row.doc_id for row in members_df.collect()}
    actual_pairs = [
        sorted((doc_id_by_node[row.node], doc_id_by_node[row.partner]))
        for row in pairs_df.collect()
    ]
    assert_rows_equal(
        actual_pairs,
        brute_force_similar_pairs([shingles(text, n_words) for text in texts], percent),
    )


def test_dense_near_duplicate_cluster_is_grouped_by_anchor_alone(spark, monkeypatch):
    words = generate_text(random.Random(4), 300).split()
    texts = [
        " ".join([*words[: n % 300], f"edit{n}", *words[n % 300 + 1 :]])
        for n in range(600)
    ]
    original_verify = jaccard._verify
    verified_pair_counts = []

    def verify_spy(*args, **kwargs):
        pairs_df = original_verify(*args, **kwargs)
        verified_pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    groups_df = jaccard.find_similar_groups(make_documents_df(spark, enumerate(texts)))
    assert_rows_equal(groups_df.select("component_id").distinct(), [(0,)])
    assert verified_pair_counts == [0]


def test_selects_lowest_cost_probes(spark):
    costs_by_segment = {0: (9, 1), 1: (2, 3), 2: (4, 50)}
    rows = [
        (7, segment, 3, segment, unit, unit == 2, cost)
        for segment, costs in costs_by_segment.items()
        for unit, cost in enumerate(costs, 1)
    ]
    columns = "node segment units signature unit deleted cost".split()
    probes_df = jaccard._select_cheapest_probes(spark.createDataFrame(rows, columns))
    assert_rows_equal(probes_df.select("signature", "cost"), [(1, 2), (1, 3), (2, 4)])


def test_groups_match_brute_force_on_sample_corpus(spark, sample_dir):
    expected = brute_force_groups(read_table_rows(sample_dir), 4, 85)
    assert_rows_equal(jobs.near_duplicate_groups(spark, sample_dir), expected)

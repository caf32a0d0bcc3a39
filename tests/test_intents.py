"""Test intent clustering and tuning recommendations on a synthetic shop data model."""

from __future__ import annotations

import pytest

from tests.builders import time_at, dataset, make_input_df
from tests.compare import assert_rows_equal, connect
from votetrail.jobs import get_reference_sql, tuning
from votetrail.plans.intents import prompt_intent_clusters
from votetrail.plans.layers import recommend_tuning_layer

SYNONYMS = {
    "Net Revenue": ["Sales "],
    "Revenue": None,
    "City": ["town", None],
    "Margin": [],
}


@pytest.fixture
def terms(spark):
    rows = [
        {
            "datamodel_name": "Shop",
            "model_table": "T",
            "model_column": column,
            "synonyms": synonyms,
        }
        for column, synonyms in SYNONYMS.items()
    ]
    return make_input_df(spark, "model_terms", rows)


def vote(sentiment, question, *columns, where="", **fields):
    statement = (
        "SELECT " + ", ".join(f'"Shop"."T"."{column}"' for column in columns) + where
    )
    answer_fields = {"lsql": statement, "lsql_hash": statement, "user_id": "ann"}
    return {
        "feedback_category": sentiment,
        "utterance": question,
        **answer_fields,
        **fields,
    }


def test_paraphrases_synonyms_and_translations_share_an_intent(spark, terms):
    correct_columns = ("Net Revenue", "City")
    votes = [
        vote("positive", "Show net revenue by city", *correct_columns),
        vote(
            "positive", "покажи sales по town", *correct_columns, datamodel_name=" SHOP"
        ),
        vote("positive", "show takings by city", *correct_columns),
        vote("negative", "покажи takings по town", "Margin", datamodel_name=None),
        vote("positive", "show revenue by city", "Revenue", "City"),
        vote(
            "positive",
            "show sales by town Oslo",
            *correct_columns,
            where=" WHERE c = 'Oslo'",
        ),
        vote("negative", "show gizmos by town", "City"),
    ]
    shared_cluster = ("[T.City] [T.Net Revenue]", 4, 0.75)
    clusters_df = prompt_intent_clusters(dataset(spark, votes), terms)
    assert_rows_equal(
        clusters_df.select("prompt", "intent", "n_prompts", "satisfaction_rate"),
        [
            ("show net revenue by city", *shared_cluster),
            ("покажи sales по town", *shared_cluster),
            ("show takings by city", *shared_cluster),
            ("покажи takings по town", *shared_cluster),
            ("show revenue by city", "[T.City] [T.Revenue]", 1, 1.0),
            (
                "show sales by town oslo",
                "[T.City] [T.Net Revenue] {=} {WHERE} oslo",
                1,
                1.0,
            ),
            ("show gizmos by town", "[T.City] gizmos", 1, 0.0),
        ],
    )


def test_opposite_questions_and_same_named_columns_get_distinct_intents(spark, terms):
    name_terms = [
        {
            "datamodel_name": "Shop",
            "model_table": table,
            "model_column": "Name",
            "synonyms": [synonym],
        }
        for table, synonym in {"Customer": "client", "Product": "item"}.items()
    ]
    columns = ("Revenue", "City")
    votes = [
        vote("positive", "highest revenue by city", *columns, where=" ORDER BY 1 DESC"),
        vote("positive", "lowest revenue by city", *columns, where=" ORDER BY 1"),
        vote(
            "positive", "revenue by city in Oslo", *columns, where=" WHERE c = 'Oslo'"
        ),
        vote(
            "positive",
            "revenue by city except Oslo",
            *columns,
            where=" WHERE c <> 'Oslo'",
        ),
        vote(
            "positive",
            "revenue by client",
            "Revenue",
            where=', "Shop"."Customer"."Name"',
        ),
        vote(
            "positive", "revenue by item", "Revenue", where=', "Shop"."Product"."Name"'
        ),
        vote("positive", "höchste revenue by town", *columns, where=" ORDER BY 1 DESC"),
    ]
    extended_terms_df = terms.union(make_input_df(spark, "model_terms", name_terms))
    clusters = prompt_intent_clusters(
        dataset(spark, votes), extended_terms_df
    ).collect()
    assert len({row.intent for row in clusters}) == 6
    merged_first_words = {
        row.prompt.split()[0] for row in clusters if row.n_prompts > 1
    }
    assert merged_first_words == {"highest", "höchste"}


def test_recommendation_requires_evidence_and_long_sql_is_not_truncated(spark, terms):
    long_sql_suffix = ", 0" * 2_000 + ', "Shop"."T"."City"'
    votes = [
        vote("negative", "sales", "Net Revenue", feedback_reason="too_slow"),
        vote("negative", "sales", lsql=None, lsql_hash=None),
        *3 * [vote("negative", "margin by city", "Margin", feedback_reason="TOO_SLOW")],
        vote("negative", "margin by city", "Margin", where=long_sql_suffix),
    ]
    releases_df = make_input_df(spark, "model_releases", [])
    recommendations_df = recommend_tuning_layer(
        dataset(spark, votes), terms, releases_df
    )
    assert_rows_equal(
        recommendations_df.select(
            "intent", "recommended_layer", "confidence", "n_negative", "n_with_evidence"
        ),
        [
            ("[T.Net Revenue]", None, None, 2, 0),
            ("[T.City] [T.Margin] by", "knowledge", 1.0, 4, 1),
        ],
    )


def test_recommends_tuning_layer_for_each_failure_type(spark, terms):
    votes = [
        *6 * [vote("positive", "sales by city", "Net Revenue", "City")],
        vote("positive", "takings by city", "Net Revenue", "City"),
        vote(
            "negative", "takings by city", "Margin", "City", feedback_time=time_at(-5)
        ),
        vote("negative", "takings by town", "Margin", "City"),
        *2 * [vote("negative", "margin by city", "Margin")],
        *2 * [vote("negative", "revenue by city", "Revenue", "City")],
        vote("negative", "margin", "City"),
    ]
    release = {
        "datamodel_name": "Shop",
        "published_at": time_at(-1),
        "tuned_layer": "synonym",
    }
    releases_df = make_input_df(spark, "model_releases", [release])
    recommendations_df = recommend_tuning_layer(
        dataset(spark, votes), terms, releases_df
    )
    column_names = "intent recommended_layer unknown_word suggested_column last_tuned_at n_negative_since"
    assert_rows_equal(
        recommendations_df.select(*column_names.split()),
        [
            (
                "[T.City] [T.Net Revenue]",
                "synonym",
                "takings",
                "T.Net Revenue",
                time_at(-1),
                1,
            ),
            ("[T.City] [T.Margin]", "instruction", None, None, None, 2),
            ("[T.City] [T.Revenue]", "knowledge", None, None, None, 2),
        ],
    )


def test_clusters_prompts_with_same_upvoted_sql(spark, sample_dir):
    clusters = tuning.prompt_intent_clusters(spark, sample_dir).toPandas()
    votes = (
        connect(sample_dir)
        .sql(get_reference_sql("dataset"))
        .filter("prompt IS NOT NULL")
        .df()
    )
    assert clusters.drop_duplicates(
        ["datamodel_name", "intent"]
    ).n_feedback.sum() == len(votes)

    positive_votes = votes[votes.liked][["datamodel_name", "prompt", "lsql_hash"]]
    clustered_prompts = positive_votes.dropna().drop_duplicates().merge(clusters)

    def count_matching_pairs(*columns: str) -> int:
        group_sizes = clustered_prompts.groupby(["datamodel_name", *columns]).size()
        return (group_sizes * (group_sizes - 1)).sum()

    true_positives = count_matching_pairs("intent", "lsql_hash")
    assert true_positives >= 0.6 * count_matching_pairs(
        "intent"
    ) and true_positives >= 0.7 * count_matching_pairs("lsql_hash")


def test_recommendations_cover_only_recurring_failures(spark, data_dir):
    recommendations = tuning.recommend_tuning_layer(spark, data_dir).toPandas()
    assert (
        len(recommendations)
        and not recommendations.duplicated(["datamodel_name", "intent"]).any()
    )
    assert (
        recommendations.n_negative >= 2
    ).all() and recommendations.confidence.dropna().between(1 / 3, 1).all()
    assert (
        recommendations.recommended_layer.isna()
        == (recommendations.n_with_evidence == 0)
    ).all()
    assert (
        recommendations[recommendations.recommended_layer == "synonym"]
        .unknown_word.notna()
        .all()
    )


def test_long_question_is_not_truncated(spark, terms):
    question = "net revenue by " * 30_000 + "town"
    votes = [
        vote("positive", text, "Net Revenue", "City")
        for text in (question, "sales by city")
    ]
    clusters_df = prompt_intent_clusters(dataset(spark, votes), terms)
    assert_rows_equal(
        clusters_df.select("intent", "n_prompts"), 2 * [("[T.City] [T.Net Revenue]", 2)]
    )

"""Recommend which layer of a data model to tune for a recurring failure.

``synonym``      the prompt had an out-of-vocabulary word associated with negative votes
``instruction``  the words were recognized, but the SQL or its presentation missed the request
``knowledge``    the SQL matched the request, so the user disagrees with the underlying definitions

Votes about speed and votes with unknown SQL are not attributed to any layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.functions.columns import all_not_null
from votetrail.functions.sentiment import has_known_sentiment, is_negative
from votetrail.operators.joins import null_safe_join
from votetrail.operators.ranking import first_per_key
from votetrail.plans.intents import INTENT_KEY, interpret_votes
from votetrail.sources.scratch import materialize, materialize_with_metrics

# Ordered by increasing tuning effort. Ties are broken in this order.
LAYERS = ("synonym", "instruction", "knowledge")

# Reason codes for problems with the answer's presentation rather than the prompt's interpretation.
PRESENTATION_REASONS = ("WRONG_CHART", "INCOMPLETE_ANSWER")
SPEED_REASON = "TOO_SLOW"

# Minimum lift over the baseline negative vote rate to flag an unknown word as the root cause.
HARMFUL_LIFT = 1.15


def recommend_tuning_layer(
    dataset: DataFrame, terms: DataFrame, releases: DataFrame, min_negative: int = 2
) -> DataFrame:
    """Recommend the layer with the most negative votes for each repeatedly failing intent.

    ``confidence`` is that layer's share of the ``n_with_evidence`` votes attributed to any layer.
    Both the confidence and the layer are null if no vote could be attributed.

    ``unknown_word`` and ``suggested_column`` give the synonym to add, if any vote is attributed to
    the synonym layer. ``last_tuned_at`` is the model's latest release of the recommended layer, and
    ``n_negative_since`` shows whether the failure has persisted since that release.
    """
    votes, metrics = materialize_with_metrics(
        interpret_votes(dataset, terms).filter(has_known_sentiment()),
        rate=F.avg(is_negative().cast("int")),
    )
    harmful_words = _find_harmful_words(votes, metrics["rate"] or 0.0)
    negative_votes = null_safe_join(
        votes.filter(is_negative()), harmful_words, ["prompt_id"], "left"
    )
    negative_votes = materialize(
        negative_votes.withColumn("blamed", _root_cause_layer())
    )

    releases_by_layer = releases.groupBy("datamodel_name").pivot(
        "tuned_layer", list(LAYERS)
    )
    failures = (
        negative_votes.join(
            releases_by_layer.agg(F.max("published_at")), "datamodel_name", "left"
        )
        .groupBy(*INTENT_KEY)
        .agg(
            F.count("*").alias("n_negative"),
            F.count("blamed").alias("n_with_evidence"),
            F.count_distinct("user_id").alias("n_users"),
            F.max("feedback_time").alias("last_negative"),
            F.min("prompt").alias("sample_prompt"),
            F.when(
                F.count("blamed") > 0,
                F.greatest(*map(_aggregate_layer_evidence, LAYERS)),
            ).alias("best"),
        )
        .filter(F.col("n_negative") >= min_negative)
    )
    synonym_key = ["unknown_word", "suggested_column"]
    synonym_counts = (
        negative_votes.filter("blamed = 'synonym'")
        .groupBy(*INTENT_KEY, *synonym_key)
        .count()
    )
    top_synonyms = first_per_key(
        synonym_counts, INTENT_KEY, [F.desc("count"), *synonym_key]
    )
    return null_safe_join(failures, top_synonyms, INTENT_KEY, "left").selectExpr(
        *INTENT_KEY,
        "best.layer AS recommended_layer",
        "best.n_blaming / nullif(n_with_evidence, 0) AS confidence",
        "n_negative",
        "n_with_evidence",
        "n_users",
        *synonym_key,
        "sample_prompt",
        "last_negative",
        "best.last_tuned_at",
        "best.n_negative_since",
    )


def _find_harmful_words(votes: DataFrame, baseline_rate: float) -> DataFrame:
    """Find each prompt's unknown word with the highest negative vote rate.

    Words with a lift below ``HARMFUL_LIFT`` are ignored.
    """
    occurrences = votes.select("prompt_id", "feedback_category", F.inline("unknown"))
    rates = occurrences.groupBy("word").agg(
        F.avg(is_negative().cast("int")).alias("rate")
    )
    harmful = null_safe_join(
        occurrences,
        rates.filter(F.col("rate") >= HARMFUL_LIFT * baseline_rate),
        ["word"],
    )
    return first_per_key(harmful, ["prompt_id"], [F.desc("rate"), "word"]).selectExpr(
        "prompt_id", "word AS unknown_word", "column AS suggested_column"
    )


def _root_cause_layer() -> Column:
    """Return the layer that an interpreted negative vote is attributed to, or null."""
    has_missing_columns = F.size(F.array_except("asked", "used")) > 0
    return (
        F.when(F.isnull("used") | (F.upper("feedback_reason") == SPEED_REASON), None)
        .when(F.upper("feedback_reason").isin(*PRESENTATION_REASONS), "instruction")
        .when(F.col("lsql_hash") == F.col("liked_hash"), "knowledge")
        .when(all_not_null("unknown_word"), "synonym")
        .when(all_not_null("liked_hash") | has_missing_columns, "instruction")
        .otherwise("knowledge")
    )


def _aggregate_layer_evidence(layer: str) -> Column:
    """Aggregate a layer's evidence into a struct ranked by most votes, then least tuning effort."""
    tuned_at = F.col(layer)
    is_since_release = tuned_at.isNull() | (F.col("feedback_time") >= tuned_at)
    return F.struct(
        F.count_if(F.col("blamed") == layer).alias("n_blaming"),
        F.lit(-LAYERS.index(layer)).alias("ease"),
        F.lit(layer).alias("layer"),
        F.max(tuned_at).alias("last_tuned_at"),
        F.count_if(is_since_release).alias("n_negative_since"),
    )

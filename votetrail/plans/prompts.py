"""Analyze feedback by prompt. A *prompt* is an utterance normalized to lowercase words."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.functions.columns import all_not_null
from votetrail.functions.sentiment import has_known_sentiment, is_negative, is_positive
from votetrail.functions.text import has_words, normalized
from votetrail.operators.joins import null_safe_join
from votetrail.operators.ranking import first_per_key, top_k_per_key
from votetrail.operators.similarity import find_similar_partners
from votetrail.sources.scratch import materialize

PROMPT_KEY = ("datamodel_name", "prompt")


def with_prompt(dataset: DataFrame) -> DataFrame:
    """Add the normalized utterance as ``prompt``, dropping rows whose utterance has no words."""
    return dataset.filter(has_words("utterance")).withColumn(
        "prompt", normalized("utterance")
    )


def failing_prompts(dataset: DataFrame) -> DataFrame:
    """Summarize negative votes per model and prompt: count, distinct users and latest timestamp."""
    is_negative_vote = is_negative()
    return (
        with_prompt(dataset)
        .groupBy(*PROMPT_KEY)
        .agg(
            F.count("*").alias("n_feedback"),
            F.count_if(is_negative_vote).alias("n_negative"),
            F.count_distinct(F.when(is_negative_vote, F.col("user_id"))).alias(
                "n_users"
            ),
            F.max(F.when(is_negative_vote, F.col("feedback_time"))).alias(
                "last_negative"
            ),
        )
        .filter("n_negative > 0")
    )


def unstable_prompts(dataset: DataFrame) -> DataFrame:
    """Return prompts that generated multiple SQL patterns, with the best- and worst-rated ones."""
    sort_key = F.struct("dislike", "lsql_hash")
    return (
        with_prompt(dataset.filter(all_not_null("lsql_hash")))
        .groupBy(*PROMPT_KEY, "lsql_hash")
        .agg(
            F.count("*").alias("n"),
            (F.count_if(is_negative()) - F.count_if(is_positive())).alias("dislike"),
        )
        .groupBy(*PROMPT_KEY)
        .agg(
            F.sum("n").alias("n_feedback"),
            F.count("*").alias("n_patterns"),
            F.min(sort_key)["lsql_hash"].alias("best_hash"),
            F.max(sort_key)["lsql_hash"].alias("worst_hash"),
            (F.max("n") / F.sum("n")).alias("top_share"),
        )
        .filter("n_patterns > 1")
    )


def trusted_answers(dataset: DataFrame, min_users: int = 2) -> DataFrame:
    """Return the SQL rated positively by the most users for each prompt.

    Only patterns with no negative votes and at least ``min_users`` distinct voters qualify.
    Authors can replay these prompts before a release to check for regressions caused by tuning.
    Pass a dataset with untruncated SQL so that long statements remain executable.
    """
    candidates = (
        with_prompt(dataset.filter(has_known_sentiment() & all_not_null("lsql_hash")))
        .groupBy(*PROMPT_KEY, "lsql_hash")
        .agg(
            F.count("*").alias("n_positive"),
            F.count_distinct("user_id").alias("n_users"),
            F.max("feedback_time").alias("last_liked"),
            F.min("lsql").alias("lsql"),
            F.bool_and(is_positive()).alias("undisputed"),
        )
        .filter(F.col("undisputed") & (F.col("n_users") >= min_users))
    )
    return first_per_key(
        candidates.drop("undisputed"), PROMPT_KEY, [F.desc("n_users"), "lsql_hash"]
    )


def similar_liked_prompts(
    dataset: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Match each negatively rated prompt to a positively rated one in its model by token overlap."""
    votes = with_prompt(
        dataset.filter(has_known_sentiment() & all_not_null("datamodel_name"))
    )
    prompts = materialize(
        votes.groupBy(*PROMPT_KEY)
        .agg(
            F.max(is_negative()).alias("is_probe"),
            F.max(is_positive()).alias("is_target"),
        )
        .withColumn("id", F.monotonically_increasing_id())
        .withColumn("tokens", F.array_distinct(F.split("prompt", " ")))
    )
    token_sets = prompts.withColumnRenamed("datamodel_name", "scope")
    matches = find_similar_partners(token_sets, threshold).join(prompts, "id")
    partner_prompts = prompts.selectExpr("id AS partner_id", "prompt AS liked_prompt")
    return matches.join(partner_prompts, "partner_id").select(
        *PROMPT_KEY, "liked_prompt", "similarity"
    )


def review_sample(dataset: DataFrame, per_stratum: int = 5, seed: int = 0) -> DataFrame:
    """Sample negative votes for manual review, stratified by model and feedback reason.

    Rows are ranked by a seeded hash of the vote id, so the sample is independent of input order.
    """
    stratum_keys = ["datamodel_name", "feedback_reason"]
    negative_votes = materialize(
        dataset.filter(is_negative()).select(
            "feedback_ecid", *stratum_keys, "utterance", "lsql"
        )
    )
    hash_order = [F.xxhash64(F.lit(seed), "feedback_ecid"), "feedback_ecid"]
    sample = top_k_per_key(
        negative_votes, stratum_keys, hash_order, per_stratum, "draw"
    ).drop("draw")
    stratum_sizes = negative_votes.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return null_safe_join(sample, stratum_sizes, stratum_keys)

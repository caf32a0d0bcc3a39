"""Measure improvements and regressions in feedback for each data model release."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votetrail.functions.columns import all_not_null
from votetrail.functions.sentiment import has_known_sentiment, is_negative, is_positive
from votetrail.functions.times import interval, time_bucket_index
from votetrail.operators.asof import asof_join
from votetrail.plans.patterns import Z_95
from votetrail.plans.prompts import PROMPT_KEY, with_prompt
from votetrail.sources.scratch import materialize

IMPACT_SPAN = timedelta(days=7)


def release_impact(
    dataset: DataFrame, releases: DataFrame, span: timedelta = IMPACT_SPAN
) -> DataFrame:
    """Compare positive vote rates in the ``span`` before and after each release.

    Significance is determined by a two-proportion z-test.
    """
    vote_time = F.col("feedback_time")
    published_at = F.col("published_at")
    bucket = time_bucket_index(published_at, span)
    release_buckets = releases.withColumn(
        "slot", F.explode(F.array(bucket - 1, bucket, bucket + 1))
    )
    is_before = vote_time < published_at
    counts = (
        dataset.filter(has_known_sentiment())
        .withColumn("slot", time_bucket_index(vote_time, span))
        .join(release_buckets, ["datamodel_name", "slot"])
        .filter(
            (vote_time >= published_at - interval(span))
            & (vote_time < published_at + interval(span))
        )
        .groupBy("release_id")
        .agg(
            F.count_if(is_before).alias("n_before"),
            F.count_if(~is_before).alias("n_after"),
            F.count_if(is_before & is_positive()).alias("liked_before"),
            F.count_if(~is_before & is_positive()).alias("liked_after"),
        )
    )
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    rate_before = F.try_divide("liked_before", n_before)
    rate_after = F.try_divide("liked_after", n_after)
    pooled_rate = F.try_divide(
        F.col("liked_before") + F.col("liked_after"), n_before + n_after
    )
    size_factor = F.try_divide(F.lit(1), n_before) + F.try_divide(F.lit(1), n_after)
    z = F.try_divide(
        rate_after - rate_before, F.sqrt(pooled_rate * (1 - pooled_rate) * size_factor)
    )
    verdict = F.when(z > Z_95, "better").when(z < -Z_95, "worse").otherwise("unclear")
    return (
        releases.join(counts, "release_id", "left")
        .fillna(0, ["n_before", "n_after"])
        .select(
            "release_id",
            "datamodel_name",
            n_before,
            n_after,
            rate_before.alias("rate_before"),
            rate_after.alias("rate_after"),
            verdict.alias("verdict"),
        )
    )


def release_regressions(dataset: DataFrame, releases: DataFrame) -> DataFrame:
    """Count votes per prompt and release, and flag the prompts that were fixed or regressed."""
    votes = materialize(
        with_prompt(
            dataset.filter(has_known_sentiment() & all_not_null("feedback_time"))
        ).select(*PROMPT_KEY, "feedback_time", "feedback_category")
    )
    release_history = releases.select("datamodel_name", "published_at", "release_id")
    counts = (
        asof_join(
            votes, release_history, "datamodel_name", "feedback_time", "published_at"
        )
        .filter(all_not_null("release_id"))
        .groupBy("release_id", "prompt", "datamodel_name", "published_at")
        .agg(
            F.count_if(is_positive()).alias("n_positive"),
            F.count_if(is_negative()).alias("n_negative"),
        )
    )
    prompt_window = Window.partitionBy(*PROMPT_KEY).orderBy(
        "published_at", "release_id"
    )
    is_failing = F.col("n_negative") >= F.col("n_positive")
    was_failing = F.lag(is_failing).over(prompt_window)
    change_kind = (
        F.when(was_failing.isNull(), "first")
        .when(is_failing & ~was_failing, "regressed")
        .when(was_failing & ~is_failing, "fixed")
        .otherwise("same")
    )
    previous_id = F.lag("release_id").over(prompt_window)
    changes = counts.withColumns(
        {"previous_release_id": previous_id, "change_kind": change_kind}
    )
    return changes.drop("published_at")

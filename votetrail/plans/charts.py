"""Chart data for the tuning workbook: satisfaction over time, by data model and by reason."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votetrail.functions.columns import all_not_null
from votetrail.functions.sentiment import has_known_sentiment, is_negative, vote_counts
from votetrail.functions.times import day_of, time_bucket_start, week_of

ELAPSED_BIN_EDGES = (0, 10, 30, 60, 300, 600)

SPIKE_BASELINE_DAYS = 14
SPIKE_MIN_BASELINE = 10
SPIKE_MIN_NEGATIVE = 3
SPIKE_DEVIATIONS = 3


def sentiment_trend(
    dataset: DataFrame, period: timedelta = timedelta(days=1)
) -> DataFrame:
    """Count votes per period, excluding those without a timestamp."""
    period_start = time_bucket_start("feedback_time", period).alias("period_start")
    return (
        dataset.filter(all_not_null("feedback_time"))
        .groupBy(period_start)
        .agg(*vote_counts())
    )


def top_negative_patterns(dataset: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` SQL patterns with the most negative votes, each with a sample statement."""
    return (
        dataset.filter(is_negative() & all_not_null("lsql_hash"))
        .groupBy("lsql_hash")
        .agg(F.count("*").alias("n_negative"), F.min("lsql").alias("sample_lsql"))
        .orderBy(F.desc("n_negative"), "lsql_hash")
        .limit(k)
    )


def feedback_by_datamodel(dataset: DataFrame) -> DataFrame:
    """Count votes per data model name, without normalizing the names."""
    return dataset.groupBy("datamodel_name").agg(*vote_counts())


def elapsed_vs_satisfaction(
    dataset: DataFrame, edges: Sequence[int] = ELAPSED_BIN_EDGES
) -> DataFrame:
    """Count votes per bin of seconds from request to vote. Lower bin edges are inclusive."""
    if not edges or edges[0] != 0 or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"edges must rise from 0: {edges}")
    elapsed = F.col("elapsed_time")
    bin_label = F.when(elapsed.isNull(), "unknown").when(elapsed < 0, "negative")
    for low, high in pairwise(edges):
        bin_label = bin_label.when(elapsed < high, f"{low}-{high}")
    bin_label = bin_label.otherwise(f"{edges[-1]}+")
    return dataset.groupBy(bin_label.alias("elapsed_band")).agg(*vote_counts())


# The workbook's default charts. The first column of each holds the row labels.
WORKBOOK = {
    "sentiment_trend": sentiment_trend,
    "top_negative_patterns": top_negative_patterns,
    "feedback_by_datamodel": feedback_by_datamodel,
    "elapsed_vs_satisfaction": elapsed_vs_satisfaction,
}


def feedback_cube(dataset: DataFrame) -> DataFrame:
    """Count votes for every combination of week, data model and reason, including subtotals.

    ``rolled_up`` is the grouping id, which distinguishes subtotals from null values. Its bits mark
    the rolled-up dimensions: 4 for week, 2 for model and 1 for reason.
    """
    dimensions = ["week_start", "datamodel_name", "feedback_reason"]
    cube = (
        dataset.withColumn("week_start", week_of("feedback_time"))
        .cube(*dimensions)
        .agg(*vote_counts(), F.grouping_id().cast("int").alias("rolled_up"))
    )
    return cube.select("rolled_up", *cube.columns[:-1])


def _count_daily_votes(dataset: DataFrame) -> DataFrame:
    """Count votes with a known sentiment per model and day.

    Window partitions over the result are bounded by the number of days.
    """
    return (
        dataset.filter(has_known_sentiment() & all_not_null("feedback_time"))
        .groupBy("datamodel_name", day_of("feedback_time").alias("feedback_day"))
        .agg(
            F.count("*").alias("n_votes"), F.count_if(is_negative()).alias("n_negative")
        )
    )


def _sum_over_days(count: Column, start: int, end: int) -> Column:
    """Return a rolling sum per model over calendar-day offsets ``start`` to ``end``, inclusive."""
    window = Window.partitionBy("datamodel_name").orderBy(F.unix_date("feedback_day"))
    return F.coalesce(F.sum(count).over(window.rangeBetween(start, end)), F.lit(0))


def rolling_satisfaction(dataset: DataFrame) -> DataFrame:
    """Compute each model's satisfaction rate for the trailing seven days and the prior seven."""
    n_votes = F.col("n_votes")
    columns = []
    for suffix, bounds in {"7d": (-6, 0), "prior": (-13, -7)}.items():
        total = _sum_over_days(n_votes, *bounds)
        rate = F.try_divide(
            _sum_over_days(n_votes - F.col("n_negative"), *bounds), total
        )
        columns += [total.alias(f"n_votes_{suffix}"), rate.alias(f"rate_{suffix}")]
    return _count_daily_votes(dataset).select(
        "datamodel_name", "feedback_day", *columns
    )


def negative_spike_alerts(dataset: DataFrame) -> DataFrame:
    """Flag days when a model's negative votes are over three standard deviations above baseline."""
    n_votes = F.col("n_votes")
    n_negative = F.col("n_negative")
    n_baseline = _sum_over_days(n_votes, -SPIKE_BASELINE_DAYS, -1)
    smoothed_neg = _sum_over_days(n_negative, -SPIKE_BASELINE_DAYS, -1) + 1.0
    smoothed_total = n_baseline + 2.0
    # Binomial test at the smoothed baseline rate, cross-multiplied so rounding cannot decide a tie.
    excess = n_negative * smoothed_total - n_votes * smoothed_neg
    is_spike = (excess > 0) & (
        excess**2
        > SPIKE_DEVIATIONS**2 * n_votes * smoothed_neg * (smoothed_total - smoothed_neg)
    )
    has_min_votes = (n_baseline >= SPIKE_MIN_BASELINE) & (
        n_negative >= SPIKE_MIN_NEGATIVE
    )
    return _count_daily_votes(dataset).withColumns(
        {
            "n_baseline": n_baseline,
            "baseline_rate": smoothed_neg / smoothed_total,
            "is_alert": has_min_votes & is_spike,
        }
    )


def negative_reasons_by_model(dataset: DataFrame) -> DataFrame:
    """Count each model's negative votes by reason code, with each reason's share and rank."""
    reasons = (
        dataset.filter(is_negative())
        .groupBy("datamodel_name", F.upper("feedback_reason").alias("reason"))
        .agg(
            F.count("*").alias("n_negative"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
    model_window = Window.partitionBy("datamodel_name")
    return reasons.withColumns(
        {
            "share": F.col("n_negative") / F.sum("n_negative").over(model_window),
            "reason_rank": F.rank().over(model_window.orderBy(F.desc("n_negative"))),
        }
    )


def approx_elapsed_quantiles(dataset: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate request-to-vote time percentiles with relative rank error at most 1 / ``accuracy``."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "elapsed_time", [p / 100 for p in percentiles], accuracy
    )
    return (
        dataset.filter(all_not_null("elapsed_time"))
        .groupBy("datamodel_name", "feedback_category")
        .agg(
            F.count("*").alias("n_feedback"),
            *(
                estimates[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
        )
    )

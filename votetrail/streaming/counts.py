"""Incrementally maintained daily and hourly vote counts, and alerts on bursts of negative votes."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.functions.columns import all_not_null
from votetrail.functions.sentiment import (
    has_known_sentiment,
    is_negative,
    satisfaction_rate,
    sentiment,
    vote_counts,
)
from votetrail.functions.times import day_of, interval, time_bucket_start
from votetrail.operators.joins import build_key_filter
from votetrail.sources.scratch import materialize
from votetrail.sources.table import StoredTable
from votetrail.streaming.deliveries import EventDeduplicator, null_unless

WINDOW = timedelta(hours=1)
BURST_SLIDE = timedelta(minutes=15)
BURST_MIN_NEGATIVE = 3


def sync_counts(
    counts: StoredTable, source: StoredTable, count_fn: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Update ``counts`` to match ``count_fn(source)`` and return the tags of its new commits.

    Counts are incremented for rows added since the last sync and decremented for rows removed,
    which avoids a full scan of the source. Groups whose counts all reach zero are deleted.
    """
    tags = source.tags_new_to(counts)
    if tags and counts.commits():
        _merge_count_deltas(
            counts,
            count_fn(source.added(*tags)),
            count_fn(source.removed(*tags)),
            tags[-1],
        )
    elif tags:
        counts.append(count_fn(source.read()), tags[-1])
    return tags[-1:]


def _merge_count_deltas(
    counts: StoredTable, added_df: DataFrame, removed_df: DataFrame, tag: str
) -> None:
    measure_cols = [name for name in added_df.columns if name not in counts.key]
    retractions_df = removed_df.withColumns(
        {name: -F.col(name) for name in measure_cols}
    )
    deltas_df = materialize(added_df.unionByName(retractions_df))
    old_df = counts.read(build_key_filter(deltas_df.select(*counts.key)))
    sum_exprs = [F.sum(name).alias(name) for name in measure_cols]
    new_df = old_df.unionByName(deltas_df).groupBy(*counts.key).agg(*sum_exprs)
    counts.merge(new_df.filter(F.array_max(F.array(*measure_cols)) > 0), old_df, tag)


class DailySentiment:
    """Maintains vote counts per day and data model from a stored vote dataset."""

    def __init__(self, spark: SparkSession, path: str):
        self.counts = StoredTable(spark, path, key=["feedback_day", "datamodel_name"])

    def catch_up(self, dataset: StoredTable) -> list[str]:
        """Update the groups affected by the dataset's new commits; see :func:`sync_counts`."""
        return sync_counts(self.counts, dataset, self._count)

    @staticmethod
    def _count(votes_df: DataFrame) -> DataFrame:
        grouped = votes_df.groupBy(
            day_of("feedback_time").alias("feedback_day"), "datamodel_name"
        )
        return grouped.agg(*vote_counts()).drop("n_unknown", "satisfaction_rate")


class WindowCounts(EventDeduplicator):
    """Maintains vote ``counts`` per time window and data model directly from the service log."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.counts = StoredTable(
            spark, f"{path}/counts", key=["window_start", "datamodel_name"]
        )

    def values(self) -> list[Column]:
        return null_unless(
            all_not_null("feedback", "event_time"),
            event_time=F.col("event_time"),
            datamodel_name=F.col("datamodel_name"),
            feedback_category=sentiment(),
        )

    def follow(self, tag: str) -> None:
        sync_counts(self.counts, self.events, self.count)

    @abstractmethod
    def count(self, votes_df: DataFrame) -> DataFrame:
        """Aggregate a subset of the stored events into per-window counts."""


class HourlySentiment(WindowCounts):
    """Maintains vote counts per one-hour tumbling window and data model."""

    def read(self) -> DataFrame:
        """Return the counts and satisfaction rate for each hour and data model with votes."""
        rate = satisfaction_rate(F.col("n_positive"), F.col("n_negative"))
        return self.counts.read().select("*", rate)

    def count(self, votes_df: DataFrame) -> DataFrame:
        hour = time_bucket_start("event_time", WINDOW).alias("window_start")
        valid_df = votes_df.filter(all_not_null("event_time"))
        return (
            valid_df.groupBy(hour, "datamodel_name")
            .agg(*vote_counts())
            .drop("satisfaction_rate")
        )


class NegativeBursts(WindowCounts):
    """Maintains alerts for one-hour sliding windows where a data model's votes are mostly negative.

    An alert is retracted if late-arriving positive votes remove the negative majority.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.alerts = StoredTable(spark, f"{path}/alerts", self.counts.key)

    def follow(self, tag: str) -> None:
        super().follow(tag)
        n_negative = F.col("n_negative")
        is_burst = (n_negative >= BURST_MIN_NEGATIVE) & (
            2 * n_negative > F.col("n_votes")
        )
        new_df = self.counts.added(tag)
        old_df = self.counts.removed(tag)
        self.alerts.merge(new_df.filter(is_burst), old_df.filter(is_burst), tag)

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self.alerts.read()

    def count(self, votes_df: DataFrame) -> DataFrame:
        latest_start = time_bucket_start("event_time", BURST_SLIDE)
        starts = [
            latest_start - interval(i * BURST_SLIDE)
            for i in range(WINDOW // BURST_SLIDE)
        ]
        return (
            votes_df.filter(has_known_sentiment())
            .withColumn("window_start", F.explode(F.array(*starts)))
            .groupBy("window_start", "datamodel_name")
            .agg(
                F.count("*").alias("n_votes"),
                F.count_if(is_negative()).alias("n_negative"),
            )
        )

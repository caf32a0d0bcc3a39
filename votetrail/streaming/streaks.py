"""Incrementally maintain each user's negative vote streaks, allowing for out-of-order votes.

A *streak summary* aggregates consecutive votes of one user: the total and negative vote counts,
the negative streaks at its start (``leading_streak``) and end (``current_streak``), and the longest
streak. Adjacent summaries can be merged, so a late vote only requires recomputing its time slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votetrail.functions.columns import all_not_null
from votetrail.functions.sentiment import NEGATIVE, POSITIVE, sentiment
from votetrail.functions.times import time_bucket_index
from votetrail.operators.asof import SLOT_WIDTH
from votetrail.operators.ranking import assign_ordered_chunks
from votetrail.sources.table import StoredTable
from votetrail.streaming.deliveries import EventDeduplicator, null_unless
from votetrail.streaming.restate import restate


def summarise_slot_streaks(votes: DataFrame) -> DataFrame:
    """Return one streak summary per user and time slot from votes with a 0/1 ``negative`` flag.

    Votes are pre-aggregated in chunks to distribute skewed slots across tasks.
    """
    slot_keys = ["user_id", "slot"]
    order = ["event_time", "event_id"]
    valid_votes = votes.filter(all_not_null("user_id")).select(
        *slot_keys, *order, "negative"
    )
    vote_summaries = assign_ordered_chunks(
        valid_votes, [*slot_keys, *order]
    ).withColumns(
        {
            "n_votes": F.lit(1),
            "last_vote_time": F.col("event_time"),
            **dict.fromkeys(
                ("n_negative", "leading_streak", "current_streak", "longest_streak"),
                F.col("negative"),
            ),
        }
    )
    return _merge_streak_summaries(
        _merge_streak_summaries(vote_summaries, [*slot_keys, "_chunk"], ["_serial"]),
        slot_keys,
        ["_chunk"],
    )


def compute_user_streaks(slot_summaries: DataFrame) -> DataFrame:
    """Merge the summaries from :func:`summarise_slot_streaks` into one row per user."""
    return _merge_streak_summaries(slot_summaries, ["user_id"], ["slot"]).drop(
        "n_negative", "leading_streak"
    )


def _merge_streak_summaries(
    summaries: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge ordered summaries per key, measuring streaks by the cumulative negative vote count."""
    window = Window.partitionBy(*keys).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    prior_negatives = F.coalesce(F.sum("n_negative").over(preceding_window), F.lit(0))
    has_positive = F.col("n_votes") > F.col("n_negative")
    with_offsets = summaries.withColumns(
        {
            "lead_end": prior_negatives + F.col("leading_streak"),
            "tail_start": F.when(
                has_positive,
                prior_negatives + F.col("n_negative") - F.col("current_streak"),
            ),
        }
    )
    streak_start = F.coalesce(F.max("tail_start").over(preceding_window), F.lit(0))
    leading_streak_end = F.min(F.when(has_positive, F.col("lead_end")))
    n_negative = F.sum("n_negative")
    return (
        with_offsets.withColumn("joined_run", F.col("lead_end") - streak_start)
        .groupBy(*keys)
        .agg(
            F.sum("n_votes").alias("n_votes"),
            n_negative.alias("n_negative"),
            F.max("last_vote_time").alias("last_vote_time"),
            F.coalesce(leading_streak_end, n_negative).alias("leading_streak"),
            F.max(F.greatest("longest_streak", "joined_run")).alias("longest_streak"),
            (n_negative - F.coalesce(F.max("tail_start"), F.lit(0))).alias(
                "current_streak"
            ),
        )
    )


class NegativeStreaks(EventDeduplicator):
    """Maintains one row per user with their longest and current negative vote streaks."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.stretches = StoredTable(
            spark, f"{path}/stretches", key=["user_id", "slot"]
        )
        self.users = StoredTable(spark, f"{path}/users", key=["user_id"])

    def values(self) -> list[Column]:
        return null_unless(
            all_not_null("user_id", "event_time")
            & sentiment().isin(POSITIVE, NEGATIVE),
            user_id=F.col("user_id"),
            slot=time_bucket_index("event_time", SLOT_WIDTH),
            event_time=F.col("event_time"),
            negative=(sentiment() == NEGATIVE).cast("int"),
        )

    def follow(self, tag: str) -> None:
        changed_votes = self.events.changed(tag).filter(all_not_null("user_id"))
        restate(
            self.stretches,
            changed_votes.select("user_id", "slot"),
            lambda row_filter: summarise_slot_streaks(self.events.read(row_filter)),
            tag,
        )
        restate(
            self.users,
            changed_votes.select("user_id"),
            lambda row_filter: compute_user_streaks(self.stretches.read(row_filter)),
            tag,
        )

    def read(self) -> DataFrame:
        """Return one row per user who has voted."""
        return self.users.read()

"""Deduplicate the at-least-once service log into one row per event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.operators.joins import build_key_filter, with_file_pruning
from votetrail.plans.service_log import event_records
from votetrail.sources.scratch import materialize
from votetrail.sources.table import StoredTable
from votetrail.streaming.runner import StreamJob


def null_unless(condition: Column, **columns: Column) -> list[Column]:
    """Return the named columns, set to null wherever ``condition`` is not met.

    Irrelevant events cannot be filtered out, as they must still suppress later duplicates.
    """
    return [F.when(condition, column).alias(name) for name, column in columns.items()]


class EventDeduplicator(StreamJob):
    """Deduplicates the service log into ``events``, keeping each event's earliest delivery.

    Spark's state store tracks the earliest delivery per event ID, so duplicates are detected
    without reading the table, however late they arrive. The table is read only when an earlier
    delivery arrives out of order and must replace the stored row.

    Subclasses override :meth:`values` to select columns and :meth:`follow` to propagate changes.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.events = StoredTable(spark, f"{path}/events", key=["event_id"])

    def values(self) -> list[Column]:
        """Return the flat log columns to store."""
        return [F.col(name) for name in ("event_time", "ecid", "user_id", "feedback")]

    def follow(self, tag: str) -> None:
        """Update downstream tables with the changes committed to ``events`` under this tag."""

    def read(self) -> DataFrame:
        """Return one row per event."""
        return self.events.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Emit each new earliest delivery, with ``overtakes`` set if it supersedes a stored one."""
        # In a streaming query this is the batch timestamp, which stays the same on replay.
        batch_timestamp = F.current_timestamp()
        delivery = F.struct(
            "received_at",
            batch_timestamp.alias("batch"),
            F.struct("log_id", "received_at", *self.values()).alias("row"),
        )
        earliest_df = (
            event_records(stream_df)
            .select("event_id", delivery.alias("delivery"))
            .groupBy("event_id")
            .agg(
                F.min("delivery").alias("earliest"),
                (F.min("delivery.batch") != F.max("delivery.batch")).alias("overtakes"),
            )
        )
        updates_df = earliest_df.filter(F.col("earliest.batch") == batch_timestamp)
        return updates_df.select("event_id", "earliest.row.*", "overtakes")

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        if self.events.has(tag):
            # The table is up to date, but the state store advances only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        elif not self.events.commits():
            self.events.append(batch_df.drop("overtakes"), tag)
        else:
            self._record(materialize(batch_df), tag)
        self.follow(tag)

    def _record(self, updates_df: DataFrame, tag: str) -> None:
        superseded_ids_df = updates_df.filter("overtakes").select("event_id")
        if superseded_ids_df.isEmpty():
            self.events.append(updates_df.drop("overtakes"), tag)
        else:
            superseded_df = self.events.read(
                with_file_pruning(build_key_filter(superseded_ids_df))
            )
            self.events.merge(updates_df.drop("overtakes"), superseded_df, tag)

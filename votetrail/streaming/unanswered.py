"""Track requests for which the assistant produced no SQL in time, a failure votes often miss."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.functions.columns import all_not_null
from votetrail.functions.records import is_request, is_sql_line
from votetrail.functions.times import time_bucket_index
from votetrail.operators.asof import SLOT_WIDTH, asof_join
from votetrail.operators.joins import RowFilter
from votetrail.sources.scratch import materialize
from votetrail.sources.table import StoredTable, everything
from votetrail.streaming.deliveries import EventDeduplicator, null_unless
from votetrail.streaming.restate import (
    get_overlapping_slots,
    restate,
    build_slot_key_filter,
)

RESPONSE_TIMEOUT = timedelta(seconds=60)


class UnansweredRequests(EventDeduplicator):
    """Tracks requests not followed by a SQL line for the same user within the ``patience`` timeout.

    A request is added as soon as it arrives and removed when a matching response arrives, even if
    that response is delivered late.
    """

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = RESPONSE_TIMEOUT
    ):
        super().__init__(spark, path)
        self.patience = timeout
        self.unanswered = StoredTable(spark, f"{path}/unanswered", key=["event_id"])

    def values(self) -> list[Column]:
        return null_unless(
            all_not_null("user_id", "event_time") & (is_request() | is_sql_line()),
            user_id=F.col("user_id"),
            slot=time_bucket_index("event_time", SLOT_WIDTH),
            event_time=F.col("event_time"),
            is_answer=is_sql_line(),
            datamodel_name=F.col("datamodel_name"),
            utterance=F.when(is_request(), F.col("utterance")),
        )

    def follow(self, tag: str) -> None:
        affected_slots = get_overlapping_slots(
            self.events.changed(tag), "event_time", before=self.patience
        )
        restate(self.unanswered, affected_slots, self._find_unanswered, tag)

    def read(self) -> DataFrame:
        """Return one row per currently unanswered request."""
        return self.unanswered.read().drop("slot")

    def _find_unanswered(self, row_filter: RowFilter) -> DataFrame:
        requests = self.events.read(row_filter).filter(all_not_null("utterance"))
        requests = requests.withColumnRenamed("event_time", "request_time").select(
            "event_id", "user_id", "slot", "request_time", "datamodel_name", "utterance"
        )
        if row_filter is not everything:
            requests = materialize(requests)
            row_filter = build_slot_key_filter(
                get_overlapping_slots(requests, "request_time", after=self.patience)
            )
        answers = (
            self.events.read(row_filter)
            .filter("is_answer")
            .select("user_id", "event_time")
        )
        joined = asof_join(
            requests,
            answers,
            "user_id",
            "request_time",
            "event_time",
            direction="forward",
            tolerance=self.patience,
        )
        return joined.filter(F.col("event_time").isNull()).drop("event_time")

"""Flatten raw log lines on arrival so that reports do not have to re-parse the JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votetrail.operators.joins import build_key_filter
from votetrail.plans.datasets import log_records
from votetrail.sources.inputs import repartition_if_small
from votetrail.sources.scratch import materialize
from votetrail.sources.table import StoredTable
from votetrail.streaming.runner import StreamJob


class FlatLog(StreamJob):
    """Routes each raw row to either the typed ``records`` table or ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.records = StoredTable(spark, f"{path}/records")
        self.quarantine = StoredTable(spark, f"{path}/quarantine")

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Parse a batch of raw rows once and quarantine those that produce no record."""
        self.records.append(log_records(repartition_if_small(batch_df, "doc_id")), tag)
        rejected_ids_df = batch_df.select("doc_id").exceptAll(
            self.records.added(tag).select("doc_id")
        )
        rejected_df = build_key_filter(materialize(rejected_ids_df))(batch_df)
        self.quarantine.append(
            rejected_df.select("doc_id", "source_file", "json_document"), tag
        )

    def read(self) -> DataFrame:
        """Return the parsed records with ``doc_id`` and the flat log columns."""
        return self.records.read()

"""Incrementally update the stored vote dataset with late requests, SQL lines and changed votes."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from votetrail.functions.columns import ColumnOrName, all_not_null
from votetrail.functions.records import family
from votetrail.functions.times import time_bucket_index
from votetrail.operators.asof import SLOT_WIDTH
from votetrail.operators.joins import RowFilter, build_key_filter, with_file_pruning
from votetrail.plans.datasets import (
    LOOKBACK,
    RECORD_PATHS,
    classified_votes,
    truncate_lsql,
    select_dataset_columns,
    deduplicate_votes,
    get_family_start_times,
    latest_per_feedback,
    log_records,
    register_views,
    sql_messages,
    mask_unused_values,
    with_request_time,
)
from votetrail.plans.service_log import event_records
from votetrail.sources.filesystem import Folder
from votetrail.sources.inputs import repartition_if_small
from votetrail.sources.raw_table import RawTable
from votetrail.sources.scratch import materialize
from votetrail.sources.table import StoredTable
from votetrail.streaming.restate import (
    change_report,
    get_overlapping_slots,
    build_slot_key_filter,
)
from votetrail.streaming.runner import EVERY_MINUTE, StreamJob, start_periodic_job

ORIGIN_TAG = "origin"
WEEK = timedelta(weeks=1)
UNDATED_WEEK = -1


class FeedbackStore(StreamJob):
    """Incrementally maintains ``dataset``, the vote dataset of all records ingested so far.

    ``records`` stores those records, and ``starts`` gets a new row whenever an ID family's start
    time moves earlier. A new record can only raise a vote's rank among votes with the same ID, by
    supplying newer SQL or an earlier request. Only the votes affected by a batch therefore need to
    be matched again, and they are ranked against just the stored rows for their IDs.

    All three tables are partitioned by ``week``. The week cannot be derived from an ID, so the
    narrow index table ``weeks`` maps ID hashes to the partitions that a lookup must scan.

    ``paths`` maps flat log columns to JSON paths and is persisted across runs. Changing it creates
    a new ``layout`` version of the tables, which must be rebuilt from the raw lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookback: timedelta = LOOKBACK,
        paths: Mapping[str, str] | None = None,
    ):
        super().__init__(path)
        self.lookback = lookback
        self.layout, self.paths = _resolve_layout(
            Folder(spark, f"{path}/_layouts"), paths or {}
        )
        root = f"{path}/layout-{self.layout}"
        self.records = StoredTable(spark, f"{root}/records", partition_by=["week"])
        self.starts = StoredTable(spark, f"{root}/starts", partition_by=["week"])
        self.weeks = StoredTable(spark, f"{root}/weeks", partition_by=["role"])
        self.dataset = StoredTable(
            spark, f"{root}/dataset", ["feedback_ecid"], ["week"]
        )

    def read(self, whole_sql: bool = False) -> DataFrame:
        """Return one row per vote ID, truncating ``lsql`` unless ``whole_sql`` is set."""
        return (
            self.dataset.read().drop("week")
            if whole_sql
            else _to_published_rows(self.dataset.read())
        )

    def read_records(self) -> DataFrame:
        """Return the flat log records."""
        return self.records.read().drop("slot", "week")

    def register_views(self) -> None:
        """Register the three datasets as views of the current data, without writing anything."""
        dataset_df = self.read()
        register_views(self.read_records(), dataset_df)

    def change_report(self, *tags: str) -> DataFrame:
        """Report how the commits with these tags changed each vote's published row."""
        return change_report(self.dataset, tags, _to_published_rows)

    def obsolete_folders(self) -> list[str]:
        old_versions = range(self.layout) if self.dataset.commits() else ()
        layouts = [
            name for version in old_versions if self._has(name := f"layout-{version}")
        ]
        return [f"{self.path}/{name}" for name in layouts] + super().obsolete_folders()

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Ingest a service log batch, masking values that cannot affect a vote."""
        self.add_records(mask_unused_values(event_records(batch_df)), tag)

    def add_records(self, records_df: DataFrame, tag: str) -> None:
        """Ingest a batch of flat log records."""
        if not self.dataset.commits():
            self.dataset.append(
                _repartition_by_week(self._start_over(records_df, tag)), tag
            )
        elif not self.dataset.has(tag):
            self.records.append(_repartition_by_week(_with_slot(records_df)), tag)
            new_df = self._pending(self.records)
            self.starts.append(_repartition_by_week(self._earlier_starts(new_df)), tag)
            new_starts_df = self._pending(self.starts)
            self.weeks.append(_build_week_index(new_df, new_starts_df), tag)
            history_df = self.records.read()
            self._revise(
                materialize(self._touched_votes(new_df, new_starts_df, history_df)),
                history_df,
                tag,
            )

    def catch_up(self, raw_table: RawTable) -> list[str]:
        """Process new raw table loads and return the tags of the dataset's new commits.

        Loads committed during this call are deferred to the next one.
        """
        raw_table = raw_table.snapshot()
        pending_tags = raw_table.tags_new_to(self.dataset)
        tag = pending_tags[-1] if pending_tags else ORIGIN_TAG
        if not self.dataset.commits():
            self.add_records(self._parse(raw_table.read()), tag)
        elif not pending_tags:
            return []
        elif raw_table.removed(*pending_tags).isEmpty():
            self.add_records(
                self._parse(raw_table.added(*raw_table.tags_new_to(self.records))), tag
            )
        else:
            # A repair deleted raw lines. Records cannot be retracted incrementally, so rebuild.
            rebuilt_df = self._start_over(self._parse(raw_table.read()), tag)
            self.dataset.merge(rebuilt_df, self.dataset.read(), tag)
        return [tag]

    def _has(self, name: str) -> bool:
        return Folder(self.dataset.spark, self.path).has(name)

    def _parse(self, raw_df: DataFrame) -> DataFrame:
        return log_records(repartition_if_small(raw_df, "doc_id"), paths=self.paths)

    def _start_over(self, records_df: DataFrame, tag: str) -> DataFrame:
        """Overwrite the stored records and lookup tables, and return the rebuilt dataset."""
        self.records.replace(_repartition_by_week(_with_slot(records_df)), tag)
        stored_df = self.records.read()
        self.starts.replace(
            _repartition_by_week(_family_starts_with_week(stored_df)), tag
        )
        starts_df = self.starts.read()
        self.weeks.replace(_build_week_index(stored_df, starts_df), tag)
        votes_df = classified_votes(stored_df)
        enriched_df = with_request_time(
            deduplicate_votes(votes_df), starts_df.drop("week")
        )
        return _to_stored_rows(
            latest_per_feedback(
                enriched_df, sql_messages(stored_df), self.lookback, votes_df
            )
        )

    def _pending(self, table: StoredTable) -> DataFrame:
        """Return rows added since the dataset's last commit, including by failed attempts."""
        return table.added(*table.tags_new_to(self.dataset))

    def _lookup(self, role: str, rows: DataFrame, id_col: str) -> RowFilter:
        """Build a filter that matches the ``id_col`` hashes in ``rows`` and prunes by week."""
        id_hash = F.xxhash64(id_col).alias("id_hash")
        key_filter = build_key_filter(rows.select(id_hash))
        week_filter = _build_week_filter(
            key_filter(self.weeks.read().filter(F.col("role") == role))
        )
        return lambda df: key_filter(df.filter(week_filter).select("*", id_hash)).drop(
            "id_hash"
        )

    def _earlier_starts(self, new_df: DataFrame) -> DataFrame:
        """Return the family start times that are new or earlier than the stored ones."""
        starts_df = _family_starts_with_week(new_df)
        families_df = new_df.filter(all_not_null("ecid", "event_time")).select(
            family("ecid").alias("family")
        )
        stored_df = self.starts.read(self._lookup("start", families_df, "family"))
        join_condition = (stored_df.family == starts_df.family) & (
            stored_df.request_time <= starts_df.request_time
        )
        return starts_df.join(stored_df, join_condition, "left_anti")

    def _touched_votes(
        self, new_df: DataFrame, new_starts_df: DataFrame, history_df: DataFrame
    ) -> DataFrame:
        """Return new votes and those affected by an earlier family start or by new SQL."""
        votes_df = classified_votes(history_df)
        after_sql_filter = _build_slot_filter(
            get_overlapping_slots(sql_messages(new_df), "sql_time", after=self.lookback)
        )
        family_votes_df = with_file_pruning(
            self._lookup("parent", new_starts_df, "family")
        )(_with_parent_family(votes_df))
        affected_df = classified_votes(new_df).unionByName(after_sql_filter(votes_df))
        return deduplicate_votes(
            affected_df.unionByName(family_votes_df.drop("family"))
        )

    def _revise(self, votes_df: DataFrame, history_df: DataFrame, tag: str) -> None:
        starts_df = self.starts.read(
            self._lookup("start", _with_parent_family(votes_df), "family")
        )
        earliest_df = starts_df.groupBy("family").agg(
            F.min("request_time").alias("request_time")
        )
        stored_df = self.dataset.read(
            with_file_pruning(self._lookup("vote", votes_df, "feedback_ecid"))
        )
        candidates_df = materialize(
            with_request_time(votes_df, earliest_df).unionByName(
                stored_df.withColumn("is_holder", F.lit(True)), allowMissingColumns=True
            )
        )
        old_df = candidates_df.filter("is_holder").select(*stored_df.columns)
        lookback_filter = _build_slot_filter(
            get_overlapping_slots(candidates_df, "feedback_time", before=self.lookback)
        )
        latest_df = latest_per_feedback(
            candidates_df, sql_messages(lookback_filter(history_df)), self.lookback
        )
        self.dataset.merge(_to_stored_rows(latest_df), old_df, tag)


def refresh_feedback(raw_table: RawTable, store: FeedbackStore) -> list[str]:
    """Sync the store and its dataset views with the raw table.

    Returns the tags of the dataset's new commits. Each line is parsed once at ingestion, and the
    views read the stored columns. Views cache their file listing, so they are re-registered.
    """
    tags = store.catch_up(raw_table)
    store.register_views()
    return tags


def refresh_continuously(
    raw_table: RawTable, store: FeedbackStore, every: timedelta = EVERY_MINUTE
) -> StreamingQuery:
    """Publish the datasets now, then poll and refresh them whenever a new load has committed."""

    def refresh() -> None:
        if store.catch_up(raw_table):
            store.register_views()

    refresh_feedback(raw_table, store)
    return start_periodic_job(raw_table.spark, refresh, store.path, every)


def _resolve_layout(
    layouts: Folder, paths: Mapping[str, str]
) -> tuple[int, dict[str, str]]:
    """Persist any path changes and return the current layout version and its JSON paths."""
    if unknown_cols := sorted(paths.keys() - RECORD_PATHS.keys()):
        raise ValueError(f"the flat log has no column {', '.join(unknown_cols)}")
    layout_files = layouts.names()
    current_paths = (
        json.loads(layouts.read_text(layout_files[-1]))
        if layout_files
        else RECORD_PATHS
    )
    merged_paths = {**current_paths, **paths}
    if merged_paths == current_paths:
        return len(layout_files), merged_paths
    layouts.write_text(f"{len(layout_files) + 1:06d}.json", json.dumps(merged_paths))
    return len(layout_files) + 1, merged_paths


def _week(time_col: ColumnOrName) -> Column:
    return F.coalesce(time_bucket_index(time_col, WEEK), F.lit(UNDATED_WEEK))


def _vote_week() -> Column:
    """Return a vote's partition. The null-ID row gets a fixed one, as most batches update it."""
    return F.when(all_not_null("feedback_ecid"), _week("feedback_time")).otherwise(
        UNDATED_WEEK
    )


def _build_week_index(records_df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Map ID hashes to weeks by role: family ``start``, vote ``parent`` family and ``vote`` ID."""

    def build_entries(
        rows: DataFrame, role: str, id_col: ColumnOrName, week: Column
    ) -> DataFrame:
        id_hash = F.xxhash64(id_col).alias("id_hash")
        return rows.select(id_hash, week.alias("week"), F.lit(role).alias("role"))

    votes_df = classified_votes(records_df)
    return (
        build_entries(starts_df, "start", "family", F.col("week"))
        .union(build_entries(votes_df, "parent", family("parent_ecid"), F.col("week")))
        .union(build_entries(votes_df, "vote", "feedback_ecid", _vote_week()))
        .hint("rebalance", "role")
    )


def _build_week_filter(rows: DataFrame) -> Column:
    return F.col("week").isin(
        [week for (week,) in rows.select("week").distinct().collect()]
    )


def _build_slot_filter(slots_df: DataFrame) -> RowFilter:
    """Build a filter that prunes partitions by week, then the remaining files by slot."""
    week_filter = _build_week_filter(
        slots_df.selectExpr(f"slot div {WEEK // SLOT_WIDTH} AS week")
    )
    key_filter = build_slot_key_filter(slots_df)
    return lambda df: key_filter(df.filter(week_filter))


def _repartition_by_week(rows: DataFrame) -> DataFrame:
    """Rebalance so that small weeks produce one file and large weeks evenly sized files."""
    return rows.hint("rebalance", "week")


def _with_slot(records_df: DataFrame) -> DataFrame:
    return records_df.withColumns(
        {
            "slot": time_bucket_index("event_time", SLOT_WIDTH),
            "week": _week("event_time"),
        }
    )


def _family_starts_with_week(records_df: DataFrame) -> DataFrame:
    starts_df = get_family_start_times(records_df.filter(all_not_null("event_time")))
    return starts_df.withColumn("week", _week("request_time"))


def _with_parent_family(votes_df: DataFrame) -> DataFrame:
    return votes_df.withColumn("family", family("parent_ecid"))


def _to_stored_rows(latest_df: DataFrame) -> DataFrame:
    return select_dataset_columns(latest_df).withColumn("week", _vote_week())


def _to_published_rows(rows: DataFrame) -> DataFrame:
    return truncate_lsql(rows.drop("week"))

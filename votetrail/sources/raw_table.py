"""The raw landing table, which stores the lines of every ingested file unchanged."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.functions.json import is_json_object
from votetrail.functions.times import EPOCH, timestamp, to_utc
from votetrail.operators.joins import build_key_filter
from votetrail.sources.bucket import Bucket, filter_created_after, read_object_lines
from votetrail.sources.inputs import SCHEMAS
from votetrail.sources.scratch import materialize
from votetrail.sources.table import StoredTable, create_empty_df


class RawTable(StoredTable):
    """A table with the ``raw_logs`` schema plus ``is_valid``, which flags valid JSON objects.

    ``origin`` holds lines ingested elsewhere before this table was created. New lines get a
    ``log_id`` from ``log_folders``, if given, which maps each bucket ``folder`` to its log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        origin: DataFrame | None = None,
        log_folders: DataFrame | None = None,
    ):
        self.log_folders = log_folders
        self.starts_empty = origin is None
        if origin is None:
            origin = create_empty_df(spark, SCHEMAS["raw_logs"])
        flagged = origin.withColumn("is_valid", is_json_object("json_document"))
        super().__init__(spark, path, key=["doc_id"], origin=flagged)
        self.loaded_objects = StoredTable(spark, f"{path}/_loaded_objects")

    def as_rows(self, lines: DataFrame) -> DataFrame:
        """Add IDs, the load time and ``is_valid`` to ``(source_file, json_document)`` rows."""
        return _with_log_id(lines, self.log_folders).select(
            (F.monotonically_increasing_id() + self.next_doc_id()).alias("doc_id"),
            "log_id",
            "source_file",
            to_utc(F.current_timestamp()).alias("loaded_at"),
            "json_document",
            is_json_object("json_document").alias("is_valid"),
        )

    def land(self, lines: DataFrame, tag: str) -> None:
        """Append lines unchanged, including malformed and duplicate ones. Idempotent per tag."""
        self.append(self.as_rows(lines), tag)

    def load_new_files(self, bucket: Bucket) -> bool:
        """Ingest bucket files not yet loaded, regardless of age; return whether any were new."""
        return self._load_missing(bucket.list(), bucket.lines)

    def load_new_objects(self, objects: DataFrame, cursor: datetime = EPOCH) -> bool:
        """Like :meth:`load_new_files`, but for rows of ``objects`` created after ``cursor``."""

        def read_lines(listing: DataFrame) -> DataFrame:
            min_created = listing.agg(F.min("created")).first()[0]
            recent = objects.filter(F.col("created") >= timestamp(min_created))
            return read_object_lines(
                build_key_filter(listing.select("object_name"))(recent)
            )

        return self._load_missing(
            filter_created_after(objects, cursor).drop("file_bytes"), read_lines
        )

    def repair(self, missing_lines: DataFrame, ids_to_delete: DataFrame) -> str:
        """Insert lines and delete rows by ``doc_id`` in a single commit, and return its tag."""
        tag = f"repair-{len(self.commits())}"
        inserts = materialize(self.as_rows(missing_lines))
        deletes = self.read(build_key_filter(materialize(ids_to_delete)))
        # Recompute is_valid for just the deleted rows to avoid parsing every line in the origin.
        self.merge(
            inserts,
            deletes.withColumn("is_valid", is_json_object("json_document")),
            tag,
        )
        return tag

    def next_doc_id(self) -> int:
        """Return the maximum ID plus one. IDs only increase, so the latest insert holds the max."""
        for commit in reversed(self._live_commits()):
            max_doc_id = self._scan([commit], "added").agg(F.max("doc_id")).first()[0]
            if max_doc_id is not None:
                return max_doc_id + 1
        if self.starts_empty:
            return 1
        return (self.origin.agg(F.max("doc_id")).first()[0] or 0) + 1

    def _load_missing(
        self, listing: DataFrame, read_lines: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Ingest new objects, tracked by name because a time cursor would miss late-arriving files.

        Object names are committed before their lines, so the next load completes a failed one.
        """
        load_tags = self.loaded_objects.tags()
        if load_tags and not self.has(load_tags[-1]):
            self.land(
                read_lines(self.loaded_objects.added(load_tags[-1])), load_tags[-1]
            )
        if load_tags:
            listing = listing.join(
                self.loaded_objects.read(), "object_name", "left_anti"
            )
        if listing.isEmpty():
            return False
        tag = f"load-{len(load_tags)}"
        self.loaded_objects.append(listing, tag)
        self.land(read_lines(self.loaded_objects.added(tag)), tag)
        return True


def _with_log_id(lines: DataFrame, log_folders: DataFrame | None) -> DataFrame:
    """Add ``log_id`` by longest folder prefix match on ``source_file``, with one join per depth."""
    lines = lines.withColumn("log_id", F.lit(None).cast("bigint"))
    if log_folders is None:
        return lines
    folder_log_ids = log_folders.groupBy("folder").agg(F.min("log_id").alias("owner"))
    depths = folder_log_ids.select(F.size(F.split("folder", "/"))).distinct()
    for (depth,) in sorted(depths.collect()):
        in_folder = F.substring_index("source_file", "/", depth) == F.col("folder")
        joined = lines.join(folder_log_ids, in_folder, "left")
        lines = joined.withColumn("log_id", F.coalesce("owner", "log_id")).drop(
            "folder", "owner"
        )
    return lines

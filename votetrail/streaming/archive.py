"""Archive the service log to the bucket as newline-delimited JSON files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.functions.times import day_of, to_utc
from votetrail.plans.service_log import event_as_json, forwarded_logs
from votetrail.sources.bucket import Bucket
from votetrail.sources.file_tasks import stage_lines
from votetrail.sources.table import StoredTable
from votetrail.streaming.runner import StreamJob

MAX_FILE_BYTES = 5_000 * 1_000

# Prefixes are arbitrary text, so percent-encode invalid path segments (empty, `.` and `..`).
_PATH_ESCAPE_PATTERNS = {
    "%": "%",
    "/": r"(?<![^/])/|/\z",
    ".": r"(?<![^/])\.(?=\.?(?:/|\z))",
}


def archive_folders(log_sources: DataFrame) -> DataFrame:
    """Return the ``log_id`` and escaped archive ``folder`` of each forwarded log."""
    folder = F.col("folder")
    for char, pattern in _PATH_ESCAPE_PATTERNS.items():
        folder = F.regexp_replace(folder, pattern, f"%{ord(char):02X}")
    return forwarded_logs(log_sources).withColumn("folder", folder)


def log_folder(object_name_col: str) -> Column:
    """Extract an archived file's folder, unescaped to match its log's configuration."""
    folder = F.regexp_replace(object_name_col, r"/[^/]*/[^/]*\z", "")
    return F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))


class Archiver(StreamJob):
    """Writes each forwarded log event to the bucket exactly once, in one-minute micro-batches.

    Files go to ``<log's folder>/<date>/``. Each is written once to a staging directory and moved
    into place only after the batch's file names are committed to an outbox table at ``path``.
    A replay after a failure therefore publishes the same files instead of creating new ones.
    """

    def __init__(
        self,
        bucket: Bucket,
        log_sources: DataFrame,
        path: str,
        max_file_bytes: int = MAX_FILE_BYTES,
    ):
        super().__init__(path)
        self.bucket = bucket
        self.log_sources = log_sources
        self.max_file_bytes = max_file_bytes
        self.outbox = StoredTable(bucket.spark, path)

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self.outbox.replace(self._drafts(batch_df), tag)
        parallelism = self.bucket.spark.sparkContext.defaultParallelism
        self.bucket.publish(self.outbox.added(tag).repartition(parallelism, "draft"))

    def _drafts(self, events_df: DataFrame) -> DataFrame:
        """Stage files within each input partition, so a high-volume log does not cause skew."""
        stage_fn = partial(
            stage_lines, root=self.bucket.uri, max_bytes=self.max_file_bytes
        )
        line = F.concat(event_as_json(), F.lit("\n")).cast("binary").alias("line")
        staged_df = (
            events_df.join(archive_folders(self.log_sources), "log_id")
            .select("folder", line)
            .sortWithinPartitions(F.xxhash64("folder"), "folder")
            .mapInArrow(stage_fn, "folder string, draft string")
        )
        today = day_of(to_utc(F.current_timestamp())).cast("string")
        object_name = F.format_string("%s/%s/%s.log.gz", "folder", today, "draft")
        return staged_df.select("draft", object_name.alias("object_name"))

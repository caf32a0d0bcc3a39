"""List, read and write log files in a bucket.

Files in a folder and files stored in a table are both represented as *objects*: rows of
``object_name``, ``created`` and ``size_bytes``. Objects in a table also have ``file_bytes``.

Folders are listed and read in executor tasks. Spark's file sources would hold every file name in
driver memory, skip names that start with ``_`` or ``.``, and detect gzip by file extension.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.functions.times import timestamp
from votetrail.operators.ranking import number_rows
from votetrail.sources import file_tasks
from votetrail.sources.filesystem import Folder
from votetrail.sources.scratch import materialize_with_metrics

ASSISTANT_PREFIX = "assistant/"
LARGE_FILE_BYTES = 8 << 20
BYTES_PER_TASK = 32 << 20
FILE_OPEN_COST_BYTES = 64 << 10

_LISTING_SCHEMA = "object_name string, created timestamp_ntz, size_bytes bigint"
_BLOCK_SCHEMA = "source_file string, block bigint, text binary"


@dataclass(frozen=True)
class Bucket:
    """The files under ``root`` whose names start with the folder ``prefix``.

    A non-empty prefix must end with a slash; otherwise it would also match sibling folders that
    share the prefix. An empty prefix matches all files.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    def __post_init__(self) -> None:
        if self.prefix and not self.prefix.endswith("/"):
            raise ValueError(
                f"the source location must end with a slash: {self.location}"
            )

    @property
    def location(self) -> str:
        """The source folder path: ``root`` joined with ``prefix``."""
        return f"{self.root.rstrip('/')}/{self.prefix}"

    @property
    def uri(self) -> str:
        """The fully qualified root URI, for use in executor tasks."""
        return Folder(self.spark, self.root).uri

    def create(self) -> Bucket:
        """Create the folder if it is missing, so it can be read before any files arrive."""
        Folder(self.spark, self.location).create()
        return self

    def list(self) -> DataFrame:
        """List the current objects recursively, using the modification time as ``created``."""
        if not Folder(self.spark, self.location).has("."):
            raise FileNotFoundError(f"there is no folder {self.location}")
        list_folders = partial(file_tasks.list_folders, root=self.uri)
        folders = self.spark.range(1, numPartitions=1).select(
            F.lit(self.prefix).alias("folder")
        )
        listings = []
        while True:
            entries, metrics = materialize_with_metrics(
                folders.mapInArrow(list_folders, _LISTING_SCHEMA),
                n=F.count_if(F.isnull("size_bytes")),
            )
            listings.append(entries.filter("size_bytes IS NOT NULL"))
            if not metrics["n"]:
                return reduce(DataFrame.unionByName, listings)
            n_tasks = min(metrics["n"], 4 * self.spark.sparkContext.defaultParallelism)
            folders = entries.filter("size_bytes IS NULL").select("object_name")
            folders = folders.repartition(n_tasks, "object_name")

    def lines(self, objects: DataFrame) -> DataFrame:
        """Read the listed objects from storage, with the same output as :func:`read_object_lines`."""
        cost_bytes = (
            objects.agg(F.sum(F.col("size_bytes") + FILE_OPEN_COST_BYTES)).first()[0]
            or 0
        )
        n_tasks = max(
            cost_bytes // BYTES_PER_TASK, self.spark.sparkContext.defaultParallelism
        )
        unpack = partial(file_tasks.unpack_files, root=self.uri)

        def read_blocks(df: DataFrame) -> DataFrame:
            names = df.select("object_name").repartition(n_tasks, "object_name")
            return names.mapInArrow(unpack, _BLOCK_SCHEMA)

        return _extract_lines(objects, read_blocks, LARGE_FILE_BYTES)

    def write(self, objects: DataFrame) -> int:
        """Write objects under the root by ``object_name`` and return the number of new files."""
        contents = objects.select("object_name", "file_bytes")
        return self._count_files(contents, file_tasks.write_files)

    def publish(self, staged_files: DataFrame) -> int:
        """Move each staged ``draft`` to ``object_name`` if absent and return the number moved."""
        return self._count_files(
            staged_files.select("draft", "object_name"), file_tasks.publish_drafts
        )

    def _count_files(self, df: DataFrame, task: Callable) -> int:
        counts = df.mapInArrow(partial(task, root=self.uri), "n_files bigint")
        return counts.agg(F.sum("n_files")).first()[0] or 0


def filter_by_prefix(objects: DataFrame, prefix: str = ASSISTANT_PREFIX) -> DataFrame:
    """Return the objects whose names start with ``prefix``."""
    return objects.filter(F.col("object_name").startswith(prefix))


def filter_created_after(objects: DataFrame, since: datetime) -> DataFrame:
    """Return the objects created strictly after ``since``."""
    return objects.filter(F.col("created") > timestamp(since))


def assign_load_order(objects: DataFrame) -> DataFrame:
    """Return the object listing with a ``load_order`` row number, oldest first."""
    listing = objects.selectExpr("object_name", "created", "size_bytes", "0 AS queue")
    return number_rows(
        listing, ["queue"], ["created", "object_name"], "load_order"
    ).drop("queue")


def read_object_lines(
    objects: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Return ``source_file`` and ``json_document`` for each non-blank line in a table of objects.

    Gzip is detected by its magic bytes. It is not splittable, so each file is decompressed by a
    single task, but the blocks of large files are repartitioned immediately afterwards.
    """

    def read_blocks(df: DataFrame) -> DataFrame:
        contents = df.select("object_name", "file_bytes")
        return contents.mapInArrow(file_tasks.unpack_objects, _BLOCK_SCHEMA)

    return _extract_lines(objects, read_blocks, large_file_bytes)


def read_log_files(bucket: Bucket) -> DataFrame:
    """Read the lines of all files in the bucket."""
    return bucket.lines(bucket.list())


def list_new_files(
    bucket: Bucket, since: datetime, known_objects: DataFrame | None = None
) -> DataFrame:
    """List the files created after ``since``, numbered oldest first, without opening them.

    Copying a file resets its timestamp, so timestamps in ``known_objects`` take precedence.
    """
    listing = bucket.list()
    if known_objects is not None:
        original_times = known_objects.selectExpr("object_name", "created AS first")
        joined = listing.join(original_times, "object_name", "left")
        listing = joined.withColumn("created", F.coalesce("first", "created"))
    return assign_load_order(filter_created_after(listing, since))


def _extract_lines(
    objects: DataFrame,
    read_blocks: Callable[[DataFrame], DataFrame],
    large_file_bytes: int,
) -> DataFrame:
    is_large = F.col("size_bytes") > large_file_bytes
    large_file_blocks = read_blocks(objects.filter(is_large)).repartition(
        "source_file", "block"
    )
    line = F.explode(F.split(F.col("text").cast("string"), "\n")).alias("json_document")
    lines = (
        read_blocks(objects.filter(~is_large))
        .unionByName(large_file_blocks)
        .select("source_file", line)
    )
    return lines.filter(F.col("json_document").rlike(r"[^ \t\r]"))

"""Start, restart and monitor streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from votetrail.session import default_settings, is_local
from votetrail.sources.scratch import scratch_scope
from votetrail.sources.table import StoredTable

EVERY_MINUTE = timedelta(minutes=1)
MIN_CLUSTER_STATE_PARTITIONS = 200
POLL_SECONDS = 0.1

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_running_job(spark: SparkSession, path: str) -> StreamingQuery | None:
    """Return this session's active streaming query for ``path``, if any."""
    return next(
        (query for query in spark.streams.active if query.name == _job_name(path)), None
    )


def start_job(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    path: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Run ``batch_fn(batch_df, tag)`` on each micro-batch, replacing any active job on ``path``.

    Without a trigger interval, the job processes all available data and stops. The checkpoint is
    stored under ``path`` so that it stays with the tables it describes. A batch replayed after
    a failure gets the same tag.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(batch_df, f"batch-{batch_id}")

    active_query = get_running_job(stream_df.sparkSession, path)
    if active_query is not None:
        active_query.stop()
    writer = (
        stream_df.writeStream.queryName(_job_name(path))
        .outputMode("update")
        .option("checkpointLocation", f"{path}/_checkpoint")
        .foreachBatch(apply_batch)
    )
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every.total_seconds():.3f} seconds")
    with default_settings(
        stream_df.sparkSession, _state_settings(stream_df.sparkSession)
    ):
        return writer.start()


def start_periodic_job(
    spark: SparkSession, step: Callable[[], object], path: str, every: timedelta
) -> StreamingQuery:
    """Periodically run a step that tracks its own progress, replacing any job on ``path``."""
    rate_source = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return start_job(rate_source.load(), lambda *_: step(), path, every)


def await_next_run(query: StreamingQuery) -> None:
    """Block until the query completes a trigger that started after this call."""
    now = (
        datetime.now(timezone.utc)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    )
    while not (progress := query.lastProgress) or progress["timestamp"] <= now:
        if query.awaitTermination(POLL_SECONDS):
            raise RuntimeError(f"{query.name} has stopped")


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings. Partitioning is fixed at first run, so clusters get headroom."""
    cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        cores if is_local(spark) else max(2 * cores, MIN_CLUSTER_STATE_PARTITIONS)
    )
    return {
        **_ROCKSDB_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


def _job_name(path: str) -> str:
    return f"votetrail:{path.rstrip('/')}"


class StreamJob(ABC):
    """Base class for streaming jobs that maintain the tables under ``path``."""

    def __init__(self, path: str):
        self.path = path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its micro-batches reach :meth:`apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Process one micro-batch. Must be idempotent for a given tag."""

    def start(
        self, stream_df: DataFrame, every: timedelta = EVERY_MINUTE
    ) -> StreamingQuery:
        """Start the streaming query, replacing any active query for this job."""
        return start_job(self.prepare(stream_df), self.apply, self.path, every)

    def run_once(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        start_job(
            self.prepare(stream_df), self.apply, self.path, every=None
        ).awaitTermination()

    def compact(self) -> None:
        """Compact small commits in the job's tables. Call only while the job is stopped."""
        for table in self._tables():
            table.compact()

    def obsolete_folders(self) -> list[str]:
        """List the directories that the job no longer needs once it has caught up."""
        return [
            folder for table in self._tables() for folder in table.obsolete_folders()
        ]

    def _tables(self) -> list[StoredTable]:
        return [
            member for member in vars(self).values() if isinstance(member, StoredTable)
        ]

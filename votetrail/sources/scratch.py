"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from votetrail.session import default_settings, is_local
from votetrail.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Fast to write. Disabling dictionary encoding also stops repetitive data from compressing so well
# that the optimizer underestimates a large table and broadcasts it.
_PLAIN_PARQUET = {"compression": "snappy", "parquet.enable.dictionary": "false"}

_EXECUTION_SETTINGS = {
    # Upstream shuffle files are no longer needed once the result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small, since several copies of each are held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="votetrail-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a checkpoint subfolder, deleted on application or :func:`scratch_scope` exit."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    if scope := _current_scope.get():
        scope.callback(folder.remove)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Write out results before it ends."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so branches and iterations can reuse it.

    Unlike a cache or checkpoint, Parquet allows column pruning in each branch and gives the
    optimizer accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with default_settings(spark, _EXECUTION_SETTINGS):
        df.write.options(**_PLAIN_PARQUET).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect the named aggregates over all rows in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get

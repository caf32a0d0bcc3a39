from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from votetrail.sources import table as table_module
from votetrail.sources.scratch import CHECKPOINT_SETTING, materialize, scratch_scope
from votetrail.sources.table import StoredTable
from votetrail.streaming.restate import change_report


def make_key_value_df(spark, rows):
    return spark.createDataFrame(list(rows), "key string, value int").coalesce(1)


def test_append_is_idempotent_per_tag(spark, tmp_path):
    for rows in ([("a", 1)], [("replayed", 2)]):
        StoredTable(spark, str(tmp_path)).append(
            make_key_value_df(spark, rows), "batch-0"
        )
    assert_rows_equal(StoredTable(spark, str(tmp_path)).read(), [("a", 1)])


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    failing_df = make_key_value_df(spark, [("a", 1)]).withColumn(
        "value", F.raise_error("planned").cast("int")
    )
    with pytest.raises(Exception, match="planned"):
        table.append(failing_df, "batch-0")
    assert not table.has("batch-0")
    table.append(make_key_value_df(spark, [("a", 1)]), "batch-0")
    assert_rows_equal(table.read(), [("a", 1)])


def test_write_fails_when_concurrent_writer_commits_first(spark, tmp_path, monkeypatch):
    slow_writer = StoredTable(spark, str(tmp_path))
    fast_writer = StoredTable(spark, str(tmp_path))
    original_mark = slow_writer._mark

    def mark_after_concurrent_write(commit, rows):
        fast_writer.append(make_key_value_df(spark, [("quick", 1)]), "batch-0")
        original_mark(commit, rows)

    monkeypatch.setattr(slow_writer, "_mark", mark_after_concurrent_write)
    with pytest.raises(FileExistsError, match="another writer"):
        slow_writer.append(make_key_value_df(spark, [("slow", 1)]), "batch-0")
    assert_rows_equal(slow_writer.read(), [("quick", 1)])


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=["value"])
    table.replace(make_key_value_df(spark, [("a", 1), ("b", None)]))
    snapshot_df = table.read()
    table.replace(make_key_value_df(spark, []))
    assert_rows_equal(table.read(), [])
    assert_rows_equal(snapshot_df, [("a", 1), ("b", None)])
    assert [Path(folder).is_dir() for folder in table.obsolete_folders()] == [True]


def test_merge_reports_change_kind_for_each_row(spark, tmp_path):
    old_df = make_key_value_df(spark, [("same", 1), (None, 1), ("deleted", 1)])
    initial_df = old_df.union(make_key_value_df(spark, [("untouched", 1)]))
    table = StoredTable(spark, str(tmp_path), key=["key"], origin=initial_df)
    table.merge(
        make_key_value_df(spark, [("same", 1), (None, 2), ("inserted", 1)]),
        old_df,
        "load",
    )
    assert_rows_equal(table.removed("load"), [(None, 1), ("deleted", 1)])
    assert_rows_equal(
        change_report(table, ["load"]),
        [
            ("same", 1, "same"),
            ("untouched", 1, "same"),
            (None, 2, "updated"),
            ("inserted", 1, "inserted"),
            ("deleted", 1, "deleted"),
        ],
    )


def test_compaction_preserves_rows_and_limits_active_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "_MARKERS_PER_FOLDER", 4)
    rng = random.Random(1)
    expected = {"a": 0, "b": 0}
    table = StoredTable(spark, str(tmp_path), key=["key"])
    table.replace(make_key_value_df(spark, expected.items()))
    for batch_id in range(13):
        affected_keys = rng.sample(["a", "b", "c", "d", None], 2)
        old_rows = [
            (key, expected.pop(key)) for key in affected_keys if key in expected
        ]
        upserts = {key: rng.randrange(3) for key in affected_keys if rng.random() < 0.7}
        expected |= upserts
        table.merge(
            make_key_value_df(spark, upserts.items()),
            make_key_value_df(spark, old_rows),
            f"batch-{batch_id}",
        )
        if batch_id % 4 == 2:
            table.compact()
        assert_rows_equal(table.read(), expected.items())
    reopened = StoredTable(spark, str(tmp_path), key=["key"])
    assert reopened.tags() == [f"batch-{batch_id}" for batch_id in range(13)]
    assert len(reopened.commits()) - len(reopened.obsolete_folders()) == 4


def test_rows_are_stored_once_and_compaction_skips_large_commits(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id, n_rows in enumerate([20_000, *[10] * 16]):
        table.append(spark.range(n_rows, numPartitions=1), f"batch-{batch_id}")

    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
        )

    assert count_rows_on_disk() == 20_160
    table.compact(small_bytes=10_000)
    assert table.read().count() == 20_160 and count_rows_on_disk() == 20_320
    assert len(table.obsolete_folders()) == 16


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, override):
    override({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    override({CHECKPOINT_SETTING: str(tmp_path)})
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert scoped_files and not any(
        Path(urlparse(file).path).exists() for file in scoped_files
    )
    assert outer_df.count() == 3

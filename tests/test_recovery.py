"""Tests for restarts, partial failures and late-arriving data, from the service log to the dataset."""

from __future__ import annotations

import gzip
import json
import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.builders import (
    time_at,
    make_ecid,
    make_event,
    make_input_df,
    make_log_line,
    make_log_object,
    records,
    make_sql_message,
    iso_timestamp,
)
from tests.compare import assert_rows_equal
from votetrail.functions.times import EPOCH
from votetrail.plans.datasets import log_details, log_records, build_vote_dataset
from votetrail.sources import file_tasks
from votetrail.sources.bucket import Bucket, list_new_files, read_object_lines
from votetrail.sources.file_tasks import BLOCK_BYTES
from votetrail.sources.raw_table import RawTable
from votetrail.sources.scratch import materialize
from votetrail.streaming import ingest
from votetrail.streaming.archive import Archiver
from votetrail.streaming.counts import DailySentiment
from votetrail.streaming.feedback import FeedbackStore, refresh_feedback
from votetrail.streaming.restate import change_report
from votetrail.streaming.runner import await_next_run


class InjectedFailure(Exception):
    pass


def fail(*_):
    raise InjectedFailure


def objects(spark, *rows):
    return make_input_df(spark, "log_objects", list(rows))


def read_json_documents(raw):
    return sorted(row.json_document for row in raw.read().collect())


def test_bucket_write_preserves_bytes_and_rejects_path_traversal(spark, tmp_path):
    rows = [
        make_log_object("a/b/c.log", "x\n", zipped=True),
        make_log_object("_d/.x%41", "y"),
    ]
    assert Bucket(spark, str(tmp_path / "root")).write(objects(spark, *rows)) == 2
    assert (tmp_path / "root/a/b/c.log").read_bytes() == rows[0]["file_bytes"]
    assert (tmp_path / "root/_d/.x%41").read_bytes() == b"y"
    with pytest.raises(PythonException, match="must not lead out"):
        Bucket(spark, str(tmp_path / "root")).write(
            objects(spark, make_log_object("../out.log", "y"))
        )
    assert [path.name for path in tmp_path.iterdir()] == ["root"]


def test_lists_only_files_strictly_after_cutoff(spark, tmp_path):
    bucket = Bucket(spark, str(tmp_path / "with space"))
    offsets = {"before": -1, "at": 0, "later": 9, "after": 0.001}
    objects_df = objects(
        spark, *(make_log_object(name, "x", offset) for name, offset in offsets.items())
    )
    bucket.write(objects_df)
    expected = [("after", time_at(0.001), 1, 1), ("later", time_at(9), 1, 2)]
    assert_rows_equal(list_new_files(bucket, time_at(0), objects_df), expected)
    for name, offset in offsets.items():
        nanos = (time_at(offset) - EPOCH) // timedelta(microseconds=1) * 1000
        os.utime(tmp_path / "with space" / name, ns=(nanos, nanos))
    assert_rows_equal(list_new_files(bucket, time_at(0)), expected)


def test_ingests_special_file_names_exactly_once_across_restart(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_tasks, "FOLDERS_PER_TASK", 1)
    names = [
        "a.log",
        "_b.log",
        ".c.log",
        "_d/e.log",
        "x%41.log",
        "f/g/h/i/10:30 [j]*.log",
    ]
    for batch_names in (names[:2], names):
        for name in batch_names:
            (tmp_path / "logs" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "logs" / name).write_text(name)
        raw = RawTable(spark, f"{tmp_path}/raw")
        ingest.ingest_once(Bucket(spark, f"{tmp_path}/logs/"), raw)
    assert_rows_equal(
        raw.read().select("source_file", "json_document"), zip(names, names)
    )


def test_splits_large_file_at_line_boundaries(spark):
    lines = [f"{i}é\r" + "x" * 100_001 for i in range(2 * BLOCK_BYTES // 100_000)]
    large_df = objects(spark, make_log_object("large", "\n".join(lines), zipped=True))
    assert_rows_equal(
        read_object_lines(large_df, large_file_bytes=100),
        [("large", text) for text in lines],
    )


def test_corrupt_gzip_raises_error_with_file_name(spark):
    valid_object = make_log_object("cut.log.gz", "line\n" * 100, zipped=True)
    # Simulate corruption by truncating the file.
    truncated_df = objects(
        spark, {**valid_object, "file_bytes": valid_object["file_bytes"][:-9]}
    )
    with pytest.raises(PythonException, match="damaged gzip file: cut.log.gz"):
        read_object_lines(truncated_df).collect()


def test_restarting_ingestion_replaces_query_and_loads_backdated_files(spark, tmp_path):
    bucket = Bucket(spark, f"{tmp_path}/bucket").create()
    raw = RawTable(spark, f"{tmp_path}/raw")
    trigger_interval = timedelta(milliseconds=100)
    assert not ingest.is_ingesting(raw)
    first_query = ingest.ingest_continuously(bucket, raw, trigger_interval)
    bucket.write(objects(spark, make_log_object("new.log", "new")))
    await_next_run(first_query)

    second_query = ingest.ingest_continuously(bucket, raw, trigger_interval)
    assert ingest.is_ingesting(raw) and not first_query.isActive
    bucket.write(objects(spark, make_log_object("old.log", "old", created=-3e8)))
    second_query.stop()
    assert not ingest.is_ingesting(raw)
    ingest.ingest_once(bucket, raw)
    assert read_json_documents(raw) == ["new", "old"]


def test_next_load_recovers_from_partial_failure(spark, tmp_path, monkeypatch):
    first = make_log_object("first", "1", created=5)
    tied = make_log_object("tied", "2", created=5)
    failing_table = RawTable(spark, str(tmp_path))
    monkeypatch.setattr(failing_table, "land", fail)
    with pytest.raises(InjectedFailure):
        failing_table.load_new_objects(objects(spark, first))

    raw = RawTable(spark, str(tmp_path))
    assert raw.load_new_objects(objects(spark, first, tied))
    assert not raw.load_new_objects(objects(spark, first, tied))
    assert read_json_documents(raw) == ["1", "2"]


def test_assigns_log_id_from_deepest_matching_folder(spark, tmp_path):
    folders_df = spark.createDataFrame(
        [(1, "a"), (2, "a/b")], "log_id bigint, folder string"
    )
    raw = RawTable(spark, str(tmp_path), log_folders=folders_df)
    expected_log_ids = {"a/x": 1, "a/b/c/x": 2, "a/bb/x": 1, "aa/x": None}
    raw.load_new_objects(
        objects(spark, *(make_log_object(name, "{}") for name in expected_log_ids))
    )
    assert_rows_equal(
        raw.read().select("source_file", "log_id"), expected_log_ids.items()
    )


def test_archiver_limits_file_size_and_recovers_from_failed_copy(
    spark, tmp_path, monkeypatch
):
    log_source = {
        "log_id": 1,
        "category": "diagnostic",
        "is_enabled": True,
        "object_prefix": "a/b/",
    }
    event_ids = [f"e{i // 2}" for i in range(120)]
    events_df = make_input_df(
        spark,
        "service_log",
        [make_event(event_id, message="é" * 90) for event_id in event_ids],
    )
    bucket = Bucket(spark, f"{tmp_path}/bucket")
    archiver = Archiver(
        bucket,
        make_input_df(spark, "log_sources", [log_source]),
        f"{tmp_path}/outbox",
        1000,
    )

    original_publish = Bucket.publish
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(
            Bucket,
            "publish",
            lambda self, files: fail(original_publish(self, files.limit(3))),
        )
        archiver.apply(events_df, "batch-0")
    archiver.apply(events_df.repartition(3), "batch-0")

    files = [path for path in tmp_path.glob("bucket/**/*") if path.is_file()]
    assert all(path.match("bucket/a/b/*/*.log.gz") for path in files)
    contents = [gzip.decompress(path.read_bytes()) for path in files]
    assert max(map(len, contents)) <= 1000
    archived_ids = [
        json.loads(text)["id"] for content in contents for text in content.splitlines()
    ]
    assert sorted(archived_ids) == sorted(event_ids)


def test_late_records_update_published_vote_and_daily_summary(spark, tmp_path):
    raw = RawTable(spark, f"{tmp_path}/raw")
    store = FeedbackStore(spark, f"{tmp_path}/store")
    summary = DailySentiment(spark, f"{tmp_path}/daily")

    def publish():
        refresh_feedback(raw, store)
        return spark.sql(
            "SELECT feedback, elapsed_time, lsql_hash FROM feedback_with_lsql"
        )

    def load(name, seconds, **fields):
        text = make_log_line(event_time=iso_timestamp(seconds), user_id="ann", **fields)
        raw.load_new_objects(objects(spark, make_log_object(name, text)))
        return publish()

    midnight = 79_800
    vote_ids = {"ecid": "v", "parent_ecid": make_ecid("r")}
    assert_rows_equal(publish(), [])
    assert_rows_equal(
        load("vote", midnight - 1, feedback="down", **vote_ids), [("down", None, None)]
    )
    assert_rows_equal(
        load("sql", midnight - 9, message=make_sql_message("h")), [("down", None, "h")]
    )
    assert_rows_equal(
        load("request", midnight - 1e7, ecid=make_ecid("r")), [("down", 1e7 - 1, "h")]
    )
    summary.catch_up(store.dataset)

    assert_rows_equal(
        load("changed", midnight, feedback="up", **vote_ids), [("up", 1e7, "h")]
    )
    report_df = change_report(summary.counts, summary.catch_up(store.dataset))
    assert_rows_equal(
        report_df.select("feedback_day", "change_kind"),
        [(time_at(0).date(), "deleted"), (time_at(midnight).date(), "inserted")],
    )

    to_delete_df = raw.read().filter("source_file = 'sql'")
    raw.repair(to_delete_df.limit(0), to_delete_df.select("doc_id"))
    assert_rows_equal(publish(), [("up", 1e7, None)])


def test_catches_up_on_backlog_and_failed_refresh_in_one_write(
    spark, tmp_path, monkeypatch
):
    raw = RawTable(spark, f"{tmp_path}/raw")
    store = FeedbackStore(spark, f"{tmp_path}/store")

    def load(name, seconds, **fields):
        text = make_log_line(ecid=name, event_time=iso_timestamp(seconds), **fields)
        raw.load_new_objects(objects(spark, make_log_object(name, text)))

    load("vote", 7, feedback="up", parent_ecid="request")
    store.catch_up(raw)
    load("request", 0)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(store, "_touched_votes", fail)
        store.catch_up(raw)
    load("other vote", 9, feedback="up")
    assert store.catch_up(raw) == ["load-2"]
    assert store.catch_up(raw) == []
    elapsed_df = store.read().select("feedback_ecid", "elapsed_time")
    assert_rows_equal(elapsed_df, [("vote", 7.0), ("other vote", None)])
    assert_rows_equal(
        store.records.read().select("ecid"), [("vote",), ("request",), ("other vote",)]
    )


def test_load_during_refresh_is_processed_exactly_once(spark, tmp_path, monkeypatch):
    raw = RawTable(spark, f"{tmp_path}/raw")
    store = FeedbackStore(spark, f"{tmp_path}/store")
    original_tags_new_to = RawTable.tags_new_to

    def load(name):
        text = make_log_line(
            ecid=name, parent_ecid=name, event_time=iso_timestamp(0), feedback="up"
        )
        RawTable(spark, raw.path).load_new_objects(
            objects(spark, make_log_object(name, text))
        )

    def refresh_while_loading(name):
        def get_tags_then_load(table, consumer):
            tags = original_tags_new_to(table, consumer)
            load(name)
            return tags

        with monkeypatch.context() as patch:
            patch.setattr(RawTable, "tags_new_to", get_tags_then_load)
            store.catch_up(raw)

    def assert_matches_full_rebuild():
        refresh_feedback(raw, store)
        assert_rows_equal(spark.table("log_details"), log_details(raw.read()).collect())
        assert_rows_equal(
            store.read(),
            build_vote_dataset(materialize(log_records(raw.read()))).collect(),
        )

    load("first")
    refresh_while_loading("during the first build")
    refresh_while_loading("during an addition")
    assert_matches_full_rebuild()
    to_delete_df = raw.read().filter("source_file = 'first'")
    raw.repair(to_delete_df.limit(0), to_delete_df.select("doc_id"))
    refresh_while_loading("during the rebuild")
    assert_matches_full_rebuild()


def test_batch_reads_only_affected_week_partitions(spark, tmp_path):
    store = FeedbackStore(spark, str(tmp_path))
    week_seconds = 7 * 86_400

    def make_vote(week, seconds, feedback="down"):
        ids = {"ecid": f"v{week}", "parent_ecid": make_ecid(week), "user_id": "ann"}
        return make_log_line(
            event_time=iso_timestamp(week * week_seconds + seconds),
            feedback=feedback,
            **ids,
        )

    store.add_records(
        records(spark, *(make_vote(week, 9) for week in range(6))), "history"
    )
    # Corrupt the partitions that should be pruned, so that reading any of them fails the test.
    for table in (store.records, store.starts, store.dataset):
        for partition_dir in sorted(Path(table.path).rglob("week=*"))[2:]:
            for file in partition_dir.glob("part-*"):
                file.write_bytes(b"unreadable")
    late_df = records(
        spark,
        make_log_line(ecid=make_ecid(0), event_time=iso_timestamp(2)),
        make_vote(1, 20, "up"),
        make_vote(9, 0),
    )
    store.add_records(late_df, "batch")
    upserted_df = store.dataset.added("batch").select(
        "feedback_ecid", "feedback", "elapsed_time"
    )
    assert_rows_equal(
        upserted_df, [("v0", "down", 7.0), ("v1", "up", None), ("v9", "down", None)]
    )

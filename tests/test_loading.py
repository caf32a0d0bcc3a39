"""Test the log ingestion jobs against the same files parsed in plain Python."""

from __future__ import annotations

import gzip
import json
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tests.builders import read_rows, write_tables
from tests.compare import assert_matches_sql, assert_rows_equal, connect
from votetrail.jobs import delivery, loading, get_reference_sql, stages, upkeep
from votetrail.jobs.common import init_raw_table
from votetrail.sources.table import StoredTable


def read_object_lines(log_object: dict) -> list[str]:
    content = log_object["file_bytes"]
    text = (
        gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    ).decode()
    return [line for line in text.split("\n") if line.strip(" \t\r")]


def is_valid(line: str) -> bool:
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


class InputSnapshot:
    """In-memory copy of the input tables. Lines are ``(source_file, json_document)`` tuples."""

    def __init__(self, data_dir: str):
        all_objects = read_rows(data_dir, "log_objects")
        self.objects = [
            row for row in all_objects if row["object_name"].startswith("assistant/")
        ]
        cursors = (
            row["last_processed_time"] for row in read_rows(data_dir, "ingest_cursor")
        )
        self.cursor = max(filter(None, cursors), default=datetime(1970, 1, 1))
        self.raw = read_rows(data_dir, "raw_logs")
        self.landed = [(row["source_file"], row["json_document"]) for row in self.raw]
        self.due = {
            row["object_name"] for row in self.objects if row["created"] <= self.cursor
        }
        self.lines = [
            (row["object_name"], line)
            for row in self.objects
            for line in read_object_lines(row)
        ]
        self.new_lines = [
            (name, line) for name, line in self.lines if name not in self.due
        ]


def group_lines_by_file(lines) -> dict[str, list[str]]:
    lines_by_file = defaultdict(list)
    for name, line in lines:
        lines_by_file[name].append(line)
    return lines_by_file


def connect_with_raw_logs(lines, output_dir):
    """Write ``lines`` to the ``raw_logs`` table and return a DuckDB connection for querying it."""
    return connect(
        write_tables(
            output_dir, raw_logs=[{"json_document": line} for _, line in lines]
        )
    )


def expected_dataset(lines, output_dir) -> dict[str | None, tuple]:
    rows = (
        connect_with_raw_logs(lines, output_dir)
        .sql(get_reference_sql("dataset"))
        .fetchall()
    )
    return {row[0]: row[:13] for row in rows}


@pytest.fixture
def history(data_dir) -> InputSnapshot:
    return InputSnapshot(data_dir)


def test_backfill_ingests_every_line_exactly_once(spark, data_dir, history, tmp_path):
    for _ in range(2):
        ingested_df = loading.backfill_raw_logs(spark, data_dir, str(tmp_path))
        assert_rows_equal(
            ingested_df, [(name, line, is_valid(line)) for name, line in history.lines]
        )
    expected_counts = [
        (name, sum(map(is_valid, lines)), sum(not is_valid(line) for line in lines))
        for name, lines in group_lines_by_file(history.lines).items()
    ]
    assert_rows_equal(
        stages.ingest_once(spark, data_dir, str(tmp_path)), expected_counts
    )
    assert_rows_equal(
        stages.read_log_files(spark, data_dir, str(tmp_path)), history.lines
    )


def test_append_does_not_deduplicate(spark, data_dir, history):
    assert_rows_equal(
        stages.append_raw_logs(spark, data_dir), history.landed + history.lines
    )


def test_streaming_ingests_every_line_across_a_restart(spark, data_dir, history):
    expected = [
        (name, len(lines), sum(map(is_valid, lines)), sum(map(len, lines)))
        for name, lines in group_lines_by_file(history.lines).items()
    ]
    assert_rows_equal(loading.ingest_continuously(spark, data_dir), expected)
    assert not spark.streams.active


def test_incremental_load_ingests_only_files_after_cursor(
    spark, data_dir, history, tmp_path
):
    existing = group_lines_by_file(history.landed)
    added = group_lines_by_file(history.new_lines)
    expected = [
        (
            name,
            len(existing[name]),
            len(added[name]),
            sum(map(len, existing[name] + added[name])),
        )
        for name in {*existing, *added}
    ]
    assert_rows_equal(
        loading.ingest_new_objects(spark, data_dir, str(tmp_path)), expected
    )
    assert_rows_equal(
        loading.ingest_new_objects(spark, data_dir, str(tmp_path)),
        [
            (name, n_existing + n_added, 0, n_chars)
            for name, n_existing, n_added, n_chars in expected
        ],
    )
    doc_ids_df = init_raw_table(spark, data_dir, str(tmp_path)).read().select("doc_id")
    assert doc_ids_df.distinct().count() == len(history.landed + history.new_lines)


def test_reconciliation_reports_load_status_per_object(spark, data_dir, history):
    ingested_by_file = group_lines_by_file(history.landed)
    expected = []
    for row in history.objects:
        name = row["object_name"]
        n_lines = len(read_object_lines(row))
        n_ingested = len(ingested_by_file[name])
        statuses = {
            "pending": name not in history.due and not n_ingested,
            "complete": n_ingested == n_lines,
            "missed": not n_ingested,
            "partial": n_ingested < n_lines,
            "surplus": True,
        }
        expected.append(
            (name, n_lines, n_ingested, next(filter(statuses.get, statuses)))
        )
    assert_rows_equal(delivery.reconcile_objects(spark, data_dir), expected)


def test_repair_syncs_raw_table_with_bucket(spark, data_dir, history, tmp_path):
    before = Counter(history.landed)
    after = Counter(pair for pair in history.landed if pair[0] not in history.due)
    after.update(pair for pair in history.lines if pair[0] in history.due)
    line_counters = (before, after - before, before - after, after)
    grouped_lines = [
        group_lines_by_file(counter.elements()) for counter in line_counters
    ]
    expected = [
        (name, *(len(by_file[name]) for by_file in grouped_lines))
        for name in group_lines_by_file(before + after)
    ]
    assert_rows_equal(upkeep.repair_raw_logs(spark, data_dir, str(tmp_path)), expected)

    rows = init_raw_table(spark, data_dir, str(tmp_path)).read().collect()
    assert Counter((row.source_file, row.json_document) for row in rows) == after
    assert len({row.doc_id for row in rows}) == len(rows)
    unchanged_rows = {tuple(row)[:5] for row in rows} & {
        tuple(row.values()) for row in history.raw
    }
    assert len(unchanged_rows) == (before & after).total()

    rerun_df = upkeep.repair_raw_logs(spark, data_dir, str(tmp_path))
    assert_rows_equal(rerun_df, [(name, n, 0, 0, n) for name, *_, n in expected if n])


def test_install_rejects_prefix_without_trailing_slash(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="slash"):
        loading.install_and_verify(
            spark, awkward_dir, str(tmp_path), prefix="assistant"
        )
    assert not list(tmp_path.iterdir())


def test_incremental_refresh_matches_full_recompute(spark, data_dir, history, tmp_path):
    before = expected_dataset(history.landed, tmp_path / "before")
    after = expected_dataset(history.landed + history.new_lines, tmp_path / "after")
    change_types = {
        key: "new" if key not in before else "same" if before[key] == row else "revised"
        for key, row in after.items()
    }
    assert_rows_equal(
        upkeep.refresh_feedback(spark, data_dir, str(tmp_path)),
        [(*row, change_types[key]) for key, row in after.items()],
    )
    assert_rows_equal(
        spark.table("feedback_with_lsql"), [row[1:] for row in after.values()]
    )
    n_records = sum(is_valid(line) for _, line in history.landed + history.new_lines)
    assert spark.table("log_details").count() == n_records
    rerun_df = upkeep.refresh_feedback(spark, data_dir, str(tmp_path))
    assert_rows_equal(rerun_df, [(*row, "same") for row in after.values()])


def test_published_evidence_covers_existing_and_new_lines(
    spark, data_dir, history, tmp_path
):
    connection = connect_with_raw_logs(
        history.landed + history.new_lines, tmp_path / "after"
    )
    evidence_df = upkeep.publish_tuning_evidence(spark, data_dir, str(tmp_path))
    assert_matches_sql(evidence_df, connection, get_reference_sql("tuning_evidence"))
    trace_df = StoredTable(spark, f"{tmp_path}/reports/trace_negative_feedback").read()
    assert_matches_sql(
        trace_df, connection, get_reference_sql("trace_negative_feedback")
    )


def test_daily_sentiment_upsert_matches_full_recompute(
    spark, data_dir, history, tmp_path
):
    def compute_daily_counts(lines, output_dir):
        count_exprs = "count(*), count(*) FILTER (liked), count(*) FILTER (disliked)"
        votes = connect_with_raw_logs(lines, output_dir).sql(
            get_reference_sql("dataset")
        )
        daily_counts = votes.aggregate(
            f"feedback_time::DATE, datamodel_name, {count_exprs}"
        )
        return {row[:2]: row[2:] for row in daily_counts.fetchall()}

    before = compute_daily_counts(history.landed, tmp_path / "before")
    after = compute_daily_counts(history.landed + history.new_lines, tmp_path / "after")
    expected = [(*key, 0, 0, 0, "deleted") for key in before.keys() - after.keys()]
    for key, counts in after.items():
        change_type = (
            "inserted"
            if key not in before
            else "same" if before[key] == counts else "updated"
        )
        expected.append((*key, *counts, change_type))
    assert_rows_equal(
        upkeep.upsert_daily_sentiment(spark, data_dir, str(tmp_path)), expected
    )
    rerun_df = upkeep.upsert_daily_sentiment(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        rerun_df, [(*key, *counts, "same") for key, counts in after.items()]
    )

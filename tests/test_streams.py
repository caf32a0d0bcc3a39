"""Streaming output must not depend on arrival order, micro-batch boundaries, restarts or replays."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import (
    time_at,
    make_event,
    make_input_df,
    read_rows,
    make_sql_message,
    iso_timestamp,
    write_table,
)
from tests.compare import assert_rows_equal, connect
from votetrail.jobs import all_jobs
from votetrail.sources.inputs import stream_input
from votetrail.streaming.counts import HourlySentiment, NegativeBursts
from votetrail.streaming.deliveries import EventDeduplicator
from votetrail.streaming.flat_log import FlatLog
from votetrail.streaming.streaks import NegativeStreaks
from votetrail.streaming.unanswered import UnansweredRequests

# (job name, input table, last table written in each micro-batch)
STREAMS = [
    ("stream_log_details", "raw_logs", "quarantine"),
    ("stream_first_deliveries", "service_log", "events"),
    ("stream_feedback_with_lsql", "service_log", "dataset"),
    ("stream_sentiment_windows", "service_log", "counts"),
    ("stream_negative_bursts", "service_log", "alerts"),
    ("stream_negative_streaks", "service_log", "users"),
    ("stream_unanswered_requests", "service_log", "unanswered"),
    ("archive_service_log", "service_log", "outbox"),
    ("capture_to_dataset", "service_log", "captured"),
]


def run_with_events(spark, job, file_name, *events):
    """Write the events to a new service log file and run the job once."""
    write_table(
        Path(job.path, f"service_log.parquet/{file_name}.parquet"),
        "service_log",
        list(events),
    )
    job.run_once(stream_input(spark, job.path, "service_log"))


def run_and_read(spark, job, file_name, *events):
    run_with_events(spark, job, file_name, *events)
    return job.read()


def vote(event_id, seconds, feedback, received=0):
    return make_event(
        event_id,
        received,
        event_time=iso_timestamp(seconds),
        feedback=feedback,
        user_id="ann",
    )


def test_each_raw_row_is_either_flattened_or_quarantined(spark, awkward_dir, tmp_path):
    rows = read_rows(awkward_dir, "raw_logs")
    job = FlatLog(spark, str(tmp_path))
    job.apply(make_input_df(spark, "raw_logs", rows), "batch-0")
    quarantine_df = job.quarantine.read()
    assert (
        quarantine_df.columns == ["doc_id", "source_file", "json_document"]
        and quarantine_df.count()
    )
    all_ids_df = job.read().select("doc_id").union(quarantine_df.select("doc_id"))
    assert_rows_equal(all_ids_df, [(row["doc_id"],) for row in rows])


def test_deduplicates_without_reading_output_table(spark, tmp_path, monkeypatch):
    job = EventDeduplicator(spark, str(tmp_path))
    run_with_events(spark, job, "first", make_event("a", received=1))
    with monkeypatch.context() as patch:
        patch.setattr(job.events, "read", lambda *_: pytest.fail("the table was read"))
        run_with_events(
            spark,
            job,
            "second",
            make_event("a", received=1),
            make_event("a", received=9),
            make_event("b"),
        )
    assert_rows_equal(
        job.read().select("event_id", "received_at"),
        [("a", time_at(1)), ("b", time_at(0))],
    )


@pytest.mark.parametrize("is_chosen", [False, True])
def test_state_store_uses_default_parallelism_unless_configured(
    spark, override, tmp_path, is_chosen
):
    override({"spark.sql.shuffle.partitions": "3"})
    if not is_chosen:
        spark.conf.unset("spark.sql.shuffle.partitions")
    run_with_events(
        spark, EventDeduplicator(spark, str(tmp_path)), "first", make_event("a")
    )
    partitions = list(tmp_path.glob("_checkpoint/state/0/[0-9]*"))
    assert len(partitions) == (
        3 if is_chosen else spark.sparkContext.defaultParallelism
    )


def test_earlier_delivery_retracts_counts_from_later_duplicate(spark, tmp_path):
    job = HourlySentiment(spark, str(tmp_path))
    counts_df = run_and_read(spark, job, "first", vote("e", 0, "positive", received=9))
    assert_rows_equal(counts_df, [(time_at(-3000), None, 1, 1, 0, 0, 1.0)])
    assert_rows_equal(
        run_and_read(spark, job, "second", make_event("e", received=1)), []
    )


def test_running_query_processes_files_as_they_arrive(spark, tmp_path):
    job = HourlySentiment(spark, str(tmp_path))
    run_with_events(spark, job, "first", vote("a", 0, "positive"))
    query = job.start(
        stream_input(spark, job.path, "service_log"), timedelta(milliseconds=100)
    )
    try:
        staging_path = tmp_path / "draft.parquet"
        write_table(
            staging_path,
            "service_log",
            [vote("a", 0, "positive"), vote("b", 1, "negative")],
        )
        staging_path.rename(tmp_path / "service_log.parquet/second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.read(), [(time_at(-3000), None, 2, 1, 1, 0, 0.5)])


def test_late_positive_votes_retract_alerts(spark, tmp_path):
    job = NegativeBursts(spark, str(tmp_path))
    assert (
        run_and_read(
            spark, job, "first", *(vote(f"n{n}", n, "negative") for n in range(3))
        ).count()
        == 4
    )
    active_alerts_df = run_and_read(
        spark, job, "second", *(vote(f"p{n}", 600, "positive") for n in range(3))
    )
    assert_rows_equal(active_alerts_df, [(time_at(-3000), None, 3, 3)])


def test_late_positive_vote_splits_negative_streak(spark, tmp_path):
    job = NegativeStreaks(spark, str(tmp_path))
    negative_votes = [vote(f"n{n}", 1000 * n, "negative") for n in range(7)]
    assert_rows_equal(
        run_and_read(spark, job, "first", *negative_votes),
        [("ann", 7, time_at(6000), 7, 7)],
    )
    streaks_df = run_and_read(spark, job, "second", vote("p", 4000, "positive"))
    assert_rows_equal(streaks_df, [("ann", 8, time_at(6000), 5, 2)])


def test_late_answer_in_next_time_bucket_retracts_unanswered_request(spark, tmp_path):
    job = UnansweredRequests(spark, str(tmp_path))
    requests = [
        make_event(
            event_id, event_time=iso_timestamp(seconds), user_id="ann", utterance="?"
        )
        for event_id, seconds in {"answered": 570, "too early": 569.999}.items()
    ]
    assert run_and_read(spark, job, "first", *requests).count() == 2
    answer = make_event(
        "sql",
        event_time=iso_timestamp(630),
        user_id="ann",
        message=make_sql_message("h"),
    )
    assert_rows_equal(
        run_and_read(spark, job, "second", answer).select("event_id"), [("too early",)]
    )

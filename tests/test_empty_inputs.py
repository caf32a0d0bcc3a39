"""Test that iterative, ML and stateful jobs handle the empty tables of a new installation."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.compare import assert_rows_equal
from votetrail.jobs import all_jobs

EMPTY_RESULT_JOBS = """
    apply_retention backfill_raw_logs capture_to_dataset compact_log_details complaint_topics
    conversation_threads failing_column_sets failure_clusters ingest_new_objects list_new_objects
    predict_negative_vote rater_adjusted_quality recommend_tuning_layer repair_raw_logs
    stream_negative_bursts upsert_daily_sentiment
"""
EXPECTED = {
    **dict.fromkeys(EMPTY_RESULT_JOBS.split(), []),
    "install_and_verify": [(None, 0, 0, 0, 0, 0, 0, False)],
    "lookback_sensitivity": [
        (minutes, 0, 0, None) for minutes in (1, 2, 5, 10, 30, 60)
    ],
    "recent_feedback_count": [(datetime(1970, 1, 1), 0)],
    "tenant_scorecard": [("all", None, None, 0, 0, 0, 0, 0)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    assert_rows_equal(all_jobs()[name](spark, empty_dir), EXPECTED[name])

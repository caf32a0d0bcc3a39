"""Tests for the tables that jobs persist in addition to the reports they return."""

from __future__ import annotations

from tests.compare import assert_matches_sql, assert_rows_equal, connect
from votetrail.jobs import health, get_reference_sql, upkeep
from votetrail.plans.datasets import RECORD_COLUMNS
from votetrail.sources.inputs import read_input
from votetrail.sources.table import StoredTable


def test_quarantine_and_findings_identify_invalid_lines(spark, awkward_dir, tmp_path):
    health.raw_log_count(spark, awkward_dir, str(tmp_path))
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    malformed_sql = f"""SELECT doc_id, source_file, json_document
                    FROM raw_logs ANTI JOIN ({get_reference_sql("landed_log")}) USING (doc_id)"""
    assert_matches_sql(quarantine_df, connect(awkward_dir), malformed_sql)

    summary_df = health.record_quality_checks(spark, awkward_dir, str(tmp_path))
    findings_df = StoredTable(spark, f"{tmp_path}/findings").read()
    failed_checks_df = summary_df.filter("n_failed > 0").drop("n_checked")
    assert_rows_equal(
        findings_df.groupBy("log_id", "check_name").count(), failed_checks_df.collect()
    )
    malformed_ids_df = findings_df.filter("check_name = 'malformed'").select("doc_id")
    assert_rows_equal(malformed_ids_df, quarantine_df.select("doc_id").collect())


def test_compaction_keeps_first_occurrences_in_one_file_per_date(
    spark, awkward_dir, tmp_path
):
    n_dates = upkeep.compact_log_details(spark, awkward_dir, str(tmp_path)).count()
    assert len(list(tmp_path.glob("log_by_date/*/*/event_date=*/*.parquet"))) == n_dates
    deduplicated_sql = f"""SELECT DISTINCT ON (json_document) doc_id, {", ".join(RECORD_COLUMNS)}
                 FROM ({get_reference_sql("landed_log")}) ORDER BY loaded_at, doc_id"""
    compacted_df = StoredTable(spark, f"{tmp_path}/log_by_date").read()
    assert_matches_sql(
        compacted_df.select("doc_id", *RECORD_COLUMNS),
        connect(awkward_dir),
        deduplicated_sql,
    )


def test_retention_leaves_retained_rows_unchanged(spark, awkward_dir, tmp_path):
    summary_df = upkeep.apply_retention(spark, awkward_dir, str(tmp_path))
    retained_df = StoredTable(spark, f"{tmp_path}/retained_log").read()
    assert retained_df.exceptAll(
        read_input(spark, awkward_dir, "service_log")
    ).isEmpty()
    assert_rows_equal(
        retained_df.groupBy("log_id").count(),
        summary_df.select("log_id", "n_kept").collect(),
    )

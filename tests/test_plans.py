"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from votetrail.jobs import datasets, delivery, health
from votetrail.operators.joins import (
    null_safe_join,
    build_key_filter,
    with_file_pruning,
    salted_join,
)
from votetrail.session import default_settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ONE_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "1g"}


@pytest.fixture
def plan_of(capsys, override):
    override({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_filter_on_log_details_parses_json_once(spark, awkward_dir, plan_of):
    votes_df = datasets.log_details(spark, awkward_dir).filter(
        "feedback = 'up' AND user_id = 'ann'"
    )
    assert (
        len(
            re.findall(
                r"tenantid,StringType,true\),StructField\(comp", plan_of(votes_df)
            )
        )
        == 1
    )


def test_dataset_uses_pruned_scans_and_equi_joins(spark, awkward_dir, plan_of):
    plan = plan_of(datasets.feedback_with_lsql(spark, awkward_dir))
    assert not re.search("from_json|Cartesian|NestedLoop|Python|SinglePartition", plan)
    assert "PushedFilters: [IsNotNull(feedback)]" in plan
    assert "ReadSchema: struct<ecid:string,event_time:timestamp_ntz>" in plan
    assert re.search(r"WindowGroupLimit \[feedback_ecid.*Partial", plan)


def test_asof_join_payload_excludes_sql_text(spark, awkward_dir, plan_of):
    plan = plan_of(datasets.feedback_with_lsql(spark, awkward_dir))
    payload_structs = re.findall(r"struct\((.*?)\) AS _row", plan)
    assert payload_structs and not any(
        "message" in fields for fields in payload_structs
    )


def test_sentiment_counts_prunes_sql_text_column(spark, sample_dir, plan_of):
    assert "message" not in plan_of(health.sentiment_counts(spark, sample_dir))


def test_gap_detection_prunes_json_document_column(spark, awkward_dir, plan_of):
    assert "json_document" not in plan_of(delivery.log_silence_gaps(spark, awkward_dir))


def test_aqe_splits_skewed_partition_in_lookup_join(spark, override, plan_of):
    override(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = null_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_salted_join_distributes_skewed_key_across_partitions(spark, override):
    override({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    small_df = spark.range(10).selectExpr("string(id div 100) AS key", "id AS vote")
    large_df = spark.range(60_000).selectExpr(
        "string(id div 100000) AS key", "id AS member"
    )
    joined_df = salted_join(small_df, large_df, ["key"], "left")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 200_000


def test_keys_are_broadcast_only_within_the_size_limit(spark, override, plan_of):
    override(NO_BROADCAST)
    df, keys_df = spark.range(1000), spark.range(100)
    assert "BroadcastHashJoin" in plan_of(build_key_filter(keys_df)(df))
    assert "Broadcast" not in plan_of(
        build_key_filter(keys_df, max_broadcast_bytes=1000)(df)
    )


@pytest.mark.parametrize(("max_files", "n_read"), [(2, 2), (1, 8)])
def test_lookup_prunes_files_only_within_the_file_limit(
    spark, tmp_path, max_files, n_read
):
    df = spark.range(80, numPartitions=8).selectExpr("md5(string(id)) AS key", "id")
    df.write.parquet(f"{tmp_path}/rows")
    expected_df = df.filter("id IN (3, 4, 71)")
    key_filter = with_file_pruning(
        build_key_filter(expected_df.select("key")), max_files
    )
    filtered_df = key_filter(spark.read.parquet(f"{tmp_path}/rows"))
    assert_rows_equal(filtered_df, expected_df.collect())
    with default_settings(spark, ONE_FILE_PER_TASK):
        assert filtered_df.select("id").rdd.getNumPartitions() == n_read

from __future__ import annotations

import inspect

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_matches_sql
from votetrail.llm import jobs, plain_sql

TABLES = ("documents", "labels", "embeddings")
JOBS = [job for job in vars(jobs).values() if inspect.getmodule(job) is jobs]


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_job_returns_no_rows_for_empty_tables(spark, sample_dir, tmp_path, job):
    for table_name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table_name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.nearest_vectors, plain_sql.NEAREST_VECTORS),
        (jobs.rule_verdicts, plain_sql.RULE_VERDICTS),
    ],
    ids=["nearest_vectors", "rule_verdicts"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    connection = duckdb.connect()
    for table_name in TABLES:
        connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
            table_name
        )
    assert_matches_sql(job(spark, sample_dir), connection, statement)

from __future__ import annotations

import gzip
import inspect
import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest

from tests.builders import (
    make_ecid,
    make_event,
    make_log_line,
    make_sql_message,
    iso_timestamp,
    write_tables,
)
from tests.compare import assert_rows_equal
from votetrail.cli import main
from votetrail.jobs import all_jobs
from votetrail.reports import REPORTS
from votetrail.streaming.runner import get_running_job


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(all_jobs())


def test_run_writes_job_output(spark, empty_dir, tmp_path):
    main(
        ["run", "raw_log_count", "--data", empty_dir, "--output", f"{tmp_path}/result"]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), [(0, 0, 0)])


def test_install_then_ingest_then_query(spark, tmp_path, capsys):
    logs_dir = tmp_path / "logs"
    logs_dir.mkdir()
    (logs_dir / "a.log").write_text(
        make_log_line(event_time=iso_timestamp(5), user_id="ann", feedback="negative")
    )
    path_args = ["--source", f"{logs_dir}/", "--store", f"{tmp_path}/store"]
    main(["install", *path_args])
    assert "n_feedback  | 1" in capsys.readouterr().out

    late_line = make_log_line(
        event_time=iso_timestamp(1),
        user_id="ann",
        message=make_sql_message("late_hash"),
    )
    (logs_dir / "b.log").write_bytes(gzip.compress(late_line.encode()))
    main(["ingest", "--once", *path_args])
    query_args = ["sql", *path_args[2:], "SELECT lsql_hash FROM feedback_with_lsql"]
    paths_before = set(tmp_path.rglob("*"))
    main(query_args)
    assert (
        "late_hash" not in capsys.readouterr().out
        and set(tmp_path.rglob("*")) == paths_before
    )
    main(["refresh", "--once", *path_args[2:]])
    main(["compact", *path_args[2:]])
    main(query_args)
    assert "late_hash" in capsys.readouterr().out
    main(["obsolete", *path_args[2:]])
    obsolete_dirs = capsys.readouterr().out.splitlines()
    assert sum("/raw_logs/commit=" in path for path in obsolete_dirs) == 2
    assert all(Path(path).is_dir() for path in obsolete_dirs)


def test_record_path_overrides_persist_in_store(spark, tmp_path):
    logs_dir = tmp_path / "logs"
    logs_dir.mkdir()
    path_args = ["--source", f"{logs_dir}/", "--store", f"{tmp_path}/store"]
    (logs_dir / "a").write_text(
        '{"host": {"tenant": "old"}, "cloud": {"tenantid": "unused"}}'
    )
    main(["install", *path_args, "--path", "tenant_id=host.tenant"])
    (logs_dir / "b").write_text('{"host": {"tenant": "new"}}')
    main(["install", *path_args])
    main(
        [
            "sql",
            *path_args[2:],
            "--output",
            f"{tmp_path}/out",
            "SELECT tenant_id FROM log_details",
        ]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), [("old",), ("new",)])


def test_streaming_capture_feeds_published_drill_down_report(spark, tmp_path):
    events = [
        make_event("asked", ecid=make_ecid("r"), event_time=iso_timestamp(0)),
        make_event(
            "answered",
            ecid=make_ecid("r", 1),
            event_time=iso_timestamp(1),
            message=make_sql_message("h"),
        ),
        make_event("voted", ecid="v", parent_ecid=make_ecid("r"), feedback="negative"),
    ]
    log_source = {
        "log_id": 1,
        "category": "diagnostic",
        "is_enabled": True,
        "object_prefix": "a/",
    }
    data_dir = write_tables(
        tmp_path / "data", service_log=events, log_sources=[log_source]
    )
    store_args = ["--store", f"{tmp_path}/store"]
    capture_args = [
        "capture",
        *store_args,
        "--data",
        data_dir,
        "--archive",
        f"{tmp_path}/logs",
        "--every",
        "0.2",
    ]
    with ThreadPoolExecutor() as pool:
        capture_future = pool.submit(main, capture_args)
        while not (job := get_running_job(spark, f"{tmp_path}/store/outbox")):
            assert not wait(
                [capture_future], timeout=0.1
            ).done, capture_future.exception()
        try:
            job.processAllAvailable()
            assert not capture_future.done()
        finally:
            job.stop()
    main(["ingest", "--once", "--source", f"{tmp_path}/logs/", *store_args])
    main(["publish", *store_args, "--reports", "trace_negative_feedback"])
    statement = "SELECT step, next_message FROM trace_negative_feedback"
    main(["sql", *store_args, "--output", f"{tmp_path}/out", statement])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), [(1, make_sql_message("h")), (2, None)]
    )


def test_install_starts_its_own_spark_session(tmp_path):
    (tmp_path / "logs").mkdir()
    path_args = ["--source", f"{tmp_path}/logs/", "--store", f"{tmp_path}/store"]
    result = subprocess.run(
        [sys.executable, "-m", "votetrail", "install", *path_args],
        cwd=Path(__file__).parents[1],
        env={
            **os.environ,
            "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell",
        },
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert "n_documents | 0" in result.stdout, result.stderr


def test_publish_rejects_uninitialized_store(spark, tmp_path):
    with pytest.raises(SystemExit, match="run install first"):
        main(["publish", "--store", f"{tmp_path}/mistyped"])
    assert not list(tmp_path.iterdir())


def test_republished_reports_reflect_new_data_and_are_queryable_by_name(
    spark, awkward_dir, tmp_path
):
    logs_dir = tmp_path / "logs"
    logs_dir.mkdir()
    store_args = ["--store", f"{tmp_path}/store"]
    for name in ("first", "second"):
        (logs_dir / name).write_text(
            make_log_line(ecid=name, feedback="negative", datamodel_name="SHOP")
        )
        main(["ingest", "--once", "--source", f"{logs_dir}/", *store_args])
        main(
            [
                "publish",
                *store_args,
                "--data",
                awkward_dir,
                "--reports",
                "model_name_variants",
            ]
        )
    statement = (
        "SELECT datamodel_name, listed_name, n_negative FROM model_name_variants"
    )
    main(["sql", *store_args, "--output", f"{tmp_path}/result", statement])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), [("SHOP", "Shop", 2)])


def test_each_report_has_a_job_and_inputs_matching_its_signature():
    for name, (plan, inputs) in REPORTS.items():
        assert plan.__name__ == name and {name, f"publish_{name}"} & all_jobs().keys()
        bound_args = inspect.signature(plan).bind(*inputs).arguments
        assert all(
            (table == "records") == (param == "records")
            for param, table in bound_args.items()
        )


def test_publish_rejects_report_with_missing_input_tables(capsys):
    with pytest.raises(SystemExit):
        main(["publish", "--store", "store", "--reports", "synonym_gaps"])
    assert "also read model_terms" in capsys.readouterr().err


def test_install_rejects_source_without_trailing_slash(capsys):
    with pytest.raises(SystemExit):
        main(["install", "--source", "logs", "--store", "store"])
    assert "must end with a slash" in capsys.readouterr().err

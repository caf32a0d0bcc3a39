"""Feedback analytics for SQL-writing assistants, on Spark."""

from __future__ import annotations

import argparse
import inspect
import re
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from votetrail.functions.times import timestamp
from votetrail.jobs import all_jobs
from votetrail.plans.charts import WORKBOOK
from votetrail.plans.datasets import RECORD_PATHS
from votetrail.reports import REPORTS, STORE_TABLES, publish_reports, register_reports
from votetrail.session import get_session
from votetrail.sources.bucket import Bucket
from votetrail.sources.filesystem import Folder
from votetrail.sources.inputs import read_input, stream_input
from votetrail.sources.raw_table import RawTable
from votetrail.sources.table import StoredTable
from votetrail.streaming import ingest
from votetrail.streaming.archive import Archiver
from votetrail.streaming.feedback import FeedbackStore, refresh_continuously


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _cmd_run and args.work_dir and not _writes_tables(args.job):
        parser.error(f"{args.job} writes no tables, so it takes no --work-dir")
    if (
        args.command is _cmd_publish
        and not args.data
        and (required_tables := _get_input_tables(args.reports))
    ):
        parser.error(
            f"give --data: these reports also read {' and '.join(required_tables)}"
        )
    args.command(args)
    return 0


def _cmd_list(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _cmd_run(args: argparse.Namespace) -> None:
    options = {"work_dir": args.work_dir} if args.work_dir else {}
    _write_or_show(all_jobs()[args.job](get_session(), args.data, **options), args)


def _cmd_install(args: argparse.Namespace) -> None:
    raw = _open_raw_table(args)
    ingest.ingest_once(Bucket(raw.spark, args.source), raw)
    _get_refreshed_store(args).register_views()
    now = timestamp(datetime.now(timezone.utc).replace(tzinfo=None))
    ingest.verify_datasets(raw, now).show(truncate=False, vertical=True)


def _cmd_capture(args: argparse.Namespace) -> None:
    spark = get_session()
    log_sources_df = read_input(spark, args.data, "log_sources")
    archiver = Archiver(
        Bucket(spark, args.archive).create(), log_sources_df, f"{args.store}/outbox"
    )
    events_df = stream_input(spark, args.data, "service_log")
    if args.once:
        archiver.run_once(events_df)
    else:
        archiver.start(events_df, timedelta(seconds=args.every)).awaitTermination()


def _cmd_ingest(args: argparse.Namespace) -> None:
    raw = _open_raw_table(args)
    bucket = Bucket(raw.spark, args.source)
    if args.once:
        ingest.ingest_once(bucket, raw)
    else:
        ingest.ingest_continuously(
            bucket, raw, timedelta(seconds=args.every)
        ).awaitTermination()


def _cmd_refresh(args: argparse.Namespace) -> None:
    store = _get_refreshed_store(args)
    if not args.once:
        trigger_interval = timedelta(seconds=args.every)
        refresh_continuously(
            _open_raw_table(args), store, trigger_interval
        ).awaitTermination()


def _cmd_publish(args: argparse.Namespace) -> None:
    inputs = {
        name: read_input(get_session(), args.data, name)
        for name in _get_input_tables(args.reports)
    }
    publish_reports(
        _get_refreshed_store(args), f"{args.store}/reports", args.reports, inputs
    )


def _cmd_sql(args: argparse.Namespace) -> None:
    spark = get_session()
    store = FeedbackStore(spark, f"{args.store}/feedback")
    if not store.dataset.commits():
        raise SystemExit(
            f"nothing is published at {args.store}; run install or refresh first"
        )
    store.register_views()
    register_reports(spark, f"{args.store}/reports")
    _write_or_show(spark.sql(args.statement), args)


def _cmd_compact(args: argparse.Namespace) -> None:
    # Refresh first so the store no longer depends on the raw commits that compaction merges.
    store = _get_refreshed_store(args)
    raw = _open_raw_table(args)
    for component in (store, raw, raw.loaded_objects):
        component.compact()


def _cmd_obsolete(args: argparse.Namespace) -> None:
    raw = _open_raw_table(args)
    report_names = Folder(raw.spark, f"{args.store}/reports").names()
    other_tables = ["outbox", *(f"reports/{name}" for name in report_names)]
    components = [
        FeedbackStore(raw.spark, f"{args.store}/feedback"),
        raw,
        raw.loaded_objects,
    ]
    for component in components + [
        StoredTable(raw.spark, f"{args.store}/{name}") for name in other_tables
    ]:
        for folder in component.obsolete_folders():
            print(folder)


def _get_refreshed_store(args: argparse.Namespace) -> FeedbackStore:
    raw = _open_raw_table(args)
    if not Folder(raw.spark, raw.path).has("."):
        raise SystemExit(f"there is no store at {args.store}; run install first")
    store = FeedbackStore(raw.spark, f"{args.store}/feedback", paths=dict(args.path))
    store.catch_up(raw)
    return store


def _get_input_tables(report_names: Sequence[str]) -> list[str]:
    return sorted(
        {table for name in report_names for table in REPORTS[name].tables}
        - {*STORE_TABLES}
    )


def _open_raw_table(args: argparse.Namespace) -> RawTable:
    return RawTable(get_session(), f"{args.store}/raw_logs")


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _writes_tables(job_name: str) -> bool:
    return "work_dir" in inspect.signature(all_jobs()[job_name]).parameters


def _validate_source_location(text: str) -> str:
    if not text.endswith("/"):
        raise argparse.ArgumentTypeError("the source location must end with a slash")
    return text


def _parse_record_path(text: str) -> tuple[str, str]:
    column, _, path = text.partition("=")
    if column not in RECORD_PATHS or not re.fullmatch(r"[\w@$-]+(\.[\w@$-]+)*", path):
        valid_columns = ", ".join(RECORD_PATHS)
        raise argparse.ArgumentTypeError(
            f"give COLUMN=key.key, where COLUMN is one of: {valid_columns}"
        )
    return column, path


def _build_parser() -> argparse.ArgumentParser:
    source_opts = argparse.ArgumentParser(add_help=False)
    source_opts.add_argument(
        "--source",
        required=True,
        type=_validate_source_location,
        help="log file folder",
    )
    store_opts = argparse.ArgumentParser(add_help=False)
    store_opts.add_argument(
        "--store", required=True, help="folder of the stored tables"
    )
    path_opts = argparse.ArgumentParser(add_help=False)
    path_opts.add_argument(
        "--path",
        action="append",
        default=[],
        type=_parse_record_path,
        metavar="COLUMN=key.key",
        help="where a column lies in a JSON record; the store keeps the setting",
    )
    trigger_opts = argparse.ArgumentParser(add_help=False)
    trigger_opts.add_argument(
        "--every", type=float, default=60, help="seconds between runs"
    )
    trigger_opts.add_argument(
        "--once", action="store_true", help="work off what is new, then end"
    )
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="new folder to write the result to, instead of showing it"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(prog="votetrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _cmd_list, "list the jobs")
    run_parser = add_command(
        "run", _cmd_run, "run a job over a folder of input tables", output_opts
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--work-dir", help="folder in which the job keeps its tables and progress"
    )
    add_command(
        "install",
        _cmd_install,
        "backfill a store from log files and check it",
        source_opts,
        store_opts,
        path_opts,
    )
    capture_parser = add_command(
        "capture",
        _cmd_capture,
        "keep archiving the service log as files",
        store_opts,
        trigger_opts,
    )
    capture_parser.add_argument(
        "--data", required=True, help="folder of service_log and log_sources"
    )
    capture_parser.add_argument(
        "--archive", required=True, help="folder to write the log files to"
    )
    add_command(
        "ingest",
        _cmd_ingest,
        "keep landing new log files in a store",
        source_opts,
        store_opts,
        trigger_opts,
    )
    add_command(
        "refresh",
        _cmd_refresh,
        "keep a store's datasets up to date",
        store_opts,
        path_opts,
        trigger_opts,
    )
    publish_parser = add_command(
        "publish",
        _cmd_publish,
        "refresh a store and replace its reports",
        store_opts,
        path_opts,
    )
    publish_parser.add_argument(
        "--reports",
        nargs="+",
        choices=REPORTS,
        default=list(WORKBOOK),
        metavar="REPORT",
        help="the workbook's four charts by default; any of: %(choices)s",
    )
    publish_parser.add_argument(
        "--data", help="folder of model_terms and model_releases, if needed"
    )
    sql_parser = add_command(
        "sql",
        _cmd_sql,
        "query a store's datasets and reports, read-only",
        store_opts,
        output_opts,
    )
    sql_parser.add_argument("statement")
    add_command(
        "compact", _cmd_compact, "merge a stopped store's small writes", store_opts
    ).set_defaults(path=[])
    add_command(
        "obsolete",
        _cmd_obsolete,
        "list the folders that a store no longer needs",
        store_opts,
    )
    return parser

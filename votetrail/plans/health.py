"""Freshness and data quality checks for the raw log and the vote dataset."""

from __future__ import annotations

import json
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.functions.columns import digest, all_not_null
from votetrail.functions.json import is_json_object, skeleton
from votetrail.functions.lsql import extract_lsql_hash, is_lsql_cut
from votetrail.functions.records import family, is_sql_line, is_vote
from votetrail.functions.sentiment import (
    NEGATIVE,
    SENTIMENTS,
    UNKNOWN,
    sentiment,
    sentiment_rule,
)
from votetrail.functions.times import interval
from votetrail.plans.datasets import RECORD_COLUMNS, classified_votes, parse_records

FRESHNESS_WINDOW = timedelta(hours=1)


def _is_recent(as_of: Column, window: timedelta) -> Column:
    return F.col("feedback_time") > as_of - interval(window)


def recent_feedback_count(
    dataset: DataFrame, as_of: Column, window: timedelta = FRESHNESS_WINDOW
) -> DataFrame:
    """Count the votes newer than ``as_of - window``. ``as_of`` must be a timestamp literal."""
    n_recent = F.count_if(_is_recent(as_of, window)).alias("n_recent")
    return dataset.agg(as_of.alias("as_of"), n_recent)


def sentiment_counts(dataset: DataFrame) -> DataFrame:
    """Count votes per sentiment. An ``unknown`` row indicates unrecognized feedback values."""
    return dataset.groupBy("feedback_category").agg(F.count("*").alias("n_feedback"))


def build_install_report(
    raw: DataFrame, records: DataFrame, dataset: DataFrame, as_of: Column
) -> DataFrame:
    """Build a single-row health report for a new install. ``raw`` must include ``is_valid``.

    The ``feedback_analysis`` row count is derived from the record counts per ECID family, which
    avoids running the join just to count its output.
    """
    members = records.filter(all_not_null("ecid")).select(
        family("ecid").alias("family"), F.lit(False)
    )
    members = members.union(
        records.filter(is_vote()).select(family("parent_ecid"), F.lit(True))
    )
    n_pairs = F.expr(
        "count_if(is_vote) * greatest(count_if(NOT is_vote), 1) AS n_pairs"
    )
    pair_counts = members.toDF("family", "is_vote").groupBy("family").agg(n_pairs)
    metrics = (
        raw.selectExpr(
            "count_if(is_valid) AS n_documents", "count_if(NOT is_valid) AS n_rejected"
        )
        .unionByName(
            pair_counts.selectExpr("sum(n_pairs) AS n_analysis"),
            allowMissingColumns=True,
        )
        .unionByName(
            dataset.agg(
                F.count("*").alias("n_feedback"),
                F.count_if(_is_recent(as_of, FRESHNESS_WINDOW)).alias("n_recent"),
                F.count_if(F.col("feedback_category") == UNKNOWN).alias("n_unknown"),
            ),
            allowMissingColumns=True,
        )
    )
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics.columns)
    report = metrics.agg(as_of.alias("as_of"), *totals)
    return report.withColumn("healthy", F.expr("n_recent > 0 AND n_unknown = 0"))


def count_rows_per_user(
    details: DataFrame, analysis: DataFrame, dataset: DataFrame
) -> DataFrame:
    """Return each user's row counts in the three datasets and their latest event time."""
    sources = {"n_records": details, "n_analysis": analysis, "n_feedback": dataset}
    tagged = (df.withColumn("counted_as", F.lit(name)) for name, df in sources.items())
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    counts = (F.count_if(F.col("counted_as") == name).alias(name) for name in sources)
    return combined.groupBy("user_id").agg(
        *counts, F.max("event_time").alias("last_event_time")
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the lines that are not a single JSON object, with their ID and source file."""
    malformed = raw.filter(~is_json_object("json_document"))
    return malformed.select("doc_id", "source_file", "json_document")


def raw_log_count(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count total and distinct valid documents and :func:`rejected_lines` without re-parsing."""

    def count_lines(lines: DataFrame, sign: int) -> DataFrame:
        n_distinct = F.count_distinct(digest("json_document")).alias("n_texts")
        return lines.agg(
            F.lit(sign).alias("sign"), F.count("*").alias("n_lines"), n_distinct
        )

    signed_counts = count_lines(raw, 1).unionByName(count_lines(rejected, -1))
    return signed_counts.selectExpr(
        "sum(sign * n_lines) AS n_documents",
        "sum(n_lines) FILTER (WHERE sign < 0) AS n_rejected",
        "sum(sign * n_texts) AS n_distinct_documents",
    )


def check_records(raw: DataFrame) -> DataFrame:
    """Run the data quality checks on each raw line.

    Returns ``doc_id``, ``log_id`` and one column per check, which is true if the check fails and
    null if it does not apply.
    """
    columns = [
        "event_time",
        "ecid",
        "parent_ecid",
        "user_id",
        "feedback",
        "feedback_category",
    ]
    is_record = F.col("is_record")
    vote = is_record & is_vote()
    sql_line = is_record & is_sql_line()
    checks = {
        "malformed": (F.lit(True), ~is_record),
        "no_time": (is_record, F.isnull("event_time")),
        "vote_no_id": (vote, F.isnull("ecid")),
        "vote_no_user": (vote, F.isnull("user_id")),
        "vote_no_parent": (vote, F.isnull("parent_ecid")),
        "negative_no_reason": (
            vote & (sentiment() == NEGATIVE),
            F.isnull("feedback_category"),
        ),
        "sql_no_user": (sql_line, F.isnull("user_id")),
        "sql_no_hash": (sql_line, F.isnull(extract_lsql_hash("message"))),
        "sql_cut": (sql_line, is_lsql_cut("message")),
    }
    results = (
        F.when(applies, fails).alias(name) for name, (applies, fails) in checks.items()
    )
    return parse_records(raw, [*columns, "message"]).select(
        "doc_id", "log_id", *results
    )


def _unpivot_checks(check_results: DataFrame) -> DataFrame:
    return check_results.unpivot(["doc_id", "log_id"], None, "check_name", "failed")


def quality_findings(check_results: DataFrame) -> DataFrame:
    """Return one row per line and failed check in the output of :func:`check_records`."""
    return _unpivot_checks(check_results).filter("failed").drop("failed")


def quality_summary(check_results: DataFrame) -> DataFrame:
    """Count checked and failed lines per log and check in the output of :func:`check_records`."""
    return (
        _unpivot_checks(check_results)
        .groupBy("log_id", "check_name")
        .agg(
            F.count("failed").alias("n_checked"), F.count_if("failed").alias("n_failed")
        )
    )


def profile_json_paths(raw: DataFrame) -> DataFrame:
    """List each JSON path and type in the raw table with its first and last load times.

    Documents are first grouped by their JSON skeleton, so each structure is traversed only once.
    """
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "number",
    }

    @F.udf("array<struct<json_path: string, json_type: string>>", useArrow=True)
    def extract_typed_paths(text: str) -> list[tuple[str, str]]:
        paths, stack = set(), [("$", json.loads(text))]
        while stack:
            path, value = stack.pop()
            paths.add(
                (
                    path.encode(errors="replace").decode(),
                    type_names.get(type(value), "null"),
                )
            )
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", member) for key, member in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", element) for element in value]
        return sorted(paths - {("$", "object")})

    structures = (
        raw.filter(is_json_object("json_document"))
        .groupBy(skeleton("json_document").alias("skeleton"))
        .agg(
            F.count("*").alias("n_documents"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
    )
    return (
        structures.select("*", F.inline(extract_typed_paths("skeleton")))
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("n_documents").alias("n_documents"),
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
        )
    )


def sentiment_rule_audit(records: DataFrame) -> DataFrame:
    """List each distinct raw feedback value and reason with its matching rule and sentiment."""
    value_counts = (
        records.filter(is_vote())
        .groupBy("feedback", "feedback_category")
        .agg(
            F.count("*").alias("n_votes"), F.count_distinct("user_id").alias("n_users")
        )
    )
    return value_counts.select(
        "feedback",
        F.col("feedback_category").alias("feedback_reason"),
        sentiment_rule().alias("rule_number"),
        sentiment().alias("sentiment"),
        "n_votes",
        "n_users",
    )


def collapsed_votes_audit(records: DataFrame) -> DataFrame:
    """List the vote IDs that the dataset deduplicates, with the cause of the duplication."""
    versions = (
        records.filter(is_vote())
        .groupBy(*RECORD_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    n_sentiments = sum(
        F.bool_or(F.col("sentiment") == label).cast("bigint") for label in SENTIMENTS
    )
    cause = (
        F.when(F.isnull("feedback_ecid"), "missing_id")
        .when(F.count("*") == 1, "redelivered")
        .otherwise("changed")
    )
    return (
        versions.withColumns({"sentiment": sentiment(), "feedback_ecid": F.col("ecid")})
        .groupBy("feedback_ecid")
        .agg(
            F.sum("copies").alias("n_records"),
            F.count_distinct("user_id").alias("n_users"),
            n_sentiments.alias("n_sentiments"),
            cause.alias("cause"),
        )
        .filter("n_records > 1")
    )


def stale_votes(dataset: DataFrame, records: DataFrame) -> DataFrame:
    """Return the dataset rows whose user later changed the vote to a different sentiment.

    Deduplication keeps the vote with the latest SQL, so the dataset misses changes made after the
    lookback window.
    """
    join_keys = ["feedback_ecid", "user_id"]
    latest_vote = F.max(F.struct("feedback_time", "feedback_category"))
    latest_votes = (
        classified_votes(records)
        .groupBy(*join_keys)
        .agg(
            latest_vote["feedback_category"].alias("latest_category"),
            latest_vote["feedback_time"].alias("latest_time"),
        )
    )
    dataset_votes = dataset.select(
        *join_keys, "datamodel_name", "feedback_category", "feedback_time"
    )
    joined = dataset_votes.join(latest_votes, join_keys)
    return joined.filter(
        "latest_time > feedback_time AND latest_category != feedback_category"
    )

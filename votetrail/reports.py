"""Publish reports from a single snapshot of the stored records and votes, without parsing JSON."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from votetrail.plans import (
    charts,
    health,
    intents,
    layers,
    learning,
    matching,
    patterns,
    prompts,
    releases,
    usage,
    vocabulary,
)
from votetrail.plans.datasets import truncate_lsql
from votetrail.sources.filesystem import Folder
from votetrail.sources.scratch import materialize, scratch_scope
from votetrail.sources.table import StoredTable
from votetrail.streaming.feedback import FeedbackStore

STORE_TABLES = ("votes", "votes_with_whole_sql", "records")

_VOTES, _WHOLE_SQL, _RECORDS = ((name,) for name in STORE_TABLES)
_TERMS = ("model_terms",)
_RELEASES = ("model_releases",)


class Report(NamedTuple):
    """A report's plan function and the names of its tables (``STORE_TABLES`` or input tables)."""

    plan: Callable[..., DataFrame]
    tables: tuple[str, ...] = _VOTES


DRILL_DOWN = ("tuning_evidence", "trace_negative_feedback")

REPORTS = {
    "sentiment_counts": Report(health.sentiment_counts),
    "sentiment_trend": Report(charts.sentiment_trend),
    "top_negative_patterns": Report(charts.top_negative_patterns),
    "feedback_by_datamodel": Report(charts.feedback_by_datamodel),
    "elapsed_vs_satisfaction": Report(charts.elapsed_vs_satisfaction),
    "feedback_cube": Report(charts.feedback_cube),
    "rolling_satisfaction": Report(charts.rolling_satisfaction),
    "negative_spike_alerts": Report(charts.negative_spike_alerts),
    "negative_reasons_by_model": Report(charts.negative_reasons_by_model),
    "approx_elapsed_quantiles": Report(charts.approx_elapsed_quantiles),
    "worst_patterns_by_model": Report(patterns.worst_patterns_by_model),
    "lsql_shapes": Report(patterns.lsql_shapes),
    "lsql_column_feedback": Report(patterns.lsql_column_feedback),
    "failing_column_sets": Report(patterns.failing_column_sets),
    "failure_clusters": Report(patterns.failure_clusters),
    "rater_adjusted_quality": Report(patterns.rater_adjusted_quality),
    "failing_prompts": Report(prompts.failing_prompts),
    "unstable_prompts": Report(prompts.unstable_prompts),
    "trusted_answers": Report(prompts.trusted_answers, _WHOLE_SQL),
    "similar_liked_prompts": Report(prompts.similar_liked_prompts),
    "review_sample": Report(prompts.review_sample),
    "complaint_topics": Report(learning.complaint_topics),
    "synonym_gaps": Report(vocabulary.synonym_gaps, _VOTES + _TERMS),
    "suggest_synonyms": Report(vocabulary.suggest_synonyms, _VOTES + _TERMS),
    "ambiguous_synonyms": Report(vocabulary.ambiguous_synonyms, _VOTES + _TERMS),
    "model_name_variants": Report(vocabulary.model_name_variants, _VOTES + _TERMS),
    "prompt_intent_clusters": Report(
        intents.prompt_intent_clusters, _WHOLE_SQL + _TERMS
    ),
    "recommend_tuning_layer": Report(
        layers.recommend_tuning_layer, _WHOLE_SQL + _TERMS + _RELEASES
    ),
    "release_impact": Report(releases.release_impact, _VOTES + _RELEASES),
    "release_regressions": Report(releases.release_regressions, _VOTES + _RELEASES),
    "tuning_evidence": Report(matching.tuning_evidence, _VOTES + _RECORDS),
    "missing_sql_causes": Report(matching.missing_sql_causes, _VOTES + _RECORDS),
    "trace_negative_feedback": Report(matching.trace_negative_feedback, _RECORDS),
    "messages_behind_votes": Report(matching.messages_behind_votes, _RECORDS),
    "vote_sql_candidates": Report(matching.vote_sql_candidates, _RECORDS),
    "id_vs_time_match": Report(matching.id_vs_time_match, _RECORDS),
    "lookback_sensitivity": Report(matching.lookback_sensitivity, _RECORDS),
    "shared_user_ids": Report(matching.shared_user_ids, _RECORDS),
    "requests_with_lsql": Report(matching.requests_with_lsql, _RECORDS),
    "sentiment_rule_audit": Report(health.sentiment_rule_audit, _RECORDS),
    "collapsed_votes_audit": Report(health.collapsed_votes_audit, _RECORDS),
    "stale_votes": Report(health.stale_votes, _VOTES + _RECORDS),
    "pattern_exposure": Report(patterns.pattern_exposure, _VOTES + _RECORDS),
    "request_funnel": Report(usage.request_funnel, _RECORDS),
    "sql_generation_latency": Report(usage.sql_generation_latency, _RECORDS),
    "user_sessions": Report(usage.user_sessions, _RECORDS),
    "retry_after_negative": Report(usage.retry_after_negative, _VOTES + _RECORDS),
    "user_retention_cohorts": Report(usage.user_retention_cohorts, _VOTES + _RECORDS),
    "tenant_scorecard": Report(usage.tenant_scorecard, _RECORDS),
    "conversation_threads": Report(usage.conversation_threads, _RECORDS),
    "column_coverage": Report(vocabulary.column_coverage, _RECORDS + _TERMS),
}


def publish_reports(
    store: FeedbackStore,
    path: str,
    report_names: Iterable[str],
    inputs: Mapping[str, DataFrame] | None = None,
) -> None:
    """Compute each report from the store and ``inputs`` and overwrite its table under ``path``.

    Each table is replaced atomically when its report finishes, so readers never see partial output.
    """
    with scratch_scope():
        votes = materialize(store.read(whole_sql=True))
        store_tables = zip(
            STORE_TABLES, (truncate_lsql(votes), votes, store.read_records())
        )
        tables = {**dict(store_tables), **(inputs or {})}
        for name in report_names:
            plan, required_tables = REPORTS[name]
            with scratch_scope():
                report_df = plan(*(tables[table] for table in required_tables))
                StoredTable(votes.sparkSession, f"{path}/{name}").replace(report_df)


def register_reports(spark: SparkSession, path: str) -> None:
    """Register each report published under ``path`` as a temporary view with the same name."""
    for name in Folder(spark, path).names():
        table = StoredTable(spark, f"{path}/{name}")
        if table.commits():
            table.read().createOrReplaceTempView(name)

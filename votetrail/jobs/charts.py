"""Jobs that compute chart data for the tuning workbook."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.jobs.common import read_dataset, read_votes, resolve_work_dir
from votetrail.plans import charts
from votetrail.sources.scratch import materialize
from votetrail.sources.table import StoredTable


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vote counts and satisfaction rate per day."""
    return charts.sentiment_trend(read_votes(spark, data_dir))


def top_negative_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten SQL patterns with the most negative votes."""
    return charts.top_negative_patterns(read_dataset(spark, data_dir))


def feedback_by_datamodel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vote counts and satisfaction rate per data model."""
    return charts.feedback_by_datamodel(read_votes(spark, data_dir))


def elapsed_vs_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vote counts and satisfaction rate by elapsed time from request to vote."""
    return charts.elapsed_vs_satisfaction(read_votes(spark, data_dir))


def tuning_workbook(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the four starter chart tables from one dataset snapshot and return their union."""
    work_dir = resolve_work_dir(spark, work_dir)
    dataset = materialize(read_dataset(spark, data_dir).drop("feedback_ecid"))
    dataset.createOrReplaceTempView("feedback_with_lsql")
    chart_dfs = []
    for name, build_chart in charts.WORKBOOK.items():
        chart = build_chart(dataset)
        table = StoredTable(spark, f"{work_dir}/workbook/{name}")
        table.replace(chart)
        dimension = F.col(chart.columns[0])
        label = (
            dimension.cast("date") if name == "sentiment_trend" else dimension
        ).cast("string")
        chart_dfs.append(
            table.read().withColumns({"chart": F.lit(name), "label": label})
        )
    rows = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), chart_dfs
    )
    return rows.select(
        "chart", "label", "n_feedback", "n_negative", "satisfaction_rate"
    )


def feedback_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of vote counts over week, data model and reason."""
    return charts.feedback_cube(read_votes(spark, data_dir))


def rolling_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each data model's rolling seven-day satisfaction rate with the prior seven days."""
    return charts.rolling_satisfaction(read_votes(spark, data_dir))


def negative_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily spikes in a data model's negative votes against a trailing two-week baseline."""
    return charts.negative_spike_alerts(read_votes(spark, data_dir))


def negative_reasons_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the reasons for negative votes within each data model."""
    return charts.negative_reasons_by_model(read_votes(spark, data_dir))


def approx_elapsed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time from request to vote per data model and sentiment."""
    return charts.approx_elapsed_quantiles(read_votes(spark, data_dir))

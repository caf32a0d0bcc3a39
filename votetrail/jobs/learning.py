"""Machine learning jobs that train on historical votes."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from votetrail.jobs.common import read_dataset, resolve_work_dir
from votetrail.plans import learning
from votetrail.sources.inputs import read_input

# Models are trained on votes before this cutoff; later votes are held out and scored.
DEFAULT_CUTOFF = datetime(2025, 3, 24)


def predict_negative_vote(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Score each held-out answer's risk of a negative vote to prioritize answers for review."""
    terms = read_input(spark, data_dir, "model_terms")
    model_path = f"{resolve_work_dir(spark, work_dir)}/risk_models/{cutoff:%Y%m%d}-{uuid4().hex[:12]}"
    return learning.predict_negative_vote(
        read_dataset(spark, data_dir), terms, cutoff, model_path
    )


def infer_missing_reasons(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict missing reason codes for negative votes from their comments."""
    return learning.infer_missing_reasons(read_dataset(spark, data_dir), cutoff)


def complaint_topics(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster the comments on negative votes into topics without using their reason codes."""
    return learning.complaint_topics(read_dataset(spark, data_dir), seed=seed)

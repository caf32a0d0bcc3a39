"""Reports that help data model authors decide what to tune and measure the effect of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votetrail.jobs.common import read_dataset, read_sql_records
from votetrail.plans import intents, layers, prompts, releases, vocabulary
from votetrail.sources.inputs import read_input


def failing_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List downvoted prompts per data model, grouped by normalized text."""
    return prompts.failing_prompts(read_dataset(spark, data_dir))


def unstable_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prompts that generate inconsistent SQL, with their best- and worst-rated variants."""
    return prompts.unstable_prompts(read_dataset(spark, data_dir))


def trusted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prompt/SQL pairs upvoted by multiple users and never downvoted, for regression tests."""
    return prompts.trusted_answers(read_dataset(spark, data_dir, whole_sql=True))


def similar_liked_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each downvoted prompt to an upvoted prompt with similar wording."""
    return prompts.similar_liked_prompts(read_dataset(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible stratified sample of five downvotes per data model and reason."""
    return prompts.review_sample(read_dataset(spark, data_dir), seed=seed)


def synonym_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prompt words that are missing from the data model and associated with downvotes."""
    terms = read_input(spark, data_dir, "model_terms")
    return vocabulary.synonym_gaps(read_dataset(spark, data_dir), terms)


def suggest_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a column for each unknown word, based on upvoted answers to prompts containing it."""
    terms = read_input(spark, data_dir, "model_terms")
    return vocabulary.suggest_synonyms(read_dataset(spark, data_dir), terms)


def ambiguous_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phrases that map to multiple columns of a model, with feedback on prompts using them."""
    terms = read_input(spark, data_dir, "model_terms")
    return vocabulary.ambiguous_synonyms(read_dataset(spark, data_dir), terms)


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns that are unused, lack synonyms, or are used but not listed in the model."""
    records = read_sql_records(spark, data_dir, ["message", "event_time"])
    return vocabulary.column_coverage(
        records, read_input(spark, data_dir, "model_terms")
    )


def model_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find votes excluded from a model's reports due to a misspelled or unlisted model name."""
    terms = read_input(spark, data_dir, "model_terms")
    return vocabulary.model_name_variants(read_dataset(spark, data_dir), terms)


def prompt_intent_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster prompts by intent and report satisfaction for each cluster."""
    terms = read_input(spark, data_dir, "model_terms")
    return intents.prompt_intent_clusters(
        read_dataset(spark, data_dir, whole_sql=True), terms
    )


def recommend_tuning_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a tuning layer (synonym, instruction or knowledge) for each recurring failure."""
    return layers.recommend_tuning_layer(
        read_dataset(spark, data_dir, whole_sql=True),
        read_input(spark, data_dir, "model_terms"),
        read_input(spark, data_dir, "model_releases"),
    )


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare satisfaction in the week before and the week after each data model release."""
    release_history = read_input(spark, data_dir, "model_releases")
    return releases.release_impact(read_dataset(spark, data_dir), release_history)


def release_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each prompt across releases to identify fixes and regressions."""
    release_history = read_input(spark, data_dir, "model_releases")
    return releases.release_regressions(read_dataset(spark, data_dir), release_history)

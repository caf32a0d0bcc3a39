"""Vocabulary analysis: find prompt words missing from a data model and suggest synonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.functions.columns import all_not_null
from votetrail.functions.lsql import split_qualified_column, used_columns
from votetrail.functions.records import is_sql_line
from votetrail.functions.sentiment import (
    has_known_sentiment,
    is_negative,
    is_positive,
    vote_counts,
)
from votetrail.functions.text import distinct_words, has_words, normalized
from votetrail.operators.joins import null_safe_join
from votetrail.operators.ranking import first_per_key
from votetrail.sources.scratch import materialize

MIN_EVIDENCE = 2

_MODEL_WORD = ["datamodel_name", "word"]
_MODEL_COLUMN = ["datamodel_name", "model_table", "model_column"]


def get_known_words(terms: DataFrame) -> DataFrame:
    """Return the distinct words in each model's table names, column names and synonyms."""
    text = F.concat_ws(" ", "model_table", "model_column", "synonyms")
    return terms.select(
        "datamodel_name", F.explode(distinct_words(text)).alias("word")
    ).distinct()


def with_canonical_model_name(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``listed_name``: the model in ``terms`` with the same normalized name, or null."""
    canonical_names = terms.groupBy(
        normalized("datamodel_name").alias("model_words")
    ).agg(F.min("datamodel_name").alias("listed_name"))
    join_condition = normalized("datamodel_name") == F.col("model_words")
    return df.join(canonical_names, join_condition, "left").drop("model_words")


def model_name_variants(dataset: DataFrame, terms: DataFrame) -> DataFrame:
    """Return model names missing from ``terms``, with their canonical names and vote counts.

    Reports match names exactly, so these votes are excluded from their model's metrics.
    """
    counts = dataset.groupBy("datamodel_name").agg(*vote_counts())
    unmatched = with_canonical_model_name(
        counts.join(terms, "datamodel_name", "left_anti"), terms
    )
    return unmatched.select("datamodel_name", "listed_name", *counts.columns[1:])


def ambiguous_synonyms(dataset: DataFrame, terms: DataFrame) -> DataFrame:
    """Find phrases that map to several columns of a model and count votes on prompts using them."""
    names = F.array_prepend(F.coalesce("synonyms", F.array()), F.col("model_column"))
    qualified_column = F.concat_ws(".", "model_table", "model_column")
    ambiguous = (
        terms.withColumn("name", F.explode(names))
        .filter(has_words("name"))
        .groupBy("datamodel_name", normalized("name").alias("phrase"))
        .agg(F.sort_array(F.collect_set(qualified_column)).alias("columns"))
        .filter(F.size("columns") > 1)
    )
    by_first_word = ambiguous.withColumn("word", F.substring_index("phrase", " ", 1))
    padded_utterance = F.format_string(" %s ", normalized("utterance"))
    counts = (
        dataset.withColumn("word", F.explode(distinct_words("utterance")))
        .join(by_first_word, _MODEL_WORD)
        .filter(padded_utterance.contains(F.format_string(" %s ", "phrase")))
        .groupBy("datamodel_name", "phrase")
        .agg(*vote_counts())
    )
    return (
        ambiguous.withColumn("columns", F.array_join("columns", ", "))
        .join(counts, ["datamodel_name", "phrase"], "left")
        .fillna(0, ["n_feedback", "n_positive", "n_negative", "n_unknown"])
    )


def column_coverage(records: DataFrame, terms: DataFrame) -> DataFrame:
    """Return synonym and usage counts for each column found in ``terms`` or in logged SQL.

    Useful for finding heavily used columns without synonyms and listed columns that are never used.
    """
    column_usage = (
        records.filter(is_sql_line())
        .select(F.explode(used_columns("message")).alias("column"), "event_time")
        .groupBy("column")
        .agg(F.count("*").alias("n_runs"), F.max("event_time").alias("last_used"))
        .select(*split_qualified_column("column"), "n_runs", "last_used")
        .withColumnRenamed("model_name", "datamodel_name")
    )
    phrases = F.transform(
        F.coalesce("synonyms", F.array()), lambda synonym: normalized(synonym)
    )
    n_synonyms = F.size(F.array_except(phrases, F.lit(["", None])))
    return (
        terms.select(
            *_MODEL_COLUMN,
            F.lit(True).alias("is_listed"),
            n_synonyms.alias("n_synonyms"),
        )
        .join(column_usage, _MODEL_COLUMN, "full")
        .fillna({"is_listed": False, "n_synonyms": 0, "n_runs": 0})
    )


def synonym_gaps(dataset: DataFrame, terms: DataFrame) -> DataFrame:
    """Return out-of-vocabulary words whose negative vote rate exceeds the model's overall rate."""
    sum_exprs = [F.sum(name).alias(name) for name in ("n_votes", "n_negative")]
    prompt_counts = materialize(
        dataset.filter(has_known_sentiment())
        .groupBy("utterance", "datamodel_name")
        .agg(
            F.count("*").alias("n_votes"), F.count_if(is_negative()).alias("n_negative")
        )
        .join(terms, "datamodel_name", "left_semi")
    )
    model_rates = prompt_counts.groupBy("datamodel_name").agg(
        F.expr("sum(n_negative) / sum(n_votes) AS model_negative_rate")
    )
    unknown_words = (
        prompt_counts.withColumn("word", F.explode(distinct_words("utterance")))
        .groupBy(*_MODEL_WORD)
        .agg(*sum_exprs)
        .filter(F.col("n_negative") >= MIN_EVIDENCE)
        .join(get_known_words(terms), _MODEL_WORD, "left_anti")
        .withColumn("negative_rate", F.col("n_negative") / F.col("n_votes"))
    )
    return null_safe_join(unknown_words, model_rates, ["datamodel_name"]).filter(
        "negative_rate > model_negative_rate"
    )


def suggest_synonyms(dataset: DataFrame, terms: DataFrame) -> DataFrame:
    """Suggest a column for each out-of-vocabulary word, based on co-occurrence in positive votes.

    The ``score`` is the Jaccard similarity of the votes with the word and those with the column.
    """
    positive_answers = materialize(
        dataset.filter(is_positive() & all_not_null("lsql"))
        .groupBy("utterance", "datamodel_name", used_columns("lsql").alias("columns"))
        .agg(F.count("*").alias("n"))
        .join(terms, "datamodel_name", "left_semi")
    )

    def explode_columns(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("column", F.explode("columns")).select(
            "*", *split_qualified_column("column")
        )
        return exploded.filter("model_name = datamodel_name")

    unknown_words = positive_answers.withColumn(
        "word", F.explode(distinct_words("utterance"))
    ).join(get_known_words(terms), _MODEL_WORD, "left_anti")
    word_counts = unknown_words.groupBy(*_MODEL_WORD).agg(F.sum("n").alias("n_word"))
    column_counts = (
        explode_columns(positive_answers)
        .groupBy(*_MODEL_COLUMN)
        .agg(F.sum("n").alias("n_column"))
    )
    pair_counts = (
        explode_columns(unknown_words)
        .groupBy(*_MODEL_WORD, "model_table", "model_column")
        .agg(F.sum("n").alias("n_together"))
        .filter(F.col("n_together") >= MIN_EVIDENCE)
    )
    candidates = null_safe_join(pair_counts, word_counts, _MODEL_WORD).filter(
        "2 * n_together >= n_word"
    )
    scored = null_safe_join(candidates, column_counts, _MODEL_COLUMN).select(
        *pair_counts.columns,
        F.expr("n_together / (n_word + n_column - n_together) AS score"),
    )
    return first_per_key(
        scored, _MODEL_WORD, [F.desc("score"), "model_table", "model_column"]
    )

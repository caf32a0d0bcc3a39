"""Cluster prompts by intent across phrasings, synonyms and languages.

A prompt is parsed in three steps:

1. Phrases in the data model's vocabulary are mapped to the columns they refer to.
2. Unmatched words are classified using upvoted answers. A word is a *value* if it appears in a SQL
   literal, *filler* if the SQL uses only the requested columns, and an *alias* of a column that the
   SQL consistently uses without it being requested. A value or filler also *implies* keywords, such
   as ``DESC`` or ``NOT``, that are much more frequent in its SQL than in other SQL. No stop word
   list or dictionary is used, so the method is language-independent.
3. Columns, implied keywords and values make up the prompt's canonical form (``reading``). Prompts
   with the same canonical form share an intent. A form with unclassified words is merged into a
   less ambiguous one that has the same most upvoted SQL.

Columns are named ``table.column``. The dataset should hold untruncated SQL so no column is missed.

Word-level rows carry the short ``prompt_id`` instead of the prompt text, which keeps the cost
linear in prompt length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votetrail.functions.columns import all_not_null, row_digest
from votetrail.functions.lsql import (
    split_qualified_column,
    extract_keywords,
    extract_literals,
    used_columns,
)
from votetrail.functions.sentiment import is_positive, satisfaction_rate, vote_counts
from votetrail.functions.text import words
from votetrail.operators.joins import null_safe_join
from votetrail.operators.ranking import first_per_key
from votetrail.plans.prompts import PROMPT_KEY, with_prompt
from votetrail.plans.vocabulary import with_canonical_model_name
from votetrail.sources.scratch import materialize

# Minimum fraction of a word's upvoted answers required to assign each role.
VALUE_SHARE = 0.5
FILLER_SHARE = 0.15
ALIAS_SHARE = 0.6

# Margin by which a keyword's rate in a word's upvoted answers must exceed its rate in all others.
IMPLICATION_MARGIN = 0.5

INTENT_KEY = ("datamodel_name", "intent")
_READING_KEY = ("datamodel_name", "reading")


def prompt_intent_clusters(dataset: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the intent for each model and prompt, with its vote counts and satisfaction rate."""
    votes = interpret_votes(dataset, terms)
    prompts = materialize(votes.groupBy(*PROMPT_KEY, "intent").agg(*vote_counts()))
    intents = prompts.groupBy(*INTENT_KEY).agg(
        F.count("*").alias("n_prompts"),
        *(
            F.sum(name).alias(name)
            for name in ("n_feedback", "n_positive", "n_negative")
        ),
        satisfaction_rate(F.sum("n_positive"), F.sum("n_negative")),
    )
    return null_safe_join(prompts.select(*PROMPT_KEY, "intent"), intents, INTENT_KEY)


def interpret_votes(dataset: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the votes that have a prompt, enriched with the results of parsing it.

    Adds ``prompt_id``, ``intent``, ``asked`` (requested columns), ``used`` (columns in the SQL),
    ``liked_hash`` (hash of the canonical form's most upvoted SQL) and ``unknown``
    (out-of-vocabulary words with their inferred columns). Model names are normalized to match
    ``terms``, and missing ones are extracted from the SQL.
    """
    votes = materialize(_extract_question_answer_pairs(dataset, terms))
    distinct_prompts = votes.select("prompt_id", *PROMPT_KEY).distinct()
    prompts = materialize(_match_vocabulary(distinct_prompts, terms))
    # SQL is matched to votes by time, so only trust upvoted SQL that uses every requested column.
    covers_prompt = F.expr("size(asked) > 0 AND size(array_except(asked, used)) = 0")
    answers = votes.filter(is_positive() & all_not_null("lsql_hash"))
    answers = answers.select("prompt_id", "lsql_hash", "used", "quoted", "keywords")
    upvoted = materialize(
        null_safe_join(answers, prompts, ["prompt_id"]).filter(covers_prompt)
    )
    parsed = materialize(_parse_prompts(prompts, _infer_word_roles(upvoted)))
    intents = null_safe_join(
        parsed, _resolve_intents(parsed, upvoted), _READING_KEY, "left"
    )
    votes = votes.drop("quoted", "keywords")
    enriched = null_safe_join(
        votes, intents.drop("datamodel_name", "is_clear"), ["prompt_id"]
    )
    return enriched.withColumn(
        "intent", F.coalesce("intent", "reading", "prompt")
    ).drop("reading")


def _extract_question_answer_pairs(dataset: DataFrame, terms: DataFrame) -> DataFrame:
    columns = used_columns("lsql")
    model_name = F.coalesce(
        "datamodel_name", split_qualified_column(F.get(columns, 0))[0]
    )
    votes = with_canonical_model_name(
        with_prompt(dataset).withColumn("datamodel_name", model_name), terms
    )
    return votes.select(
        F.coalesce("listed_name", F.trim("datamodel_name")).alias("datamodel_name"),
        "prompt",
        "user_id",
        "feedback_time",
        "feedback_category",
        "feedback_reason",
        "lsql_hash",
        F.transform(
            columns, lambda name: F.concat_ws(".", *split_qualified_column(name)[1:])
        ).alias("used"),
        F.when(is_positive(), extract_keywords("lsql")).alias("keywords"),
        F.when(is_positive(), words(F.array_join(extract_literals("lsql"), " "))).alias(
            "quoted"
        ),
    ).withColumn("prompt_id", row_digest(*PROMPT_KEY))


def _match_vocabulary(prompts: DataFrame, terms: DataFrame) -> DataFrame:
    """Match each prompt against column names and synonyms.

    Returns the matched columns as ``asked`` and the unmatched words as ``leftover``. Matches
    contained in a longer match are ignored.
    """
    names = F.array_prepend(F.coalesce("synonyms", F.array()), F.col("model_column"))
    match_priority = F.expr("(name != model_column, model_column, model_table)")
    column = F.concat_ws(".", "model_table", "model_column")
    phrases = (
        terms.withColumn("name", F.explode(names))
        .groupBy(F.col("datamodel_name").alias("model"), words("name").alias("phrase"))
        .agg(F.min_by(column, match_priority).alias("column"))
    )
    max_phrase_length = phrases.agg(F.max(F.size("phrase"))).first()[0] or 1
    ngrams = F.transform(
        "words", lambda _, index: F.slice("words", index + 1, max_phrase_length)
    )
    candidates = prompts.withColumn("words", F.split("prompt", " ")).select(
        "prompt_id",
        "datamodel_name",
        F.posexplode_outer(ngrams).alias("first", "ahead"),
    )
    starts_with_phrase = F.expr(
        "datamodel_name = model AND get(ahead, 0) = get(phrase, 0)"
        " AND slice(ahead, 1, size(phrase)) = phrase"
    )
    spans = candidates.join(phrases, starts_with_phrase, "left").selectExpr(
        *candidates.columns[:-1],
        "get(ahead, 0) AS word",
        "first + size(phrase) AS stop",
        "column",
    )
    span_window = Window.partitionBy("prompt_id").orderBy("first", F.desc("stop"))
    max_previous_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("covered", F.coalesce(max_previous_stop, F.lit(0)))
        .filter("coalesce(stop, first + 1) > covered")
        .groupBy("prompt_id", "datamodel_name")
        .agg(
            F.collect_set("column").alias("asked"),
            F.collect_set(F.when(F.isnull("column"), F.col("word"))).alias("leftover"),
        )
    )


def _infer_word_roles(upvoted: DataFrame) -> DataFrame:
    """Infer each unmatched word's ``role``, aliased ``column`` and keywords (``implies``)."""
    extra_columns = F.array_except("used", "asked").alias("unasked")
    occurrences = upvoted.select(
        F.explode("leftover").alias("word"), "quoted", extra_columns
    )
    totals = occurrences.groupBy("word").agg(
        F.count("*").alias("n"),
        F.count_if(F.array_contains("quoted", F.col("word"))).alias("n_quoted"),
        F.count_if(F.size("unasked") == 0).alias("n_needless"),
    )
    pair_counts = (
        occurrences.withColumn("column", F.explode("unasked"))
        .groupBy("word", "column")
        .count()
    )
    column_counts = pair_counts.groupBy("column").agg(
        F.sum("count").alias("popularity")
    )
    top_columns = first_per_key(
        null_safe_join(pair_counts, column_counts, ["column"]),
        ["word"],
        [F.desc("count"), "popularity", "column"],
    )
    role = (
        F.when(F.col("n_quoted") >= VALUE_SHARE * F.col("n"), "value")
        .when(F.col("n_needless") >= FILLER_SHARE * F.col("n"), "filler")
        .when(F.col("count") >= ALIAS_SHARE * F.col("n"), "alias")
    )
    word_stats = totals.join(top_columns, "word", "left").join(
        _infer_implied_keywords(upvoted, totals), "word", "left"
    )
    return word_stats.select(
        "word",
        role.alias("role"),
        F.when(role == "alias", F.col("column")).alias("column"),
        F.when(role.isin("value", "filler"), F.col("implies")).alias("implies"),
    )


def _infer_implied_keywords(upvoted: DataFrame, totals: DataFrame) -> DataFrame:
    """Infer the SQL keywords each word ``implies``, given its upvoted answer count ``n``."""
    occurrences = upvoted.select("leftover", F.explode("keywords").alias("keyword"))
    keyword_counts = occurrences.groupBy("keyword").agg(F.count("*").alias("n_overall"))
    pair_counts = (
        occurrences.withColumn("word", F.explode("leftover"))
        .groupBy("word", "keyword")
        .count()
    )
    pair_stats = null_safe_join(
        pair_counts.join(totals, "word"), keyword_counts, ["keyword"]
    )
    baseline_rate = F.try_divide(
        F.col("n_overall") - F.col("count"), upvoted.count() - F.col("n")
    )
    implied = pair_stats.filter(
        F.col("count") / F.col("n") - baseline_rate > IMPLICATION_MARGIN
    )
    return implied.groupBy("word").agg(F.collect_list("keyword").alias("implies"))


def _parse_prompts(prompts: DataFrame, roles: DataFrame) -> DataFrame:
    """Build each prompt's canonical form: [columns], {keywords}, values and unclassified words.

    The result, ``reading``, is null for filler-only prompts. The size of each collected list is
    bounded by the number of words in the prompt.
    """
    role, word = F.col("role"), F.col("word")
    default_role = F.when(word.rlike(r"\A\d+\z"), "value").otherwise("unexplained")
    unknown = F.when(role.isin("alias", "unexplained"), F.struct("word", "column"))
    unmatched_words = prompts.select("prompt_id", F.explode("leftover").alias("word"))
    components = (
        null_safe_join(unmatched_words, roles, ["word"], "left")
        .withColumn("role", F.coalesce(role, default_role))
        .filter((role != "filler") | all_not_null("implies"))
        .groupBy("prompt_id")
        .agg(
            F.collect_list("column").alias("implied"),
            F.array_distinct(F.flatten(F.collect_list("implies"))).alias("keywords"),
            F.collect_list(F.when(role.isin("value", "unexplained"), word)).alias(
                "kept"
            ),
            F.collect_list(unknown).alias("unknown"),
            F.bool_and(role != "unexplained").alias("is_clear"),
        )
    )
    columns = F.coalesce(F.array_union("asked", "implied"), "asked")
    column_tokens = F.transform(
        columns, lambda column: F.concat(F.lit("["), column, F.lit("]"))
    )
    keyword_tokens = F.transform(
        "keywords", lambda keyword: F.concat(F.lit("{"), keyword, F.lit("}"))
    )
    canonical_form = F.concat_ws(
        " ", *map(F.sort_array, (column_tokens, keyword_tokens, "kept"))
    )
    return prompts.join(components, "prompt_id", "left").select(
        "prompt_id",
        "datamodel_name",
        "asked",
        "unknown",
        F.coalesce("is_clear", F.lit(True)).alias("is_clear"),
        F.nullif(canonical_form, F.lit("")).alias("reading"),
    )


def _resolve_intents(parsed: DataFrame, upvoted: DataFrame) -> DataFrame:
    """Resolve ``liked_hash`` and ``intent`` for each canonical form with an upvoted answer."""
    upvote_counts = (
        null_safe_join(upvoted.select("prompt_id", "lsql_hash"), parsed, ["prompt_id"])
        .groupBy(*_READING_KEY, "is_clear", F.col("lsql_hash").alias("liked_hash"))
        .count()
    )
    answer_key = ["datamodel_name", "liked_hash"]
    top_answers = first_per_key(
        upvote_counts, _READING_KEY, [F.desc("count"), "liked_hash"]
    )
    top_forms = first_per_key(
        top_answers, answer_key, [F.desc("is_clear"), F.desc("count"), "reading"]
    )
    return null_safe_join(
        top_answers,
        top_forms.selectExpr(*answer_key, "reading AS clearest"),
        answer_key,
    ).selectExpr(
        *_READING_KEY, "liked_hash", "IF(is_clear, reading, clearest) AS intent"
    )

"""Models trained on past votes to predict negative votes, impute reasons and cluster complaints."""

from __future__ import annotations

from datetime import datetime
from math import ceil

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.functions.columns import ColumnOrName, all_not_null
from votetrail.functions.lsql import used_columns
from votetrail.functions.sentiment import has_known_sentiment, is_negative
from votetrail.functions.text import distinct_words, has_words, words
from votetrail.functions.times import timestamp
from votetrail.operators.joins import null_safe_join
from votetrail.operators.ranking import first_per_key, top_k_per_key
from votetrail.plans.vocabulary import get_known_words
from votetrail.sources.scratch import materialize, materialize_with_metrics

RISK_FEATURES = 1 << 17
RISK_PENALTY = 10.0
RISK_ROWS_PER_TASK = 50_000
SMOOTHING = 0.5
TOPIC_FEATURES = 1 << 13
WORDS_PER_TOPIC = 5


def _with_feature_tokens(answers: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``traits``: feature tokens for the question, its SQL and words missing from the SQL."""
    by_model = get_known_words(terms).groupBy("datamodel_name")
    vocabulary = by_model.agg(F.collect_list(F.xxhash64("word")).alias("known"))

    def add_prefix(prefix: str, tokens: ColumnOrName) -> Column:
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix}:"), token))

    def tag_missing_word(word: Column) -> Column:
        is_known = F.array_contains("known", F.xxhash64(word))
        return F.concat(F.when(is_known, "unused:").otherwise("unknown:"), word)

    question, statement = (
        F.coalesce(name, F.lit("")) for name in ("utterance", "lsql")
    )
    feature_tokens = F.concat(
        add_prefix("model", F.array(F.coalesce("datamodel_name", F.lit("")))),
        add_prefix(
            "pattern", F.array(F.coalesce("lsql_hash", F.isnull("lsql").cast("string")))
        ),
        add_prefix("column", used_columns(statement)),
        add_prefix("word", "typed"),
        F.transform(F.array_except("typed", words(statement)), tag_missing_word),
    )
    tokenized = answers.withColumn("typed", distinct_words(question))
    return tokenized.join(vocabulary, "datamodel_name", "left").withColumn(
        "traits", feature_tokens
    )


def predict_negative_vote(
    dataset: DataFrame, terms: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Predict the probability (``risk``) that each vote at or after ``cutoff`` is negative.

    Trains a logistic regression on earlier votes. Features come only from the question, the data
    model and the SQL, so it could also score answers without votes. Feature hashing bounds the
    model size. The model is saved to ``model_path``, which must not exist yet. If the training data
    has fewer than two classes, no model is saved and the smoothed base rate is used instead.
    """
    answers = _with_feature_tokens(
        dataset.filter(has_known_sentiment() & all_not_null("feedback_time")), terms
    ).select(
        "feedback_ecid",
        is_negative().alias("is_negative"),
        (F.col("feedback_time") < timestamp(cutoff)).alias("is_past"),
        "traits",
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=RISK_FEATURES, binary=True
    )
    examples, train_stats = materialize_with_metrics(
        hashing_tf.transform(answers).drop("traits"),
        n=F.count_if("is_past"),
        n_negative=F.expr("count_if(is_past AND is_negative)"),
    )
    scored = examples.filter("NOT is_past")
    if 0 < train_stats["n_negative"] < train_stats["n"]:
        classifier = LogisticRegression(
            regParam=RISK_PENALTY / train_stats["n"],
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        train = examples.filter("is_past").withColumn(
            "label", F.col("is_negative").cast("int")
        )
        # Coalesce to avoid small tasks, since each task returns a dense gradient per iteration.
        classifier.fit(
            train.coalesce(ceil(train_stats["n"] / RISK_ROWS_PER_TASK))
        ).save(model_path)
        # Reload the model: a newly fitted one references the session, which is not serializable.
        scored = LogisticRegressionModel.load(model_path).transform(scored)
        scored = scored.withColumn("risk", vector_to_array("probability")[1])
    else:
        scored = scored.withColumn(
            "risk", F.lit((train_stats["n_negative"] + 1) / (train_stats["n"] + 2))
        )
    return scored.select("feedback_ecid", "is_negative", "risk")


def _get_commented_negative_votes(dataset: DataFrame) -> DataFrame:
    """Return negative votes whose comment contains words, adding its sorted, distinct ``words``."""
    commented = dataset.filter(is_negative() & has_words("feedback_details"))
    return commented.withColumn(
        "words", F.sort_array(distinct_words("feedback_details"))
    )


def infer_missing_reasons(dataset: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict a reason code for commented negative votes that lack one or date from ``cutoff`` on.

    Trains Naive Bayes on the comment words of earlier votes that have a reason. The model is held
    in two DataFrames, so there is no limit on the vocabulary size or the number of reasons.
    """
    is_train = all_not_null("feedback_reason", "feedback_time") & (
        F.col("feedback_time") < timestamp(cutoff)
    )
    comments = materialize(
        _get_commented_negative_votes(dataset).select(
            "feedback_ecid",
            F.upper("feedback_reason").alias("given_reason"),
            "words",
            is_train.alias("is_lesson"),
        )
    )
    train = comments.filter("is_lesson").selectExpr("given_reason AS reason", "words")
    word_counts = materialize(
        train.select("reason", F.explode("words").alias("word"))
        .groupBy("reason", "word")
        .count()
    )
    vocab_size = word_counts.select("word").distinct().count()
    class_stats = train.groupBy("reason").agg(
        F.log(F.count("*")).alias("prior"),
        F.log(F.sum(F.size("words")) / SMOOTHING + vocab_size).alias("cost_per_word"),
    )
    majority_class = (
        class_stats.orderBy(F.desc("prior"), "reason").select("reason").limit(1)
    )

    to_score = comments.filter("NOT is_lesson")
    tokens = to_score.select("feedback_ecid", F.explode("words").alias("word"))
    in_vocab_counts = (
        tokens.join(word_counts, "word", "left_semi").groupBy("feedback_ecid").count()
    )
    match_scores = (
        tokens.join(word_counts, "word").groupBy("feedback_ecid", "reason")
        # Decimal sums are exact and order-independent, so identical comments get identical scores.
        .agg(
            F.sum(F.log1p(F.col("count") / SMOOTHING).cast("decimal(8, 6)")).alias(
                "gain"
            )
        )
    )
    candidates = null_safe_join(
        null_safe_join(match_scores, in_vocab_counts, ["feedback_ecid"]),
        class_stats,
        ["reason"],
    )
    score = F.expr("prior + gain - count * cost_per_word")
    top_reasons = first_per_key(candidates, ["feedback_ecid"], [score.desc(), "reason"])
    predicted_reason = F.coalesce("reason", majority_class.scalar()).alias(
        "predicted_reason"
    )
    predictions = null_safe_join(to_score, top_reasons, ["feedback_ecid"], "left")
    return predictions.select("feedback_ecid", "given_reason", predicted_reason)


def complaint_topics(
    dataset: DataFrame, n_topics: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster negative vote comments into topics using k-means on bag-of-words features.

    Comments are deduplicated and weighted by their count before clustering. Each topic is named
    after the words that are both frequent in it and specific to it.
    """
    comments = materialize(
        _get_commented_negative_votes(dataset).select(
            "feedback_ecid", "feedback_reason", "words"
        )
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=TOPIC_FEATURES, binary=True
    )
    weighted = hashing_tf.transform(comments.groupBy("words").count())
    vectors, metrics = materialize_with_metrics(
        Normalizer(inputCol="counts", outputCol="features")
        .transform(weighted)
        .drop("counts"),
        n=F.count("*"),
    )
    k = min(n_topics, metrics["n"])
    if k > 1:
        kmeans = KMeans(k=k, seed=seed, weightCol="count", predictionCol="topic_id")
        clustered = kmeans.fit(vectors).transform(vectors)
    else:
        clustered = vectors.withColumn("topic_id", F.lit(0))
    clustered = materialize(clustered.drop("features"))
    topic_assignments = null_safe_join(
        clustered, _build_topic_names(clustered), ["topic_id"]
    )
    return null_safe_join(comments, topic_assignments, ["words"]).select(
        "feedback_ecid", "feedback_reason", "topic_id", "topic_words"
    )


def _build_topic_names(clustered: DataFrame) -> DataFrame:
    tokens = clustered.withColumn("word", F.explode("words"))
    word_counts = tokens.groupBy("topic_id", "word").agg(
        F.sum("count").alias("n_in_topic")
    )
    totals = word_counts.groupBy("word").agg(F.sum("n_in_topic").alias("n_overall"))
    order = [F.expr("n_in_topic / n_overall * n_in_topic").desc(), "word"]
    top_words = top_k_per_key(
        word_counts.join(totals, "word"), ["topic_id"], order, WORDS_PER_TOPIC, "rank"
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy("topic_id").agg(
        F.array_join(ranked_words, " ").alias("topic_words")
    )

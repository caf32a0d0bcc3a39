"""Column expressions for vote sentiment classification and satisfaction metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from votetrail.functions.columns import ColumnOrName

POSITIVE = "positive"
NEGATIVE = "negative"
UNKNOWN = "unknown"
SENTIMENTS = (POSITIVE, NEGATIVE, UNKNOWN)

# Sentiment for each rule number returned by sentiment_rule, in order from 1 to 5.
_RULE_OUTCOMES = (POSITIVE, NEGATIVE, POSITIVE, NEGATIVE, UNKNOWN)


def sentiment_rule(
    feedback: ColumnOrName = "feedback", reason: ColumnOrName = "feedback_category"
) -> Column:
    """Return the first matching rule number: 1-2 check the vote, 3-4 its reason, otherwise 5."""
    vote = F.lower(feedback)
    reason_code = F.lower(reason)
    return (
        F.when((vote == POSITIVE) | vote.contains("up"), 1)
        .when((vote == NEGATIVE) | vote.contains("down"), 2)
        .when(reason_code.contains(POSITIVE), 3)
        .when(reason_code.contains(NEGATIVE), 4)
        .otherwise(5)
    )


def sentiment(
    feedback: ColumnOrName = "feedback", reason: ColumnOrName = "feedback_category"
) -> Column:
    """Classify a vote as ``positive``, ``negative`` or ``unknown``; null for non-vote records."""
    outcome = F.element_at(
        F.lit(list(_RULE_OUTCOMES)), sentiment_rule(feedback, reason)
    )
    return F.when(F.isnotnull(feedback), outcome)


def is_positive() -> Column:
    """Match positive votes. Expects ``feedback_category`` to already hold the sentiment."""
    return F.col("feedback_category") == POSITIVE


def is_negative() -> Column:
    """Match negative votes. Expects ``feedback_category`` to already hold the sentiment."""
    return F.col("feedback_category") == NEGATIVE


def has_known_sentiment() -> Column:
    """Match positive and negative votes, excluding those with unknown sentiment."""
    return F.col("feedback_category").isin(POSITIVE, NEGATIVE)


def satisfaction_rate(n_positive: Column, n_negative: Column) -> Column:
    """Return the positive share of votes with known sentiment, or null if there are none."""
    return F.try_divide(n_positive, n_positive + n_negative).alias("satisfaction_rate")


def vote_counts() -> list[Column]:
    """Return the shared report aggregates: total and per-sentiment counts and satisfaction rate."""
    n_positive = F.count_if(is_positive())
    n_negative = F.count_if(is_negative())
    return [
        F.count("*").alias("n_feedback"),
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        F.count_if(F.col("feedback_category") == UNKNOWN).alias("n_unknown"),
        satisfaction_rate(n_positive, n_negative),
    ]

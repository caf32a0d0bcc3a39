"""Estimation of item effects adjusted for rater bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.operators.joins import null_safe_join
from votetrail.sources.scratch import materialize, materialize_with_metrics

MAX_ITERATIONS = 1_000


def fit_item_effects(ratings: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    """Fit ``score = mean + rater offset + item offset`` to ``(rater, item, score)`` rows.

    This is ridge regression: least squares plus ``penalty`` times the sum of all squared offsets.
    The result has one row per ``item`` with its rating count ``n``, its average ``raw_score``, and
    ``adjusted_score``, the global mean plus the item offset.

    The rater offsets are eliminated, and the remaining linear system for the items is solved by
    preconditioned conjugate gradients, using the Chronopoulos and Gear (1989) variant that needs
    one pass per iteration. The system matrix is diagonally dominant with no positive off-diagonal
    entries, so the error in any offset is bounded by the largest ratio of absolute residual to row
    sum. Iteration stops when that bound is within ``tolerance``.
    """
    pair_stats, global_stats = materialize_with_metrics(
        ratings.groupBy("rater", "item").agg(
            F.count("*").alias("n"), F.sum("score").alias("total")
        ),
        mean=F.sum("total") / F.sum("n"),
    )
    mean = F.lit(global_stats["mean"]).cast("double")
    rater_stats = pair_stats.groupBy("rater").agg(
        (F.sum("n") + penalty).alias("rater_mass"),
        (F.sum("total") - mean * F.sum("n")).alias("rater_excess"),
    )
    share = F.col("n") / F.col("rater_mass")
    pair_stats = materialize(
        null_safe_join(pair_stats, rater_stats, ["rater"]).withColumn("share", share)
    )
    state = pair_stats.groupBy("item").agg(
        F.sum("n").alias("n"),
        (F.sum("total") / F.sum("n")).alias("raw_score"),
        (F.expr("sum(n - n * share)") + penalty).alias("diagonal"),
        (F.expr("sum(share) + 1") * penalty).alias("row_sum"),
        (F.expr("sum(total - share * rater_excess)") - mean * F.sum("n")).alias(
            "residual"
        ),
        *(
            F.lit(0.0).alias(name)
            for name in ("offset", "direction", "direction_image")
        ),
    )

    previous = None
    for _ in range(MAX_ITERATIONS):
        state, metrics = materialize_with_metrics(
            _with_matvec_product(
                state.withColumn("guess", F.expr("residual / diagonal")),
                pair_stats,
                penalty,
            ),
            error=F.expr("coalesce(max(abs(residual) / row_sum), 0)"),
            energy=F.expr("sum(residual * guess)"),
            curvature=F.expr("sum(image * guess)"),
        )
        if metrics["error"] <= tolerance:
            adjusted_score = (mean + F.col("offset")).alias("adjusted_score")
            return state.select("item", "n", "raw_score", adjusted_score)
        beta, curvature = 0.0, metrics["curvature"]
        if previous:
            beta = metrics["energy"] / previous["energy"]
            curvature -= beta * metrics["energy"] / previous["step"]
        previous = {"energy": metrics["energy"], "step": metrics["energy"] / curvature}
        state = _conjugate_gradient_step(state, beta, previous["step"])
    raise ArithmeticError(f"no convergence within {MAX_ITERATIONS} iterations")


def _with_matvec_product(
    state: DataFrame, pair_stats: DataFrame, penalty: float
) -> DataFrame:
    """Add ``image``, the product of the system matrix and the preconditioned residual ``guess``."""
    by_rater = (
        null_safe_join(pair_stats, state.select("item", "guess"), ["item"])
        .groupBy("rater")
        .agg(F.expr("sum(n * guess) AS rated"))
    )
    by_item = (
        null_safe_join(pair_stats, by_rater, ["rater"])
        .groupBy("item")
        .agg(F.expr("sum(share * rated) AS absorbed"))
    )
    product = (F.col("n") + penalty) * F.col("guess") - F.col("absorbed")
    return state.join(by_item, "item").withColumn("image", product).drop("absorbed")


def _conjugate_gradient_step(
    state: DataFrame, beta: float, step_size: float
) -> DataFrame:
    """Update the search direction, offsets and residuals for one conjugate gradient iteration."""
    direction = F.col("guess") + beta * F.col("direction")
    direction_image = F.col("image") + beta * F.col("direction_image")
    updates = {
        "direction": direction,
        "direction_image": direction_image,
        "offset": F.col("offset") + step_size * direction,
        "residual": F.col("residual") - step_size * direction_image,
    }
    return state.withColumns(updates).drop("guess", "image")

"""Perplexity-based quality filtering with a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.llm import kneser_ney
from votetrail.llm.frames import doc_id, text_hash, text_or_empty
from votetrail.operators.joins import null_safe_join
from votetrail.operators.quantiles import exact_percentiles, histogram
from votetrail.sources.scratch import materialize

CALIBRATION_MODULUS = 4
PERCENTILE = 95
MARGIN = 2.0
MIN_CALIBRATION_DOCS = 40


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = kneser_ney.ORDER,
    percentile: int = PERCENTILE,
    margin: float = MARGIN,
) -> DataFrame:
    """Return the ``perplexity``, ``threshold`` and ``kept`` flag for each row of ``docs``.

    Both inputs need ``doc_id``, ``text`` and ``lang``. Other columns are ignored, and the output
    has ``text_hash`` instead of the text. Trusted texts are split by hash: 75% train the model and
    25% are held out for calibration. Each language's threshold is ``margin`` times the exact
    ``percentile`` of its calibration scores. Thresholds are independent of ``docs``, so a clean
    corpus does not lose a fixed fraction of its rows.

    A null language, or one with too few calibration texts, falls back to the global threshold. If
    there is none, the threshold is null and all rows are kept. Null text is scored as empty. Rows
    with null or duplicate ids are classified independently. A score equal to the threshold passes.
    """
    columns = (doc_id(), text_or_empty(), text_hash(), F.col("lang").cast("string"))
    docs = docs.select(*columns)
    trusted = trusted.select(*columns)
    is_calibration = F.pmod("text_hash", F.lit(CALIBRATION_MODULUS)) == 0
    model = kneser_ney.train(trusted.filter(~is_calibration), order)

    combined = docs.withColumn("judged", F.lit(True)).unionByName(
        trusted.filter(is_calibration).withColumn("judged", F.lit(False))
    )
    passthrough_cols = [
        F.col(name) for name in ("doc_id", "text_hash", "lang", "judged")
    ]
    scored = materialize(
        kneser_ney.compute_perplexities(combined, model, passthrough_cols)
    )

    percentiles = materialize(
        _perplexity_percentiles(scored.filter("NOT judged"), percentile)
    )
    global_percentile = (
        percentiles.filter("lang IS NULL").agg(F.max("level")).first()[0]
    )
    threshold = F.coalesce("level", F.lit(global_percentile)) * margin
    return null_safe_join(
        scored.filter("judged"), percentiles, ["lang"], "left"
    ).select(
        *("doc_id", "text_hash", "lang", "perplexity"),
        threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(True)).alias("kept"),
    )


def _perplexity_percentiles(scored: DataFrame, percentile: int) -> DataFrame:
    """Compute the perplexity percentile (``level``) for each ``lang`` with enough documents.

    The row with a null ``lang`` holds the global percentile over all rows.
    """
    pooled = scored.withColumn("lang", F.lit(None).cast("string"))
    counts = histogram(
        scored.filter("lang IS NOT NULL").unionByName(pooled), ["lang"], "perplexity"
    )
    sample_sizes = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    eligible_langs = sample_sizes.filter(
        F.isnull("lang") | (F.col("n") >= MIN_CALIBRATION_DOCS)
    )
    percentiles = exact_percentiles(
        counts, ["lang"], "perplexity", {"level": percentile}
    )
    return null_safe_join(percentiles, eligible_langs, ["lang"], "left_semi")

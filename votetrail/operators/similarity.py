"""Set similarity search using MinHash locality-sensitive hashing (LSH) and exact verification.

Two sets have the same MinHash with probability equal to their Jaccard similarity (Broder, 1997),
and share a *bucket* if all hashes in a band match. A pair with similarity 0.7 shares a bucket with
probability 0.98, and a pair at 0.2 with probability 0.002. The hashes are seeded, so whether a pair
is a candidate depends only on its two sets, not on the size of the dataset.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.operators.joins import null_safe_join, salted_join
from votetrail.operators.ranking import first_per_key
from votetrail.sources.inputs import repartition_if_small
from votetrail.sources.scratch import materialize

N_BANDS = 32
HASHES_PER_BAND = 6


def find_similar_partners(
    sets: DataFrame,
    threshold: Fraction,
    n_bands: int = N_BANDS,
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Return ``id``, ``partner_id`` and ``similarity`` for each probe with a match in its buckets.

    ``sets`` has a unique ``id``, a ``scope``, an array of distinct ``tokens`` and the flags
    ``is_probe`` and ``is_target``; it is scanned several times. A match is another set in the
    same scope that is a target and whose Jaccard similarity is at least ``threshold``. Use fewer
    hashes per band for thresholds below 0.7.

    The first pass compares each probe with two targets per bucket, which resolves large clusters of
    near-duplicates in linear time. Only unmatched probes are then compared with their full buckets.
    """
    bucketed = materialize(
        _assign_lsh_buckets(repartition_if_small(sets, "id"), n_bands, hashes_per_band)
    )
    probes = bucketed.filter("is_probe").select("bucket", "id")
    targets = bucketed.filter("is_target").selectExpr("bucket", "id AS partner_id")
    min_max_ids = F.array(F.min("partner_id"), F.max("partner_id"))
    bounds = targets.groupBy("bucket").agg(min_max_ids.alias("ends"))
    initial_pairs = null_safe_join(probes, bounds, ["bucket"]).select(
        "id", F.explode("ends").alias("partner_id")
    )
    initial_matches = materialize(_best_partner(initial_pairs, sets, threshold))
    unmatched_probes = materialize(probes.join(initial_matches, "id", "left_anti"))
    fallback_pairs = salted_join(unmatched_probes, targets, ["bucket"])
    return initial_matches.union(_best_partner(fallback_pairs, sets, threshold))


def _assign_lsh_buckets(
    sets: DataFrame, n_bands: int, hashes_per_band: int
) -> DataFrame:
    minhashes = ", ".join(
        f"array_min(transform(tokens, token -> xxhash64(token, band, {hash_index})))"
        for hash_index in range(hashes_per_band)
    )
    buckets = F.expr(
        f"transform(sequence(1, {n_bands}), band -> xxhash64(scope, {minhashes}))"
    )
    return sets.select(
        "id", "is_probe", "is_target", F.explode_outer(buckets).alias("bucket")
    )


def _best_partner(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each probe's best match by exact Jaccard similarity, if it meets the threshold."""
    pairs = candidates.filter("id != partner_id").select("id", "partner_id").distinct()
    partners = sets.selectExpr("id AS partner_id", "tokens AS partner_tokens")
    overlaps = null_safe_join(
        null_safe_join(pairs, sets, ["id"]), partners, ["partner_id"]
    ).selectExpr(
        "id",
        "partner_id",
        "bigint(size(array_intersect(tokens, partner_tokens))) AS overlap",
        "size(tokens) + size(partner_tokens) - overlap AS either",
    )
    numerator, denominator = threshold.as_integer_ratio()
    matches = overlaps.filter(
        f"overlap > 0 AND overlap * {denominator} >= either * {numerator}"
    ).selectExpr("id", "partner_id", "overlap / either AS similarity")
    return first_per_key(matches, ["id"], [F.desc("similarity"), "partner_id"])

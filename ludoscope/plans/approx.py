"""Approximate genre statistics with bounded error, built from mergeable sketches.

Owners are sketched per game first (map-side combined, so a game owned by
millions of users costs one small sketch per partition), and only the
per-game sketches meet the genre labels, which are merged per genre.  The
ownership table itself is never joined to the genres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.plans.build import genre_items

# KLL sketch size: normalised rank error well under 1% (about 0.3% at k = 1000).
KLL_K = 1000
# HLL size 2^14: relative standard error about 0.8%; small counts are kept exactly.
HLL_LG_K = 14


def playtime_quantiles_by_genre(item_labels: DataFrame, ownership: DataFrame,
                                quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per genre: exact row count and approximate playtime quantiles of owned games."""
    per_game = ownership.where(F.col("playtime_forever").isNotNull()).groupBy("item_id").agg(
        F.kll_sketch_agg_bigint("playtime_forever", KLL_K).alias("sk"))
    merged = (genre_items(item_labels).join(per_game, "item_id")
              .groupBy("genre").agg(F.kll_merge_agg_bigint("sk", F.lit(KLL_K)).alias("sk")))
    names = ["p50", "p90", "p99"]
    return merged.select(
        "genre", F.kll_sketch_get_n_bigint("sk").alias("n"),
        *[F.kll_sketch_get_quantile_bigint("sk", F.lit(q)).alias(n) for q, n in zip(quantiles, names)])


def distinct_owners_by_genre(item_labels: DataFrame, ownership: DataFrame) -> DataFrame:
    """Per genre: approximate number of distinct users owning one of its games."""
    per_game = ownership.groupBy("item_id").agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("sk"))
    return (genre_items(item_labels).join(per_game, "item_id")
            .groupBy("genre").agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("owners")))

"""Small stored summaries that answer questions about any part of the libraries.

Playtime is kept as one quantile sketch for each release year, and owners as one set sketch
for each genre.  Sketches can be merged, so spans of years and pairs of genres are answered
without reading the libraries again.  The owners or playtimes of a game are sketched first,
which keeps the libraries out of the joins with release years and genres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludoscope.plans.build import genre_items

#: Quantile sketch size: a rank is off by about 0.2% of the rows.
KLL_K = 2000
#: Set sketches of up to 2^14 owners are exact; larger ones have a standard error of 0.8%.
THETA_LG_K = 14
#: Genres are paired in this many groups, so that no task gets all pairs.
PAIR_GROUPS = 8


def yearly_playtime(games: DataFrame, ownership: DataFrame) -> DataFrame:
    """``release_year, playtime_sketch`` over the library rows of each year's games."""
    per_game = ownership.groupBy("item_id").agg(
        F.kll_sketch_agg_bigint(F.col("playtime_forever").cast("bigint"), KLL_K).alias("sketch"))
    return (games.select("item_id", "release_year").join(per_game, "item_id").groupBy("release_year")
            .agg(F.kll_merge_agg_bigint("sketch", F.lit(KLL_K)).alias("playtime_sketch")))


def playtime_of_spans(yearly: DataFrame, first_year: int | None = None,
                      last_year: int | None = None) -> DataFrame:
    """Rows and playtime quantiles of every span between two stored years.

    With both years given, only that span is answered, whether or not games were released in
    those two years; a span without rows gives no row.
    """
    if (first_year is None) != (last_year is None):
        raise ValueError("a span needs both its first and its last year")
    if first_year is None:
        years = yearly.agg(F.collect_set("release_year")).scalar()
        growing = Window.partitionBy("first_year").orderBy("release_year")
        spans = (yearly.withColumn("first_year", F.explode(years)).where("first_year <= release_year")
                 .select("first_year", F.col("release_year").alias("last_year"),
                         F.kll_merge_agg_bigint("playtime_sketch", F.lit(KLL_K)).over(growing).alias("sketch")))
    else:
        spans = (yearly.where(F.col("release_year").between(first_year, last_year))
                 .agg(F.kll_merge_agg_bigint("playtime_sketch", F.lit(KLL_K)).alias("sketch"))
                 .select(F.lit(first_year).alias("first_year"), F.lit(last_year).alias("last_year"), "sketch"))
    return spans.withColumn("n", F.kll_sketch_get_n_bigint("sketch")).where("n > 0").select(
        "first_year", "last_year", "n",
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name)
          for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])


def genre_audiences(item_labels: DataFrame, ownership: DataFrame) -> DataFrame:
    """``genre, owner_sketch`` of the distinct users who own a game of the genre."""
    # Sketches leave out empty texts, which are user ids like any other here.
    user = F.concat(F.lit("u"), "user_id")
    per_game = (ownership.where(F.col("user_id").isNotNull()).groupBy("item_id")
                .agg(F.theta_sketch_agg(user, THETA_LG_K).alias("sketch")))
    return (genre_items(item_labels).join(per_game, "item_id").groupBy("genre")
            .agg(F.theta_union_agg("sketch", THETA_LG_K).alias("owner_sketch")))


def audience_overlap(audiences: DataFrame) -> DataFrame:
    """For every two genres, how many users own games of both and of at least one."""
    group = F.pmod(F.xxhash64("genre"), F.lit(PAIR_GROUPS)).cast("int")
    one = audiences.select(F.col("genre").alias("genre_a"), F.col("owner_sketch").alias("a"),
                           F.explode(F.sequence(F.lit(0), F.lit(PAIR_GROUPS - 1))).alias("group"))
    other = audiences.select(F.col("genre").alias("genre_b"), F.col("owner_sketch").alias("b"), group.alias("group"))
    return (one.join(other, "group").where("genre_a < genre_b").select(
        "genre_a", "genre_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared_owners"),
        F.theta_sketch_estimate(F.theta_union("a", "b", THETA_LG_K)).alias("either_owners")))

"""Users grouped by taste, and the games that each group's members own most.

A user's taste is the share of each genre in what the user plays or owns.  Tastes are grouped
by k-means, fitted from several starts.  A recommendation is the game that most users of the
same segment own and this user does not.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludoscope.operators.encode import dense_codes
from ludoscope.plans.build import genre_items
from ludoscope.session import ensure_checkpoint_dir

SEGMENTS = 8
#: Starts of k-means; the grouping with the smallest squared distances is kept.
STARTS = 10
#: A segment's owners of a game are counted as if this many users of average taste were in it,
#: so that small segments don't follow a few libraries.
AVERAGE_USERS = 50


def taste_profiles(weights: DataFrame) -> DataFrame:
    """``user_id, shares`` from ``user_id, genre, weight``: one share for each genre, by name.

    Users whose weights don't add up to more than 0 are left out.
    """
    ensure_checkpoint_dir(weights.sparkSession)
    sums = weights.groupBy("user_id", "genre").agg(F.sum("weight").cast("double").alias("weight"))
    genres = weights.agg(F.array_sort(F.collect_set("genre"))).scalar()
    return (sums.groupBy("user_id").agg(
                F.sum("weight").alias("total"),
                F.map_from_entries(F.collect_list(F.struct("genre", "weight"))).alias("of_genre"))
            .where("total > 0").withColumn("genres", genres)
            .select("user_id", "genres", F.transform("genres", lambda genre: F.coalesce(
                F.try_element_at("of_genre", genre), F.lit(0.0)) / F.col("total")).alias("shares"))
            .checkpoint())


def segment_profiles(profiles: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Profiles with a ``segment`` from 1; equal ones share it.

    With no more distinct profiles than segments, each is a segment.
    """
    distinct = profiles.groupBy("shares").agg(F.count("*").cast("double").alias("users"))
    few = distinct.select("shares").limit(segments + 1).checkpoint()
    if few.count() <= segments:
        numbered = few.withColumn("segment", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("shares")))
        return profiles.join(numbered, "shares")
    points = distinct.select(array_to_vector("shares").alias("taste"), "users").persist()

    def fit(seed: int):
        means = KMeans(k=segments, featuresCol="taste", weightCol="users", predictionCol="segment", seed=seed,
                       maxIter=60, tol=1e-6)
        return means.fit(points)

    with ThreadPoolExecutor(max_workers=STARTS) as pool:
        models = list(pool.map(fit, range(STARTS)))
    points.unpersist()
    best = min(models, key=lambda m: (-sum(size > 0 for size in m.summary.clusterSizes), m.summary.trainingCost))
    return (best.transform(profiles.withColumn("taste", array_to_vector("shares"))).drop("taste")
            .withColumn("segment", F.col("segment") + 1))


def user_segments(genre_user_playtime: DataFrame) -> DataFrame:
    """``user_id, segment, main_genre`` by the genres that users spend their playtime on.

    The main genre has the largest mean share in the segment (ties: first by name).
    """
    segmented = segment_profiles(taste_profiles(
        genre_user_playtime.select("user_id", "genre", F.col("playtime").alias("weight")))).checkpoint()
    means = (segmented.select("segment", F.explode(F.arrays_zip("genres", "shares")).alias("of"))
             .groupBy("segment", "of.genres").agg(F.round(F.avg("of.shares"), 9).alias("share")))
    main = means.groupBy("segment").agg(F.min_by("genres", F.struct(-F.col("share"), "genres")).alias("main_genre"))
    return segmented.join(main, "segment").select("user_id", "segment", "main_genre")


def split_libraries(ownership: DataFrame, games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct ``user_id, item_id`` to learn from, and one game held out of each larger library.

    The game held out is the one with the smallest MD5 of ``user_id:item_id``.
    """
    owned = (ownership.join(games.select("item_id"), "item_id", "left_semi")
             .where(F.col("user_id").isNotNull()).select("user_id", "item_id").distinct())
    order = F.md5(F.concat("user_id", F.lit(":"), F.col("item_id").cast("string")))
    held_out = (owned.groupBy("user_id").agg(F.min_by("item_id", order).alias("item_id"), F.count("*").alias("n"))
                .where("n > 1").select("user_id", "item_id"))
    return owned.join(held_out, ["user_id", "item_id"], "left_anti"), held_out


def recommend_games(owned: DataFrame, item_labels: DataFrame, games: DataFrame, k: int = 5) -> DataFrame:
    """``user_id, rank, item_id, title``: the k games that a user's segment owns most.

    ``owned`` has distinct ``user_id, item_id``.  Every user gets k games that are not the
    user's own, or all such games that someone owns, if fewer.
    """
    ensure_checkpoint_dir(owned.sparkSession)
    owned = owned.checkpoint()
    tastes = owned.join(genre_items(item_labels), "item_id").select("user_id", "genre", F.lit(1).alias("weight"))
    segments = segment_profiles(taste_profiles(tastes)).select("user_id", "segment")
    # Users of games without genres form a segment of their own.
    members = (owned.join(segments, "user_id", "left")
               .withColumn("segment", F.coalesce("segment", F.lit(0))).checkpoint())
    users = members.agg(F.count_distinct("user_id")).scalar()
    per_segment = members.groupBy("segment", "item_id").agg(F.count("*").alias("owners"))
    average = per_segment.groupBy("item_id").agg((F.sum("owners") * AVERAGE_USERS / users).alias("average"))
    every = average.withColumn("segment", F.explode(members.agg(F.collect_set("segment")).scalar()))
    order = every.join(per_segment, ["segment", "item_id"], "left").select(
        "segment", F.round(-F.col("average") - F.coalesce("owners", F.lit(0)), 9).alias("order"), "item_id")
    places = dense_codes(order, "segment", ["order", "item_id"]).select("segment", "item_id", F.col("code").alias("place"))
    own = (members.join(places, ["segment", "item_id"]).groupBy("segment", "user_id")
           .agg(F.collect_list("place").alias("own")))
    first = F.slice(F.array_except(F.sequence(F.lit(0).cast("bigint"), F.size("own") + F.lit(k - 1).cast("bigint")), "own"), 1, k)
    return (own.select("segment", "user_id", F.posexplode(first).alias("rank", "place"))
            .join(places, ["segment", "place"]).join(games.select("item_id", "title"), "item_id")
            .select("user_id", (F.col("rank") + 1).alias("rank"), "item_id", "title"))

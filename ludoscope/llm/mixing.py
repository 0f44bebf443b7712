"""Mix document sources to target weights without sorting the corpus.

Every source gets a budget of words.  A source may be repeated up to ``cap``
times; what a small source cannot fill is shared among the others.  Which
documents fill the last, partial pass is decided by a hash of their id: sizes
are summed by source and hash bucket, the running sums show in which bucket the
budget ends, and only that bucket is divided further.  All documents below the
resulting hash threshold are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludoscope.session import ensure_checkpoint_dir

#: Bits of the hash that each of the nested histograms looks at.
BUCKET_BITS = 12
LEVELS = 3


def cyclic_weights(sources: DataFrame, source: str = "source", cycle: int = 3) -> DataFrame:
    """``source, weight``: sources in code-point order, null last, weigh 1 to ``cycle`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last()))
    return (sources.select(source).distinct()
            .select(source, ((place - 1) % cycle + 1).cast("double").alias("weight")))


def source_targets(totals: DataFrame, cap: float = 3.0) -> DataFrame:
    """Add ``target`` to ``source_size, weight`` rows, one for each source.

    The sizes of all sources are shared out by weight; a target stops at
    ``cap`` times its source's size and the excess goes to the other sources by
    weight, until none is above.  Sources that stop are those with the least
    room for their weight, so one running sum in that order finds the share.
    """
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "weight")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    stopped = F.coalesce(F.sum(cap * F.col("source_size")).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - stopped) / F.sum("weight").over(onward)
    return (totals.withColumn("_level", level)
            .withColumn("target", F.least(cap * F.col("source_size"),
                                          F.col("weight") * F.max("_level").over(everything)))
            .drop("_level"))


def _prefix(key: Column, level: int) -> Column:
    return F.shiftrightunsigned(key, 64 - BUCKET_BITS * level)


def mix_sources(docs: DataFrame, size: Column, weights: DataFrame | None = None,
                key: str = "doc_id", source: str = "source", cap: float = 3.0) -> DataFrame:
    """``key, source, size, source_size, target, taken`` for every row of ``docs``.

    ``taken`` counts the words that the mix takes from a document, repeats
    included: whole passes over its source, one pass more if its hash is below
    the threshold, and for the document at the threshold the words that are
    left of the budget.  Rows that share their key share that rest in
    proportion to size.  Null keys and sources are values like any other; an
    empty document gives 0; an empty table gives no rows.  ``weights`` holds
    ``source, weight``; without it sources weigh 1, 2, 3 in turn.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = (docs.select(F.col(key).alias("_id"), F.col(source).alias("_source"),
                         size.cast("long").alias("size"))
             .withColumn("_key", F.xxhash64(F.lit("mix"), "_id")).checkpoint())
    totals = sized.groupBy("_source").agg(F.sum("size").alias("source_size"))
    given = (weights if weights is not None else cyclic_weights(totals, "_source"))
    given = given.toDF("_named", "weight")
    budgets = source_targets(
        totals.join(given, F.col("_source").eqNullSafe(F.col("_named"))).drop("_named"), cap)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    cut = (budgets.withColumnRenamed("_source", "_budget").withColumn("_passes", passes)
           .withColumn("_left", F.col("target") - F.col("_passes") * F.col("source_size"))
           .withColumn("_prefix", F.lit(0).cast("long")).withColumn("_held", F.col("source_size"))
           .drop("weight").checkpoint())
    same_source = F.col("_source").eqNullSafe(F.col("_budget"))
    known = ["_budget", "source_size", "target", "_passes", "_left", "_prefix"]
    for level in range(1, LEVELS + 1):
        inside = _prefix(F.col("_key"), level - 1) == F.col("_prefix") if level > 1 else F.lit(True)
        running = Window.partitionBy("_budget").orderBy("_bucket")
        cut = (sized.join(cut.drop("_held"), same_source & inside)
               .groupBy(*known, _prefix(F.col("_key"), level).alias("_bucket"))
               .agg(F.sum("size").alias("_held"))
               .withColumn("_before", F.sum("_held").over(running) - F.col("_held"))
               .where((F.col("_before") <= F.col("_left"))
                      & (F.col("_left") < F.col("_before") + F.col("_held")))
               .withColumn("_left", F.col("_left") - F.col("_before"))
               .withColumn("_prefix", F.col("_bucket"))
               .select(*known, "_held").checkpoint())
    bucket = _prefix(F.col("_key"), LEVELS)
    extra = (F.when(bucket < F.col("_prefix"), F.col("size"))
             .when(bucket == F.col("_prefix"),
                   F.floor(F.col("_left") * F.col("size") / F.col("_held")))
             .otherwise(F.lit(0)))
    return (sized.join(cut, same_source, "left")
            .select(F.col("_id").alias(key), F.col("_source").alias(source), "size",
                    F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
                    F.coalesce("target", F.lit(0.0)).alias("target"),
                    F.coalesce(F.col("_passes") * F.col("size") + extra, F.lit(0)).cast("long")
                    .alias("taken")))

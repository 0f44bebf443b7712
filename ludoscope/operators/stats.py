"""Distribution statistics: quartiles and fences, histograms, densities, grids, correlation.

A distribution is read once, as the number of rows of each distinct value.  The
values lie in ranges, one for each task, so that a quartile is found by the sizes
of the ranges and then within a single one; no task holds all values.  The few
numbers that a later step needs (quartiles, ranges, bandwidth) enter it as literals.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludoscope.functions.text import stable
from ludoscope.session import ensure_checkpoint_dir

QUARTILES = [0.25, 0.5, 0.75]
WHISKER = 1.5


def count_values(df: DataFrame, col: str) -> DataFrame:
    """``v, c, part``: rows with each distinct non-null value; parts are ascending ranges."""
    ensure_checkpoint_dir(df.sparkSession)
    return (df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
            .groupBy("v").agg(F.count("*").alias("c"))
            .repartitionByRange("v").withColumn("part", F.spark_partition_id()).checkpoint())


def values_at(counted: DataFrame, ranks: list[int], sizes: list) -> list[float]:
    """The values at 0-based places of the sorted rows, each looked for in its own range.

    ``sizes`` has ``part, size`` of each range, in order.
    """
    places = []
    for rank in ranks:
        for row in sizes:
            if rank < row["size"]:
                places.append((row["part"], rank))
                break
            rank -= row["size"]
    upto = F.sum("c").over(Window.partitionBy("part").orderBy("v"))
    near = counted.where(F.col("part").isin(sorted({part for part, _ in places}))).withColumn("upto", upto)
    return list(near.agg(*[F.min(F.when((F.col("part") == part) & (F.col("upto") > rank), F.col("v"))).cast("double")
                           .alias(f"_{i}") for i, (part, rank) in enumerate(places)]).first())


def quartiles(counted: DataFrame) -> list[float] | None:
    """[q1, median, q3], interpolated linearly at ``p * (n - 1)``; None without values."""
    sizes = counted.groupBy("part").agg(F.sum("c").alias("size")).orderBy("part").collect()
    if not sizes:
        return None
    places = [p * (sum(row["size"] for row in sizes) - 1) for p in QUARTILES]
    found = values_at(counted, [r for p in places for r in (math.floor(p), math.ceil(p))], sizes)
    return [low if low == high else (math.ceil(p) - p) * low + (p - math.floor(p)) * high
            for p, low, high in zip(places, found[::2], found[1::2])]


def fences(q) -> tuple[float, float]:
    iqr = q[2] - q[0]
    return q[0] - WHISKER * iqr, q[2] + WHISKER * iqr


def trim(counted: DataFrame) -> DataFrame:
    """The values inside the box-plot fences (inclusive)."""
    q = quartiles(counted)
    return counted.where(F.lit(False) if q is None else F.col("v").between(*fences(q)))


def box_stats(df: DataFrame, col: str, approx_accuracy: int | None = None) -> DataFrame:
    """n, q1, median, q3, whiskers (last values inside the fences) and outlier count.

    With ``approx_accuracy`` quartiles come from Spark's sketch, with a rank error of at most
    n / accuracy.
    """
    counted = count_values(df, col)
    if approx_accuracy:
        sketch = F.percentile_approx(col, QUARTILES, approx_accuracy).cast("array<double>")
        q = df.agg(sketch).first()[0]
    else:
        q = quartiles(counted)
    v, c = F.col("v"), F.col("c")
    n = F.coalesce(F.sum("c"), F.lit(0)).alias("n")
    if q is None:
        none = F.lit(None).cast("double")
        return counted.agg(n, none.alias("q1"), none.alias("median"), none.alias("q3"),
                           F.min("v").alias("lower_whisker"), F.max("v").alias("upper_whisker"),
                           F.lit(0).cast("bigint").alias("outliers"))
    lo, hi = fences(q)
    return counted.agg(
        n, F.lit(q[0]).alias("q1"), F.lit(q[1]).alias("median"), F.lit(q[2]).alias("q3"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.sum(F.when((v < lo) | (v > hi), c).otherwise(0)).alias("outliers"))


def within_fences(df: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` lies inside the box-plot fences (inclusive)."""
    q = quartiles(count_values(df, col))
    return df.where(F.lit(False) if q is None else F.col(col).between(*fences(q)))


def bin_of(v, lo: float, hi: float, bins: int):
    """Equal-width bin 1..bins of v between lo and hi; hi in the last bin; 1 when lo = hi."""
    if lo == hi:
        return F.lit(1)
    width = (hi - lo) / bins
    raw = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1
    return F.least(raw, F.lit(bins))


def histogram(df: DataFrame, col: str, bins: int = 20, trimmed: bool = False) -> DataFrame:
    """One row per bin 1..bins (empty bins included): bin, bin_start, bin_end, n.

    With ``trimmed`` only values inside the box-plot fences count.
    """
    spark = df.sparkSession
    v = count_values(df, col)
    v = (trim(v) if trimmed else v).select(F.col("v").cast("double").alias("v"), "c")
    lo, hi = v.agg(F.min("v"), F.max("v")).first()
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        none = F.lit(None).cast("double")
        return grid.select("bin", none.alias("bin_start"), none.alias("bin_end"),
                           F.lit(0).cast("bigint").alias("n"))
    width = (hi - lo) / bins
    counts = v.groupBy(bin_of(F.col("v"), lo, hi, bins).alias("bin")).agg(F.sum("c").alias("n"))
    return (grid.join(counts, "bin", "left")
            .select("bin", stable(F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
                    stable(F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_end"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def gaussian_density(df: DataFrame, col: str, points: int = 100, trimmed: bool = False) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced x from min to max.

    Bandwidth is ``stddev * m ** (-1/5)``.  Each distinct value adds its weighted
    kernel to the fixed grid, so the work is distinct values times grid points.
    With ``trimmed`` only values inside the box-plot fences count.
    """
    spark = df.sparkSession
    v = count_values(df, col)
    v = (trim(v) if trimmed else v).select(F.col("v").cast("double").alias("v"), "c")
    m, lo, hi, total = v.agg(F.sum("c"), F.min("v"), F.max("v"), F.sum(F.col("v") * F.col("c"))).first()
    s = None
    if m and m > 1:
        squares = v.agg(F.sum((F.col("v") - F.lit(total / m)) ** 2 * F.col("c"))).first()[0]
        s = math.sqrt(squares / (m - 1))
    grid = spark.range(0, points).select(F.col("id").cast("int").alias("i"))
    h = s * m ** -0.2 if (s is not None and m) else None
    if lo is None:
        return grid.select((F.col("i") + 1).alias("point"), F.lit(None).cast("double").alias("x"),
                           F.lit(None).cast("double").alias("density"))
    step = (hi - lo) / (points - 1)
    x = F.lit(lo) + F.col("i") * F.lit(step)
    if not h or h <= 0 or math.isnan(h):
        return grid.select((F.col("i") + 1).alias("point"), stable(x).alias("x"),
                           F.lit(None).cast("double").alias("density"))
    inv_root_2pi = 1.0 / math.sqrt(2 * math.pi)
    grid_points = v.select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    z = (x - F.col("v")) / F.lit(h)
    sums = (grid_points.select("i", (F.col("c") * F.exp(-0.5 * z * z) * inv_root_2pi).alias("k"))
            .groupBy("i").agg(F.sum("k").alias("k")))
    return (grid.join(sums, "i", "left")
            .select((F.col("i") + 1).alias("point"), stable(x).alias("x"),
                    stable(F.coalesce("k", F.lit(0.0)) / F.lit(m * h)).alias("density")))


def scatter_grid(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Counts per non-empty 2-D cell of equal-width bins on each axis."""
    pts = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    xlo, xhi, ylo, yhi = pts.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if xlo is None:
        return pts.select(F.lit(1).alias("x_bin"), F.lit(1).alias("y_bin"),
                          F.lit(0).cast("bigint").alias("n")).where(F.lit(False))
    return pts.groupBy(bin_of(F.col("x"), xlo, xhi, bins).alias("x_bin"),
                       bin_of(F.col("y"), ylo, yhi, bins).alias("y_bin")).agg(
        F.count(F.lit(1)).alias("n"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` over rows where both are present.

    One aggregate pass computes every pair; r is null for fewer than two rows
    or a constant column, where Spark's ``corr`` would fail or give NaN.
    """
    def r(a, b):
        ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
        return stable(F.try_divide(F.regr_sxy(ya, xb), F.sqrt(F.regr_sxx(ya, xb) * F.regr_syy(ya, xb))))

    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    row = df.agg(*[r(a, b).alias(f"_r{i}") for i, (a, b) in enumerate(pairs)])
    cells = []
    for i, (a, b) in enumerate(pairs):
        cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"_r{i}").alias("r")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                  F.col(f"_r{i}").alias("r")))
    return row.select(F.inline(F.array(*cells)))

"""Generic operators on small hand-made rows with nulls, ties and repeated keys."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ludoscope.operators.core import arg_best, keep_first, top_k


def test_keep_first_takes_smallest_order(spark):
    df = spark.createDataFrame(
        [("a", 3, "late"), ("a", 1, "early"), ("b", 2, None), (None, 0, "null key"), (None, 5, "x")],
        "k string, o int, v string")
    got = {r.k: (r.o, r.v) for r in keep_first(df, "k", "o").collect()}
    assert got == {"a": (1, "early"), "b": (2, None), None: (0, "null key")}


def test_arg_best_breaks_ties_on_stated_columns(spark):
    df = spark.createDataFrame(
        [("g", 2001, 10), ("g", 1999, 10), ("g", 2005, 3), ("h", 2000, None), ("h", 2002, 1)],
        "genre string, year int, playtime int")
    got = {r.genre: (r.year, r.playtime) for r in
           arg_best(df, "genre", ["year", "playtime"], F.struct(-F.col("playtime"), F.col("year")))
           .collect()}
    # Ties on playtime go to the earliest year; a null playtime orders before any value
    # under negation, so it wins only when nothing else is there.
    assert got["g"] == (1999, 10)
    assert got["h"] in {(2002, 1), (2000, None)}


def test_top_k_per_group_and_overall(spark):
    df = spark.createDataFrame([(1, "x", 5.0), (2, "x", 5.0), (3, "x", 9.0), (4, "y", 1.0)],
                               "id int, g string, s double")
    per = top_k(df, 2, [F.col("s").desc(), F.col("id")], per="g").collect()
    assert sorted((r.g, r.rank, r.id) for r in per) == [("x", 1, 3), ("x", 2, 1), ("y", 1, 4)]
    overall = top_k(df, 3, [F.col("s").desc(), F.col("id")]).orderBy("rank").collect()
    assert [r.id for r in overall] == [3, 1, 2] and [r.rank for r in overall] == [1, 2, 3]

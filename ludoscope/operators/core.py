"""First row per key, arg-max and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys, order: str) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value.

    Written as a grouped ``min_by`` rather than a window, so Spark combines
    map-side: a key repeated millions of times costs one row per partition in
    the shuffle instead of landing whole in one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*others), F.col(order)).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others]))


def arg_best(df: DataFrame, keys, pick, order: Column) -> DataFrame:
    """Per key, the ``pick`` columns of the row with the smallest ``order``.

    ``order`` is usually a struct such as ``(-playtime, year)`` so ties break
    on a stated column.  Map-side combinable like ``keep_first``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    pick = [pick] if isinstance(pick, str) else list(pick)
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*pick), order).alias("_best"))
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in pick]))


def top_k(df: DataFrame, k: int, order, per=None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a list of sort columns), per group or overall.

    Per group this is ``row_number() <= k``, which Spark plans with a
    group limit before the shuffle.  Overall it is a ``TakeOrderedAndProject``
    followed by numbering the at most ``k`` rows left.
    """
    order = list(order)
    if per:
        per = [per] if isinstance(per, str) else list(per)
        w = Window.partitionBy(*per).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))

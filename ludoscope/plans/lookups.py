"""A batch of genre and year lookups, answered from stored tables.

Each kind of lookup joins the keys that were asked for to its table.  The tables of
user playtime and yearly scores are partitioned by that key, so Spark reads only the
partitions that some request names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.plans import genre as G
from ludoscope.plans import scores as S

#: Lookup: stored table, column asked for, its type, and the query over the table.
LOOKUPS = {
    "top_year_for_genre": ("genre_year_playtime", "genre", "string", G.top_year),
    "top_user_for_genre": ("genre_user_playtime", "genre", "string", G.top_user),
    "most_recommended": ("item_year_score", "posted_year", "int", S.most_recommended),
    "least_recommended": ("item_year_score", "posted_year", "int", S.least_recommended),
    "sentiment_for_year": ("release_year_sentiment", "release_year", "int", S.sentiment_for_year),
}
#: Table whose keys make up all requests of a kind, where it is not the lookup's own.
ALL_KEYS = {"top_user_for_genre": "genre_year_playtime"}


def every_request(read: Callable[[str], DataFrame]) -> DataFrame:
    """``lookup, argument`` for every genre and year that the stored tables have."""
    asked = [read(ALL_KEYS.get(name, table)).select(F.lit(name).alias("lookup"), F.col(key).cast("string").alias("argument"))
             .distinct() for name, (table, key, _, _) in LOOKUPS.items()]
    return reduce(DataFrame.unionByName, asked)


def answer_lookup(read: Callable[[str], DataFrame], requests: DataFrame, name: str) -> DataFrame:
    """``argument, answer`` for the requests of one kind; an unknown key has an empty answer."""
    table, key, kind, query = LOOKUPS[name]
    asked = requests.where(F.col("lookup") == name).select("argument").distinct()
    keys = asked.select(F.expr(f"try_cast(argument as {kind})").alias(key)).where(F.col(key).isNotNull())
    rows = query(read(table).join(keys, key, "left_semi"))
    shown = sorted((c for c in rows.columns if c not in (key, "score")), key=lambda c: c != "rank")
    answers = rows.groupBy(F.col(key).cast("string").alias("argument")).agg(
        F.to_json(F.sort_array(F.collect_list(F.struct(*shown))), {"ignoreNullFields": "false"}).alias("answer"))
    return asked.join(answers, "argument", "left").select(
        F.lit(name).alias("lookup"), "argument", F.coalesce("answer", F.lit("[]")).alias("answer"))


def answer_lookups(read: Callable[[str], DataFrame], requests: DataFrame) -> DataFrame:
    """``lookup, argument, answer`` for each distinct request of ``lookup, argument``.

    ``read`` gives a stored table by name.  The answer is a JSON array of the rows of that
    query, by rank, without the column asked for and the score.
    """
    return reduce(DataFrame.unionByName, [answer_lookup(read, requests, name) for name in LOOKUPS])

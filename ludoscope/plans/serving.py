"""Answer the service queries from a published build instead of the raw exports.

A ``Warehouse`` reads the tables ``full_build`` published.  Arguments become
filters on the stored tables: the genre playtime tables and the yearly scores
are partitioned on the filtered key, so a single-key answer scans one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludoscope.plans import genre as G
from ludoscope.plans import recommend as R
from ludoscope.plans import scores as S
from ludoscope.sources.store import TableStore


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def top_year_for_genre(self, genre: str | None = None) -> DataFrame:
        return G.top_year_for_genre(self.table("genre_year_playtime"), genre)

    def top_user_for_genre(self, genre: str | None = None) -> DataFrame:
        return G.top_user_for_genre(self.table("genre_user_playtime"), genre)

    def most_recommended(self, year: int | None = None) -> DataFrame:
        return S.most_recommended(self.table("item_year_score"), year)

    def least_recommended(self, year: int | None = None) -> DataFrame:
        return S.least_recommended(self.table("item_year_score"), year)

    def sentiment_for_year(self, year: int | None = None) -> DataFrame:
        return S.sentiment_for_year(self.table("release_year_sentiment"), year)

    def recommend_for_user(self, user_id: str | None = None, seed: str = "0") -> DataFrame:
        return R.recommend_for_user(self.table("ownership"), self.table("games"),
                                    self.table("item_features"), user_id, 5, seed)

"""Lazily derived tables of one source folder, shared by every job of a run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ludoscope.plans import build as B
from ludoscope.sources.tables import RawInputs


class GameData:
    """Raw inputs and the tables built from them, each a lazy DataFrame."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.raw = RawInputs(spark, source_dir)

    @cached_property
    def games_detail(self) -> DataFrame:
        return B.games_detail(self.raw.game_catalog)

    @cached_property
    def games(self) -> DataFrame:
        return self.games_detail.select(*B.GAME_COLUMNS)

    @cached_property
    def item_label_rows(self) -> DataFrame:
        return B.item_label_rows(self.raw.game_catalog)

    @cached_property
    def item_labels(self) -> DataFrame:
        return self.item_label_rows.select("item_id", "block", "label", "pos")

    @cached_property
    def reviews(self) -> DataFrame:
        return B.build_reviews(self.raw.user_reviews, self.raw.sentiment_lexicon)

    @cached_property
    def ownership(self) -> DataFrame:
        return B.build_ownership(self.raw.user_libraries)

    @cached_property
    def genre_facts(self) -> DataFrame:
        return B.build_genre_facts(self.item_labels, self.games, self.ownership)

    @cached_property
    def genre_year_playtime(self) -> DataFrame:
        return B.build_genre_year_playtime(self.item_labels, self.games, self.ownership)

    @cached_property
    def genre_user_playtime(self) -> DataFrame:
        return B.build_genre_user_playtime(self.item_labels, self.games, self.ownership)

    @cached_property
    def item_year_score(self) -> DataFrame:
        return B.build_item_year_score(self.games, self.reviews)

    @cached_property
    def release_year_sentiment(self) -> DataFrame:
        return B.build_release_year_sentiment(self.games, self.reviews)

    @cached_property
    def item_features(self) -> DataFrame:
        return B.build_item_features(self.games, self.item_labels, self.item_year_score)

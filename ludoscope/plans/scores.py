"""Yearly best and worst rated games, and review sentiment per release year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.operators.core import top_k

DECIMALS = 9


def _ranked(item_year_score: DataFrame, year, k: int, descending: bool) -> DataFrame:
    scored = item_year_score.where(F.col("score").isNotNull())
    if year is not None:
        scored = scored.where(F.col("posted_year") == F.lit(int(year)))
    key = F.round("score", DECIMALS)
    order = [key.desc() if descending else key.asc(), F.col("item_id").asc()]
    return (top_k(scored, k, order, per="posted_year")
            .select("posted_year", "rank", "item_id", "title", "score"))


def most_recommended(item_year_score: DataFrame, year=None, k: int = 3) -> DataFrame:
    """Per review year, the k highest-scoring games (ties: smallest item_id)."""
    return _ranked(item_year_score, year, k, True)


def least_recommended(item_year_score: DataFrame, year=None, k: int = 3) -> DataFrame:
    """Per review year, the k lowest-scoring games by the same score."""
    return _ranked(item_year_score, year, k, False)


def sentiment_for_year(release_year_sentiment: DataFrame, year=None) -> DataFrame:
    """Negative, neutral and positive review counts per release year."""
    df = release_year_sentiment
    if year is not None:
        df = df.where(F.col("release_year") == F.lit(int(year)))
    return df.select("release_year", "negative", "neutral", "positive")


def sentiment_for_posted_year(reviews: DataFrame, year: int | None = None) -> DataFrame:
    """Negative, neutral and positive reviews written in each year; ``year`` keeps one year."""
    if year is not None:
        reviews = reviews.where(F.col("posted_year") == year)
    return reviews.groupBy("posted_year").agg(*[
        F.count_if(F.col("sentiment") == i).alias(name)
        for i, name in enumerate(["negative", "neutral", "positive"])])

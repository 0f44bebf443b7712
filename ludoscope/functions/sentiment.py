"""Lexicon sentiment scoring.

A review's tokens are the maximal runs of Unicode letters in its lower-cased
text.  A token found among the lexicon's ``word`` entries contributes its
polarity, multiplied by a negator's polarity when the token just before it is
a ``negator``.  Polarity is the mean contribution (0 without any); the class is
2 above zero, 0 below zero and 1 at zero.  Weights stay DECIMAL, so the sign
test is exact and independent of summation order.

Tokens are joined to the lexicon table, which Spark sends to every task if it is
small and deals out with the tokens if it is not.  Only sums for each distinct
text come back to the reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludoscope.functions.text import _col

TOKEN = r"(\p{L}+)"
WEIGHT = "decimal(4,2)"
# Contributions are products of two weights: whole numbers of a ten-thousandth.
UNIT = 10_000


def tokens(review) -> Column:
    return F.regexp_extract_all(F.lower(_col(review)), F.lit(TOKEN), 1)


def _entries(lexicon: DataFrame, kind: str, word: str, polarity: str) -> DataFrame:
    """Words of one kind, each once."""
    return (lexicon.where((F.col("kind") == kind) & F.col("word").isNotNull() & F.col("polarity").isNotNull())
            .groupBy(F.col("word").alias(word)).agg(F.max(F.col("polarity").cast(WEIGHT)).alias(polarity)))


def text_polarity(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``text_key, total, n`` for each text (``text_key, tokens``) with a word of the lexicon.

    A text that occurs several times has as many times the total and the number of its
    contributions, which gives the same mean.
    """
    pairs = F.transform("tokens", lambda token, i: F.struct(
        token.alias("word"), F.get("tokens", i - 1).alias("before")))
    factor = F.coalesce("factor", F.lit(1).cast(WEIGHT))
    return (texts.select("text_key", F.inline(pairs))
            .join(_entries(lexicon, "word", "word", "weight"), "word")
            .join(_entries(lexicon, "negator", "before", "factor"), "before", "left")
            .groupBy("text_key").agg(F.sum((F.col("weight") * factor * UNIT).cast("long")).alias("total"),
                                     F.count("*").alias("n")))


def sentiment_class(total) -> Column:
    """2 when the polarity is above zero, 0 below zero, else 1."""
    t = _col(total)
    return (F.when(t > 0, F.lit(2)).when(t < 0, F.lit(0)).otherwise(F.lit(1))).cast("int")


def mean_polarity(total, n) -> Column:
    """The mean of ``n`` contributions that add up to ``total`` units."""
    return F.coalesce(F.try_divide(_col(total).cast("double"), (_col(n) * UNIT).cast("double")), F.lit(0.0))


def score_reviews(df: DataFrame, review_col: str, lexicon: DataFrame,
                  polarity_col: str = "polarity", sentiment_col: str = "sentiment") -> DataFrame:
    """Add polarity (DOUBLE) and sentiment (INT) columns scored from ``review_col``.

    ``df`` is read twice.  In a stream, score the stored rows of a batch.
    """
    key = F.sha2(F.col(review_col), 256)
    texts = df.select(key.alias("text_key"), tokens(review_col).alias("tokens"))
    scores = text_polarity(texts, lexicon).withColumnRenamed("text_key", "_key")
    return (df.join(scores, key == F.col("_key"), "left")
            .withColumn(polarity_col, mean_polarity("total", "n"))
            .withColumn(sentiment_col, sentiment_class("total"))
            .drop("_key", "total", "n"))

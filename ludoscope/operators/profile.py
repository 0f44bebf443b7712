"""Column profiles, first examples and frequency reports of any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludoscope.operators.core import top_k

NUMERIC = (T.IntegralType, T.DecimalType, T.FloatType, T.DoubleType)


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Per top-level column: type, kind, row count and non-null count, in one pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    cells = [F.struct(F.lit(f.name).alias("column_name"),
                      F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.lit("numeric" if isinstance(f.dataType, NUMERIC) else "categorical")
                      .alias("kind"),
                      F.col("_rows").alias("row_count"), F.col(f"_nn{i}").alias("non_null"))
             for i, f in enumerate(fields)]
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*cells)))


def as_text(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c, {"ignoreNullFields": "false"})
    return c.cast("string")


def first_examples(table_name: str, df: DataFrame, order: str = "line_no") -> DataFrame:
    """First non-null value (as text) of every column, by ``order``; all-null columns left out."""
    fields = [f for f in df.schema.fields if f.name != order]
    firsts = df.agg(*[
        F.min(F.when(F.col(f"`{f.name}`").isNotNull(), F.struct(F.col(order), as_text(f).alias("t"))))
        .alias(f"_f{i}") for i, f in enumerate(fields)])
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_f{i}.t").alias("example"),
                      F.col(f"_f{i}").isNotNull().alias("_has"))
             for i, f in enumerate(fields)]
    return (firsts.select(F.inline(F.array(*cells))).where("_has")
            .select(F.lit(table_name).alias("table_name"), "column_name", "example"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def token_share(tokens: DataFrame, k: int = 10) -> DataFrame:
    """Top-k tokens by count (ties: smaller token) with their percent of all tokens.

    ``tokens`` has one row per token occurrence in column ``token``.
    """
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    top = top_k(counts, k, [F.col("n").desc(), F.col("token").asc()])
    return top.select(F.col("rank").cast("int"), "token", "n",
                      (F.lit(100.0) * F.col("n") / total).alias("percent"))


def word_weights(words: DataFrame, stop_words: DataFrame, k: int = 200) -> DataFrame:
    """Top-k words by count (ties: smaller word), scaled to the commonest.

    ``words`` has one row per word occurrence in column ``word``.  Counting
    happens before stop words are removed, so the anti-join sees one row per
    distinct word.
    """
    counts = (words.where(F.length("word") >= 2).groupBy("word")
              .agg(F.count(F.lit(1)).alias("n")))
    kept = counts.join(stop_words.select("word").distinct(), "word", "left_anti")
    top = top_k(kept, k, [F.col("n").desc(), F.col("word").asc()])
    return top.select(F.col("rank").cast("int"), "word", "n",
                      (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"))

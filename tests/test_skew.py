"""Hot keys: one account holds about a third of the library rows and one game sits in
most lists.  Results must equal the DuckDB statements, and the aggregations over the
hot keys must combine map-side (partial aggregates before the shuffle)."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ludoscope import jobs
from ludoscope.plans import build_sql, genre_sql, recommend_sql
from tests.conftest import duck_views
from tests.helpers import rows_of, rows_of_duck

COPIES = 60


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    src = f"{data_root}/sf0.001"
    out = str(tmp_path_factory.mktemp("skewed"))
    for name in ["game_catalog", "user_reviews", "sentiment_lexicon", "stop_words", "literal_lines"]:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    libs = spark.read.parquet(f"{src}/user_libraries.parquet")
    hot_game = spark.read.parquet(f"{src}/game_catalog.parquet").where("id IS NOT NULL").orderBy(
        "line_no").first().id
    biggest = libs.orderBy(F.size("items").desc(), "line_no").first()
    top = libs.agg(F.max("line_no")).first()[0] + 1
    # The hot account re-exported many times, each copy with a different playtime.
    copies = (libs.where(F.col("line_no") == biggest.line_no)
              .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
              .withColumn("k", F.col("k").cast("bigint"))
              .withColumn("line_no", F.col("line_no") + top * (F.col("k") + 1))
              .withColumn("items", F.transform("items", lambda i: i.withField(
                  "playtime_forever", i["playtime_forever"] + F.col("k"))))
              .drop("k"))
    # Every other library also owns the hot game.
    rest = libs.withColumn("items", F.concat(
        F.coalesce("items", F.array().cast(libs.schema["items"].dataType)),
        F.array(F.struct(F.lit(hot_game).alias("item_id"), F.lit("Hot").alias("item_name"),
                         F.lit(7).cast("bigint").alias("playtime_forever"),
                         F.lit(0).cast("bigint").alias("playtime_2weeks")))))
    rest.unionByName(copies).coalesce(1).write.parquet(f"{out}/user_libraries.parquet")
    return out


@pytest.mark.parametrize("name,sql", [
    ("build_ownership", build_sql.OWNERSHIP_SQL),
    ("build_genre_year_playtime", build_sql.GENRE_YEAR_PLAYTIME_SQL),
    ("build_genre_user_playtime", build_sql.GENRE_USER_PLAYTIME_SQL),
    ("top_user_for_genre", genre_sql.TOP_USER_FOR_GENRE_SQL),
    ("genre_year_playtime_first_owner", genre_sql.GENRE_YEAR_PLAYTIME_FIRST_OWNER_SQL),
    ("recommendation_seeds", recommend_sql.SEEDS_SQL),
    ("recommend_for_user", recommend_sql.RECOMMEND_FOR_USER_SQL),
])
def test_skewed_results(spark, skewed, name, sql):
    got = getattr(jobs, name)(spark, skewed)
    assert rows_of(got) == rows_of_duck(duck_views(skewed).sql(sql))


def test_hot_account_share(spark, skewed):
    own = jobs.build_ownership(spark, skewed)
    total = own.count()
    top = own.groupBy("user_id").count().orderBy(F.col("count").desc()).first()["count"]
    assert top >= total / 4

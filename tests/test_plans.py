"""Plan properties: pushdown, no Python evaluation in SQL-only jobs, stable results."""

import pytest
from pyspark.sql import functions as F

from ludoscope import jobs
from ludoscope.functions.text import as_clean_id, as_integer_id, clean_text
from ludoscope.plans import build as B
from ludoscope.plans.model import GameData
from tests.helpers import rows_of


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BUILT = ["games", "reviews", "ownership", "genre_year_playtime", "genre_user_playtime",
         "item_year_score", "item_features"]


@pytest.mark.parametrize("name", BUILT)
def test_builds_run_without_python(spark, data_root, name):
    plan = plan_text(getattr(GameData(spark, f"{data_root}/sf0.001"), name))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "FlatMapCoGroupsInPandas" not in plan


@pytest.mark.parametrize("name", ["top_user_for_genre", "most_recommended", "review_word_weights",
                                  "genre_year_playtime_first_owner", "orphan_item_refs"])
def test_queries_run_without_python(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_are_pruned(spark, data_root):
    plan = plan_text(GameData(spark, f"{data_root}/sf0.001").ownership)
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "item_name" not in read_schema and "account_id" not in read_schema


def test_genre_argument_equals_filtered_all_genres(spark, data_root):
    folder = f"{data_root}/sf0.001"
    all_rows = jobs.top_year_for_genre(spark, folder)
    genre = all_rows.orderBy("genre").first().genre
    one = jobs.top_year_for_genre(spark, folder, genre.upper())
    assert rows_of(one) == rows_of(all_rows.where(F.lower("genre") == genre.lower()))
    users = jobs.top_user_for_genre(spark, folder)
    assert rows_of(jobs.top_user_for_genre(spark, folder, genre)) == rows_of(
        users.where(F.lower("genre") == genre.lower()))


def test_year_argument_equals_filtered_all_years(spark, data_root):
    folder = f"{data_root}/sf0.001"
    all_rows = jobs.most_recommended(spark, folder)
    year = all_rows.first().posted_year
    assert rows_of(jobs.most_recommended(spark, folder, year)) == rows_of(
        all_rows.where(F.col("posted_year") == year))


def test_user_playtime_sums_to_genre_playtime(spark, data_root):
    d = GameData(spark, f"{data_root}/sf0.001")
    per_user = d.genre_user_playtime.groupBy("genre", "release_year").agg(F.sum("playtime").alias("p"))
    joined = d.genre_year_playtime.join(per_user, ["genre", "release_year"])
    assert joined.where(F.col("p") != F.col("playtime")).count() == 0


def test_scores_in_range(spark, data_root):
    d = GameData(spark, f"{data_root}/sf0.01")
    bad = d.item_year_score.where((F.col("score") < 0) | (F.col("score") > 3)).count()
    assert bad == 0


def test_only_records_that_may_repeat_are_compared_row_by_row(spark):
    # Made-up libraries: a record twice, a game twice in one record, and nulls.
    games = [("1", "a", 5, 0), ("2", "b", None, 0)]
    rows = [(0, "u", 2, "x", "l", games), (1, "u", 2, "x", "l", games), (2, "v", None, "x", None, games + games),
            (3, "w", 1, "x", "l", games[:1]), (4, None, 0, None, None, None), (5, "u", 3, "x", "l", games)]
    libraries = spark.createDataFrame(rows, "line_no long, user_id string, items_count long, account_id string, "
                                      "user_url string, items array<struct<item_id:string,item_name:string,"
                                      "playtime_forever:long,playtime_2weeks:long>>")
    got = B.distinct_owned(libraries)
    assert rows_of(got) == rows_of(B.library_elements(libraries).select(*B.OWNERSHIP_COLUMNS).distinct())
    plan = B.build_ownership(libraries)._jdf.queryExecution().optimizedPlan().toString()
    alone = plan[plan.index("Union"):plan.index("LeftAnti")]
    assert "Generate" in alone and "Aggregate" not in alone


def test_numeric_ids_are_cleaned_like_text(spark):
    texts = ["12", " 12 ", "1,2", "'12'", "x", "", None, "12.5", "\u00a012\u2003", "99999999999999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "v string")
    assert rows.where(as_clean_id("v").eqNullSafe(as_integer_id(clean_text("v")))).count() == len(texts)

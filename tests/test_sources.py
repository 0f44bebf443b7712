"""Raw-export readers: gzip JSON lines and gzip Python-literal text."""

import gzip
import json
import os

from pyspark.sql import functions as F

from ludoscope.plans import build as B
from ludoscope.sources.store import TableStore
from ludoscope.sources.tables import read_json_lines, scan_table
from tests.golden import GAMES
from tests.helpers import rows_of

GAME_FIELDS = ["line_no", "id", "title", "app_name", "publisher", "developer", "url", "reviews_url",
               "release_date", "price", "early_access", "genres", "tags", "specs"]


def test_gzip_json_lines_round_trip(spark, scratch):
    path = os.path.join(scratch, "games.json.gz")
    with gzip.open(path, "wt", encoding="utf-8") as f:
        for row in GAMES:
            f.write(json.dumps(dict(zip(GAME_FIELDS, row))) + "\n")
    df = read_json_lines(spark, path, "game_catalog")
    from ludoscope.sources.schemas import GAME_CATALOG
    assert rows_of(df) == rows_of(spark.createDataFrame(GAMES, GAME_CATALOG))
    assert B.build_games(df).count() == 5


def test_scan_table_prunes_and_filters(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "w"))
    store.write({"t": spark.range(100).withColumn("g", F.col("id") % 3)})
    path = store.table_path("t", store.current_version("t"))
    df = scan_table(spark, path, ["id"], F.col("g") == 1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(g), EqualTo(g,1)]" in plan
    assert df.count() == 33


def test_partitioned_table_keeps_declared_types(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "p"))
    # Made-up labels: one looks like a number, one needs escaping in a folder name, two are blank.
    df = spark.createDataFrame([("1990", 5, 1), ("a/b: c", 7, 2), ("RPG", 1, 3), ("", 4, 4), (None, 6, 5)],
                               "genre string, playtime int, k long")
    store.write({"t": df}, partition_by={"t": ["genre"]})
    back = store.read("t")
    assert back.schema == df.schema
    assert rows_of(back) == rows_of(df)


def test_store_appends_and_replaces(spark, scratch):
    from ludoscope.sources.store import new_version
    store = TableStore(spark, os.path.join(scratch, "a"))
    store.write({"h": spark.range(3)})
    v = new_version()
    store.stage("h", spark.range(10, 12), v)
    store.commit(v, ["h"], appended=["h"])
    assert sorted(r.id for r in store.read("h").collect()) == [0, 1, 2, 10, 11]
    # A staged but uncommitted append is invisible.
    store.stage("h", spark.range(20, 22), new_version())
    assert store.read("h").count() == 5
    store.write({"h": spark.range(100, 101)})
    assert [r.id for r in store.read("h").collect()] == [100]


def test_json_export_without_line_numbers(spark, scratch):
    path = f"{scratch}/games.json.gz"
    with gzip.open(path, "wt") as file:
        file.write('{"id": "1", "title": "a", "price": NaN}\n{"id": "2", "price": "Starting at $.99"}\n')
    rows = read_json_lines(spark, path, "game_catalog").orderBy("line_no").collect()
    assert [r["id"] for r in rows] == ["1", "2"] and rows[0]["line_no"] < rows[1]["line_no"]
    assert rows[0]["price"] is None


def test_dollar_amount_without_leading_digit(spark):
    from ludoscope.functions.price import normalize_price

    df = spark.createDataFrame([("Starting at $.99",)], "price string")
    assert df.select(normalize_price("price")).first()[0] == 0.99


def test_bad_json_lines_are_kept_apart(spark):
    from ludoscope.sources.tables import parse_json_lines
    # Made-up catalogue lines: bare NaN means missing, the text "NaN" is a title.
    good = ['{"id":NaN,"title":"NaN","genres":NaN,"tags":["a",NaN],"price":4.99}', '{"id":5,"early_access":"x"}']
    bad = ['{"id":"1","title":"x"', "[1]", "", "null", "nonsense", '{"id":"7"} trailing', None]
    lines = spark.createDataFrame(list(enumerate(good + bad)), "line_no long, line string")
    records = [r.record for r in parse_json_lines(lines, "game_catalog").orderBy("line_no").collect()]
    assert [(r.id, r.title, r.genres, r.tags, r.price, r.early_access) for r in records[:2]] == [
        (None, "NaN", None, ["a", None], "4.99", None), ("5", None, None, None, None, None)]
    assert records[2:] == [None] * len(bad)

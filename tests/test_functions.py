"""Column transforms on small hand-made values, odd ones included."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ludoscope.functions.dates import posted_year, release_year
from ludoscope.functions.price import is_free, normalize_price
from ludoscope.functions.sentiment import sentiment_class
from ludoscope.functions.text import clean_list, clean_text, title_case
from ludoscope.functions.words import dash_tokens, words


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_price(spark):
    vals = ["Free Demo", "Starting at $449.00", "Install Now", "4.99", None, "Starting soon",
            " 9.99 ", "\t12\n", "Free to Play", "Third-party", "Starting at $5", ".5"]
    got = [r[0] for r in one_col(spark, vals).select(normalize_price("v")).collect()]
    assert got == [0.0, 449.0, 0.0, 4.99, None, 0.0, 9.99, 12.0, 0.0, 0.0, 5.0, 0.5]
    free = [r[0] for r in one_col(spark, vals).select(is_free("v")).collect()]
    assert free == [True, False, False, False, False, False, False, False, True, False, False, False]


def test_release_year(spark):
    vals = ["Jun 2011", "Soon", "2017 - 2018", "20170615", "9999", "  2013-12-28\t", None,
            "Oct 14, 2015", "1677-01-01", "2262"]
    got = [r[0] for r in one_col(spark, vals).select(release_year("v")).collect()]
    assert got == [2011, None, None, None, None, 2013, None, 2015, None, 2262]


def test_posted_year(spark):
    vals = ["Posted May 5, 2014.", "Posted May 20.", "2014 or 2015", None]
    got = [r[0] for r in one_col(spark, vals).select(posted_year("v")).collect()]
    assert got == [2014, None, 2014, None]


def test_clean_text(spark):
    vals = ["http://a.com/b", "\t Gamma's [HD]\n", "A{b}c;d\"e", " Mixed CASE ", None, ""]
    got = [r[0] for r in one_col(spark, vals).select(clean_text("v")).collect()]
    assert got == ["httpa.comb", "gammas hd", "abcde", "mixed case", None, ""]


def test_clean_list(spark):
    df = spark.createDataFrame([(["a,b", "c"],)], "v array<string>")
    assert df.select(clean_list("v")).first()[0] == "ab-c"


def test_title_case():
    assert title_case("sci-fi") == "Sci-Fi"
    assert title_case("RPG") == "Rpg"
    assert title_case("free to play") == "Free To Play"


def test_sentiment_class(spark):
    df = spark.createDataFrame([(0.01,), (0.0,), (-0.01,)], "p double")
    assert [r[0] for r in df.select(sentiment_class("p")).collect()] == [2, 1, 0]


def test_words_and_tokens(spark):
    df = one_col(spark, ["It's a 'quoted' GG-wp 10/10 ''' x", "a--b-", None])
    got = [r[0] for r in df.select(words("v")).collect()]
    assert got[0] == ["it's", "a", "quoted", "gg", "wp", "10", "10", "", "x"]
    toks = [r[0] for r in df.select(dash_tokens("v")).collect()]
    assert toks[1] == ["a", "", "b", ""]
    assert toks[2] is None


@pytest.mark.parametrize("values,expected", [([1.0, 2.0, 3.0, 10.0], (1.75, 2.5, 4.75, 1.0, 3.0, 1))])
def test_box_stats(spark, values, expected):
    from ludoscope.operators.stats import box_stats
    df = one_col(spark, values, "double")
    r = box_stats(df, "v").first()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outliers) == expected


def test_correlation_constant_column_is_null(spark):
    from ludoscope.operators.stats import correlation_matrix
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    r = {(x.col_a, x.col_b): x.r for x in correlation_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None and r[("b", "a")] is None and r[("b", "b")] is None
    assert math.isclose(r[("a", "a")], 1.0)


def test_histogram_edges(spark):
    from ludoscope.operators.stats import histogram
    h = histogram(one_col(spark, [0.0, 5.0, 10.0, 10.0], "double"), "v", 20).orderBy("bin").collect()
    assert len(h) == 20 and h[0].n == 1 and h[10].n == 1 and h[19].n == 2
    same = histogram(one_col(spark, [3.0, 3.0], "double"), "v", 20).orderBy("bin").collect()
    assert same[0].n == 2 and sum(r.n for r in same) == 2


def test_dense_codes(spark):
    from ludoscope.operators.encode import dense_codes
    vals = spark.createDataFrame([("c", 10.0), ("c", 2.0), ("d", 2.0), ("c", 7.5)], "g string, v double")
    got = {(r.g, r.v): r.code for r in dense_codes(vals, "g", ["v"], parts=3).collect()}
    assert got == {("c", 2.0): 0, ("c", 7.5): 1, ("c", 10.0): 2, ("d", 2.0): 0}


def test_token_share(spark):
    from ludoscope.operators.profile import token_share
    toks = one_col(spark, ["a-b", "a", "c"]).select(F.explode(dash_tokens("v")).alias("token"))
    got = [(r.token, r.percent) for r in token_share(toks).orderBy("rank").collect()]
    assert got == [("a", 50.0), ("b", 25.0), ("c", 25.0)]


def test_lexicon_of_any_size(spark):
    """Made-up words; each review holds one word, half of them after a negator."""
    from ludoscope.functions.sentiment import score_reviews
    letters = [chr(97 + i) for i in range(26)]
    made = [x + y + z for x in letters[:5] for y in letters for z in letters][:3000]
    lexicon = spark.createDataFrame(
        [(w, 0.5 if i % 3 else -0.25, "word") for i, w in enumerate(made)] + [("never", -0.5, "negator")],
        "word string, polarity double, kind string")
    reviews = spark.createDataFrame(
        [(i, ("Never " if i % 2 else "so ") + w.upper()) for i, w in enumerate(made)] + [(-1, None)],
        "i int, review string")
    got = {r.i: (r.polarity, r.sentiment) for r in score_reviews(reviews, "review", lexicon).collect()}
    for i in range(3000):
        polarity = (0.5 if i % 3 else -0.25) * (-0.5 if i % 2 else 1)
        assert got[i] == (polarity, 2 if polarity > 0 else 0)
    assert got[-1] == (0.0, 1)

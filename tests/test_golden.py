"""Every job on the tiny hand-made dataset, against results worked out by hand."""

import math

import pytest

from ludoscope import jobs
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def as_map(df, key, value):
    return {tuple(getattr(r, k) for k in key): tuple(getattr(r, v) for v in value) for r in df.collect()}


def test_games(spark, golden):
    rows = as_map(jobs.build_games(spark, golden), ["item_id"], ["title", "release_year", "price"])
    assert rows == {(10,): ("alpha strike", 2010, 10.0), (20,): ("beta", 2011, 0.0),
                    (30,): ("gammas hd", 2012, 5.0), (40,): ("delta", 2012, 8.0),
                    (70,): ("eta", 2014, 0.0)}


def test_quarantine(spark, golden):
    rows = as_map(jobs.catalog_quarantine(spark, golden), ["line_no"], ["reason"])
    assert rows == {(1,): ("repeated_id",), (5,): ("no_release_year",), (6,): ("missing_title",),
                    (8,): ("missing_id",)}


def test_reviews_and_ownership(spark, golden):
    assert jobs.build_reviews(spark, golden).count() == 6
    assert jobs.build_ownership(spark, golden).count() == 8


def test_item_year_score(spark, golden):
    rows = as_map(jobs.build_item_year_score(spark, golden), ["item_id", "posted_year"], ["score"])
    assert rows == {(10, 2014): (2.0,), (10, 2015): (3.0,), (20, 2014): (0.0,), (30, 2014): (3.0,)}


def test_release_year_sentiment(spark, golden):
    rows = as_map(jobs.sentiment_for_year(spark, golden), ["release_year"],
                  ["positive", "neutral", "negative"])
    assert rows == {(2010,): (2, 1, 0), (2011,): (0, 0, 1), (2012,): (1, 0, 0), (2014,): (0, 0, 0)}
    one = jobs.sentiment_for_year(spark, golden, year=2011).collect()
    assert [(r.release_year, r.negative) for r in one] == [(2011, 1)]
    assert jobs.sentiment_for_year(spark, golden, year=1999).count() == 0


def test_features_and_candidates(spark, golden):
    rows = as_map(jobs.build_item_features(spark, golden), ["item_id"], ["score"])
    assert rows == {(10,): (2.5,), (20,): (0.0,), (30,): (3.0,), (40,): (0.0,), (70,): (0.0,)}
    cands = {r.item_id for r in jobs.recommendation_candidates(spark, golden).collect()}
    assert cands == {10, 30}


def test_recommend_for_user(spark, golden):
    rows = jobs.recommend_for_user(spark, golden).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    assert "cy" not in by_user
    for user, recs in by_user.items():
        assert all(r.item_id != r.seed_item_id for r in recs)
    from_10 = [r for r in rows if r.seed_item_id == 10]
    for r in from_10:
        assert r.item_id == 30 and math.isclose(r.similarity, 0.764093, abs_tol=1e-6)
    one = jobs.recommend_for_user(spark, golden, user_id="  ANN ").collect()
    assert {r.user_id for r in one} <= {"ann"}


def test_genre_year_playtime_both_modes(spark, golden):
    default = as_map(jobs.build_genre_year_playtime(spark, golden), ["genre", "release_year"], ["playtime"])
    assert {k: v[0] for k, v in default.items() if k[0] == "Action"} == {
        ("Action", 0): 40, ("Action", 2010): 130, ("Action", 2011): 250, ("Action", 2012): 20}
    assert {k: v[0] for k, v in default.items() if k[0] == "Indie"} == {
        ("Indie", 0): 0, ("Indie", 2010): 130, ("Indie", 2012): 70}
    first = as_map(jobs.genre_year_playtime_first_owner(spark, golden), ["genre", "release_year"],
                   ["playtime"])
    assert {k: v[0] for k, v in first.items() if k[0] == "Action"} == {
        ("Action", 0): 40, ("Action", 2010): 100, ("Action", 2011): 50, ("Action", 2012): 20}
    assert {k: v[0] for k, v in first.items() if k[0] == "Indie"} == {
        ("Indie", 0): 0, ("Indie", 2010): 100}


def test_top_year_both_modes(spark, golden):
    assert [r.release_year for r in jobs.top_year_for_genre(spark, golden, "action").collect()] == [2011]
    assert [r.release_year for r in jobs.top_year_for_genre(spark, golden, "rpg").collect()] == [2012]
    written = jobs.top_year_for_genre_as_written(spark, golden, "action").collect()
    assert [r.release_year for r in written] == [2010]
    assert jobs.top_year_for_genre_as_written(spark, golden, "rpg").count() == 0


def test_top_user_both_modes(spark, golden):
    rows = sorted(jobs.top_user_for_genre(spark, golden, "Action").collect(), key=lambda r: r.rank)
    assert [(r.user_id, r.release_year, r.playtime) for r in rows] == [
        ("bob", 2011, 200), ("bob", 0, 40), ("bob", 2010, 30)]
    rows = sorted(jobs.top_user_for_genre_as_written(spark, golden, "action").collect(),
                  key=lambda r: r.rank)
    assert [(r.user_id, r.release_year, r.playtime) for r in rows] == [
        ("ann", 2010, 100), ("ann", 2011, 50), ("ann", 2012, 20)]


def test_best_and_worst_of_2014(spark, golden):
    best = sorted(jobs.most_recommended(spark, golden, 2014).collect(), key=lambda r: r.rank)
    assert [r.title for r in best] == ["gammas hd", "alpha strike", "beta"]
    worst = sorted(jobs.least_recommended(spark, golden, 2014).collect(), key=lambda r: r.rank)
    assert [r.title for r in worst] == ["beta", "alpha strike", "gammas hd"]


def test_json_documents(spark, golden):
    import json
    docs = {r.genre: json.loads(r.doc) for r in jobs.genre_report_json(spark, golden).collect()}
    assert docs["Action"]["release_year"] == 2011 and docs["Action"]["user_id"] == "bob"
    assert [y["release_year"] for y in docs["Action"]["years"]] == [2011, 0, 2010]
    users = {r.user_id: json.loads(r.doc) for r in jobs.user_recommendations_json(spark, golden).collect()}
    for user, doc in users.items():
        assert doc["user_id"] == user and isinstance(doc["titles"], list) and doc["titles"]


def test_labels(spark, golden):
    counts = as_map(jobs.genre_label_counts(spark, golden), ["item_id", "genre"], ["n"])
    assert counts[(40, "Indie")] == (2,)
    vocab = as_map(jobs.label_vocabulary(spark, golden), ["block", "label"], ["games", "occurrences"])
    assert vocab[("genre", "Indie")] == (3, 4)
    free = as_map(jobs.free_games(spark, golden), ["item_id"], ["is_free"])
    assert free == {(10,): (False,), (20,): (True,), (30,): (False,), (40,): (False,), (70,): (False,)}


def test_orphans(spark, golden):
    rows = as_map(jobs.orphan_item_refs(spark, golden), ["source", "item_id"], ["n"])
    assert rows == {("reviews", "99"): (1,), ("libraries", "50"): (1,), ("libraries", "99"): (1,)}

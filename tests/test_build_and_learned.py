"""Full build, approximate statistics, approximate recommendations and the classifier."""

import bisect
import math

import numpy as np
import pytest

from ludoscope import jobs
from ludoscope.plans.build_sql import BASE_TABLES
from ludoscope.plans.batch import BUILD_TABLES
from ludoscope.sources.store import TableStore, new_version
from tests.conftest import duck_views
from tests.helpers import rows_of


def test_full_build_tables_and_rerun(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    out = f"{scratch}/warehouse"
    counts = {r.table_name: r.row_count for r in jobs.full_build(spark, folder, out).collect()}
    assert list(counts) == BUILD_TABLES
    store = TableStore(spark, out)
    first = {t: rows_of(store.read(t)) for t in ["games", "genre_year_playtime", "item_features"]}
    assert len(first["games"]) == counts["games"] == jobs.build_games(spark, folder).count()
    assert first["genre_year_playtime"] == rows_of(jobs.build_genre_year_playtime(spark, folder))
    # A stopped run leaves a staged version that readers never see.
    store.stage("games", spark.range(3).toDF("item_id"), new_version())
    assert rows_of(store.read("games")) == first["games"]
    jobs.full_build(spark, folder, out)
    assert {t: rows_of(store.read(t)) for t in first} == first


def test_playtime_quantiles_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    est = {r.genre: r for r in jobs.playtime_quantiles_by_genre_approx(spark, folder).collect()}
    rows = duck_views(folder).sql(BASE_TABLES + """SELECT genre, list(playtime_forever ORDER BY playtime_forever)
        FROM genre_facts WHERE user_id IS NOT NULL GROUP BY genre""").fetchall()
    assert set(est) == {g for g, _ in rows}
    for genre, values in rows:
        n = len(values)
        r = est[genre]
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            exact_rank = math.ceil(q * n)
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_distinct_owners_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    est = {r.genre: r.owners for r in jobs.distinct_owners_by_genre_approx(spark, folder).collect()}
    exact = dict(duck_views(folder).sql(BASE_TABLES + """SELECT genre, count(DISTINCT user_id)
        FROM genre_facts WHERE user_id IS NOT NULL GROUP BY genre""").fetchall())
    assert set(est) == set(exact)
    for genre, n in exact.items():
        if n < 100:
            assert est[genre] == n
        assert abs(est[genre] - n) <= 0.05 * n


def test_box_stats_approx(spark, data_root):
    folder = f"{data_root}/sf0.01"
    years = sorted(r.release_year for r in jobs.build_games(spark, folder).collect())
    r = jobs.release_year_box_stats_approx(spark, folder).first()
    n = len(years)
    assert r.n == n
    for q, v in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
        lo, hi = bisect.bisect_left(years, v), bisect.bisect_right(years, v) - 1
        assert lo - 0.01 * n <= q * (n - 1) <= hi + 0.01 * n
    lo_f, hi_f = r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1)
    assert r.lower_whisker == min(y for y in years if y >= lo_f)
    assert r.outliers == sum(1 for y in years if y < lo_f or y > hi_f)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_similar_items_approx_recall(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = jobs.recommend_for_user(spark, folder).collect()
    approx = jobs.similar_items_approx(spark, folder).collect()
    e = {(r.user_id, r.item_id) for r in exact}
    a = {(r.user_id, r.item_id) for r in approx}
    assert len(e & a) >= 0.9 * len(e)
    per_user_e, per_user_a = {}, {}
    for r in exact:
        per_user_e[r.user_id] = per_user_e.get(r.user_id, 0) + 1
    for r in approx:
        per_user_a[r.user_id] = per_user_a.get(r.user_id, 0) + 1
    assert all(per_user_a.get(u, 0) >= n for u, n in per_user_e.items())
    seeds = {r.user_id: r.seed_item_id for r in exact}
    assert all(seeds[r.user_id] == r.seed_item_id for r in approx if r.user_id in seeds)


def _auc(y, s):
    order = np.argsort(s, kind="mergesort")
    s, y = np.asarray(s)[order], np.asarray(y)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i:j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y == 1
    n1, n0 = pos.sum(), len(y) - pos.sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_review_classifier(spark, data_root, scratch):
    from ludoscope.plans.classifier import labelled_reviews
    folder = f"{data_root}/sf0.01"
    out = jobs.review_recommend_classifier(spark, folder, f"{scratch}/model").toPandas()
    labels = labelled_reviews(spark.read.parquet(f"{folder}/user_reviews.parquet")).toPandas()
    held = labels[labels.line_no % 5 == 0]
    merged = held.merge(out, on=["line_no", "pos"])
    assert len(merged) == len(held) == len(out)
    assert out.probability.between(0, 1).all()
    assert _auc(merged.label.values, merged.probability.values) >= 0.8
    same_text = merged.groupby("text").probability.nunique()
    assert (same_text == 1).all()


def test_warehouse_answers_match_jobs(spark, data_root, scratch):
    from ludoscope.plans.serving import Warehouse
    folder = f"{data_root}/sf0.001"
    out = f"{scratch}/served"
    jobs.full_build(spark, folder, out)
    w = Warehouse(spark, out)
    assert rows_of(w.top_year_for_genre()) == rows_of(jobs.top_year_for_genre(spark, folder))
    assert rows_of(w.top_user_for_genre()) == rows_of(jobs.top_user_for_genre(spark, folder))
    assert rows_of(w.sentiment_for_year()) == rows_of(jobs.sentiment_for_year(spark, folder))
    year = jobs.most_recommended(spark, folder).first().posted_year
    one = w.most_recommended(year)
    assert rows_of(one) == rows_of(jobs.most_recommended(spark, folder, year))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(posted_year" in plan
    assert rows_of(w.recommend_for_user()) == rows_of(jobs.recommend_for_user(spark, folder))
    assert w.table("item_year_score").columns == ["item_id", "title", "posted_year", "score"]


def test_saved_classifier_scores_a_later_export(spark, data_root, scratch):
    from ludoscope.plans.classifier import score_export
    folder = f"{data_root}/sf0.01"
    model_dir = f"{scratch}/model"
    first = jobs.review_recommend_classifier(spark, folder, model_dir)
    export = spark.read.parquet(f"{folder}/user_reviews.parquet")
    again = score_export(model_dir, export)
    assert again.count() == export.selectExpr("explode(reviews)").count()
    assert rows_of(again.join(first.select("line_no", "pos"), ["line_no", "pos"])) == rows_of(first)

"""Served documents agree with the rows they are built from; the as-written recommender
keeps the invariants of the recommendation jobs."""

import json

from ludoscope import jobs


def test_genre_documents_match_rankings(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = {r.genre: json.loads(r.doc) for r in jobs.genre_report_json(spark, folder).collect()}
    years = {r.genre: r for r in jobs.top_year_for_genre(spark, folder).collect()}
    users = {}
    for r in jobs.top_user_for_genre(spark, folder).collect():
        users.setdefault(r.genre, []).append(r)
    assert set(docs) == set(years)
    for genre, doc in docs.items():
        assert set(doc) == {"genre", "release_year", "playtime", "user_id", "years"}
        assert (doc["release_year"], doc["playtime"]) == (years[genre].release_year, years[genre].playtime)
        rows = sorted(users.get(genre, []), key=lambda r: r.rank)
        assert doc["user_id"] == (rows[0].user_id if rows else None)
        assert doc["years"] == [{"rank": r.rank, "release_year": r.release_year, "playtime": r.playtime}
                                for r in rows]


def test_user_documents_match_recommendations(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = {r.user_id: json.loads(r.doc) for r in jobs.user_recommendations_json(spark, folder).collect()}
    recs = {}
    for r in jobs.recommend_for_user(spark, folder).collect():
        recs.setdefault(r.user_id, []).append(r)
    assert set(docs) == set(recs)
    for user, doc in docs.items():
        rows = sorted(recs[user], key=lambda r: r.rank)
        assert doc == {"user_id": user, "seed_item_id": rows[0].seed_item_id,
                       "titles": [r.title for r in rows]}


def test_as_written_recommender_invariants(spark, data_root):
    folder = f"{data_root}/sf0.001"
    written = jobs.recommend_for_user_as_written(spark, folder).collect()
    seeds = {r.user_id: r.seed_item_id for r in jobs.recommendation_seeds(spark, folder).collect()}
    candidates = {r.item_id for r in jobs.recommendation_candidates(spark, folder).collect()}
    per_user = {}
    for r in written:
        per_user.setdefault(r.user_id, []).append(r)
        assert r.seed_item_id == seeds[r.user_id]
        assert r.item_id != r.seed_item_id and r.item_id in candidates
        assert -1e-9 <= r.similarity <= 1 + 1e-9
    assert set(per_user) == set(seeds)
    for rows in per_user.values():
        ranked = sorted(rows, key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 5
        sims = [r.similarity for r in ranked]
        assert sims == sorted(sims, reverse=True)

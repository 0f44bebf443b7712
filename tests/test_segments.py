"""Segments of users against many restarts of a plain k-means, recommendations against held-out games."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from ludoscope import jobs
from ludoscope.plans import segments
from ludoscope.plans.model import GameData


def least_squares(points, k, rng, starts=40):
    """Smallest sum of squared distances to k centres over many starts."""
    best = np.inf
    for _ in range(starts):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            far = ((points[:, None] - centres) ** 2).sum(2).min(1)
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        for _ in range(40):
            own = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[own == c].mean(0) if (own == c).any() else centres[c] for c in range(k)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(2).min(1).sum())
    return best


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_segments(spark, data_root, name):
    folder = os.path.join(data_root, name)
    played = defaultdict(Counter)
    for genre, user, _, playtime in GameData(spark, folder).genre_user_playtime.collect():
        played[user][genre] += playtime
    played = {u: p for u, p in played.items() if p.total() > 0}
    genres = sorted({g for p in played.values() for g in p})
    rows = jobs.user_segments(spark, folder).collect()
    assert len(rows) == len(played) and {r.user_id for r in rows} == set(played)
    assert {r.segment for r in rows} == set(range(1, 9))
    points = np.array([[played[r.user_id][g] / played[r.user_id].total() for g in genres] for r in rows])
    own = np.array([r.segment - 1 for r in rows])
    centres = np.array([points[own == c].mean(0) for c in range(8)])
    distances = ((points[:, None] - centres) ** 2).sum(2)
    assert distances[np.arange(len(own)), own].sum() <= 1.1 * least_squares(points, 8, np.random.default_rng(1))
    assert (distances.argmin(1) == own).mean() >= 0.95
    for row in rows:
        centre = np.round(centres[row.segment - 1], 9)
        assert row.main_genre == genres[int(centre.argmax())]


def test_few_profiles_are_segments(spark):
    played = spark.createDataFrame([("a", "x", 2), ("b", "x", 1), ("b", "y", 1), ("c", "y", 3), ("c", "x", 3), ("d", "y", 0)],
                                   "user_id string, genre string, playtime long")
    rows = {r.user_id: r for r in segments.user_segments(played).collect()}
    assert set(rows) == {"a", "b", "c"} and {r.segment for r in rows.values()} == {1, 2}
    assert rows["b"].segment == rows["c"].segment and rows["b"].main_genre == "x"
    assert segments.user_segments(played.limit(0)).isEmpty()


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_recommendations_find_games_held_out(spark, data_root, name):
    folder = os.path.join(data_root, name)
    data = GameData(spark, folder)
    learned, held_out = (df.collect() for df in segments.split_libraries(data.ownership, data.games))
    titles = {r.item_id: r.title for r in data.games.select("item_id", "title").collect()}
    libraries, owners = defaultdict(set), Counter(item for _, item in learned)
    for user, item in learned:
        libraries[user].add(item)
    found = defaultdict(dict)
    for user, rank, item, title in jobs.recommend_from_libraries(spark, folder).collect():
        assert rank not in found[user] and titles[item] == title
        found[user][rank] = item
    popular = sorted(owners, key=lambda item: (-owners[item], item))
    hits = plain_hits = 0
    held_out = dict(held_out)
    assert set(found) == set(libraries)
    for user, own in libraries.items():
        allowed = len(owners) - len(own)
        games = set(found[user].values())
        assert set(found[user]) == set(range(1, min(5, allowed) + 1))
        assert len(games) == len(found[user]) and not games & own and games <= set(owners)
        hits += held_out.get(user) in games
        plain_hits += held_out.get(user) in [item for item in popular if item not in own][:5]
    print(name, hits, plain_hits, len(held_out))
    if len(held_out) >= 100:
        assert hits >= 0.75 * plain_hits

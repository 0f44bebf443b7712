"""Answers from stored sketches, against exact ones."""

import itertools
import math
import os
from collections import defaultdict

import pytest

from ludoscope import jobs
from ludoscope.plans import summaries
from ludoscope.plans.model import GameData


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_playtime_of_spans(spark, data_root, scratch, name):
    folder = os.path.join(data_root, name)
    data = GameData(spark, folder)
    played = defaultdict(list)
    for year, playtime in (data.ownership.join(data.games, "item_id")
                           .select("release_year", "playtime_forever").collect()):
        played[year].append(playtime)
    rows = jobs.playtime_quantiles_by_year_span(spark, folder, out_dir=scratch).collect()
    assert len(rows) == len(played) * (len(played) + 1) // 2
    for first, last, n, *found in rows:
        values = sorted(itertools.chain.from_iterable(played[y] for y in played if first <= y <= last))
        assert n == len(values) and found == sorted(found)
        for q, value in zip((0.5, 0.9, 0.99), found):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            wanted = math.ceil(q * n)
            assert min(abs(r - wanted) for r in (ranks[0], ranks[-1], min(max(wanted, ranks[0]), ranks[-1]))) \
                <= max(1, 0.01 * n)
    one = jobs.playtime_quantiles_by_year_span(spark, folder, 1000, 3000, scratch)
    assert [r.n for r in one.collect()] == [sum(map(len, played.values()))]
    assert jobs.playtime_quantiles_by_year_span(spark, folder, 3000, 3001, scratch).isEmpty()
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "user_libraries" not in plan


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_audience_overlap(spark, data_root, scratch, name):
    folder = os.path.join(data_root, name)
    owners = defaultdict(set)
    for genre, user in (GameData(spark, folder).genre_facts.where("user_id IS NOT NULL")
                        .select("genre", "user_id").distinct().collect()):
        owners[genre].add(user)
    rows = {(r.genre_a, r.genre_b): (r.shared_owners, r.either_owners)
            for r in jobs.genre_audience_overlap(spark, folder, scratch).collect()}
    assert rows == {(a, b): (len(owners[a] & owners[b]), len(owners[a] | owners[b]))
                    for a, b in itertools.combinations(sorted(owners), 2)}


def test_large_audiences_stay_within_their_error(spark):
    labels = spark.createDataFrame([(1, "genre", "a", 0), (2, "genre", "b", 0), (3, "genre", "c", 0)],
                                   "item_id long, block string, label string, pos int")
    owned = spark.range(150_000).selectExpr(
        "explode(filter(array(if(id < 100000, 1, null), if(id >= 90000, 2, null), if(id = 7, 3, null)), "
        "x -> x is not null)) AS item_id", "if(id = 7, '', string(id)) AS user_id")
    rows = {(r.genre_a, r.genre_b): (r.shared_owners, r.either_owners)
            for r in summaries.audience_overlap(summaries.genre_audiences(labels, owned)).collect()}
    for pair, shared, either in ((("a", "b"), 10_000, 150_000), (("a", "c"), 1, 100_000), (("b", "c"), 0, 60_001)):
        assert abs(rows[pair][1] - either) <= 0.05 * either
        assert abs(rows[pair][0] - shared) <= 0.05 * math.sqrt(shared * either) + 1

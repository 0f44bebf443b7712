"""Batches of lookups over stored tables."""

import json
import os

from ludoscope import jobs
from ludoscope.plans import lookups


def test_answers_equal_the_queries(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.answer_stored_lookups(spark, folder, scratch).collect()
    answers = {(r.lookup, r.argument): json.loads(r.answer) for r in rows}
    assert len(answers) == len(rows)
    for name, (_, key, _, _) in lookups.LOOKUPS.items():
        found = {}
        for row in getattr(jobs, name)(spark, folder).collect():
            values = row.asDict()
            found.setdefault(str(values.pop(key)), []).append(
                {c: v for c, v in values.items() if c != "score"})
        for (lookup, argument), answer in answers.items():
            if lookup == name:
                want = found.pop(argument, [])
                assert answer == sorted(want, key=lambda r: r.get("rank", 0)), (lookup, argument)
        assert not found


def test_only_requested_partitions_are_read(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    jobs.full_build(spark, folder, scratch)
    store = jobs.warehouse(spark, folder, scratch)
    genre = store.read("genre_user_playtime").first().genre
    asked = spark.createDataFrame([("top_user_for_genre", genre), ("top_user_for_genre", "no such genre"),
                                   ("most_recommended", "soon"), ("top_user_for_genre", genre)],
                                  "lookup string, argument string")
    answers = jobs.answer_stored_lookups(spark, folder, scratch, asked)
    assert {(r.lookup, r.argument): r.answer == "[]" for r in answers.collect()} == {
        ("top_user_for_genre", genre): False, ("top_user_for_genre", "no such genre"): True,
        ("most_recommended", "soon"): True}
    plan = answers._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()
    assert "game_catalog" not in plan and "user_libraries" not in plan

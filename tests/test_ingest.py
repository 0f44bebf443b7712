"""Literal-line parsing, the batch ingest sinks and the score refresh."""

import ast
from ludoscope.plans import batch as BT
from ludoscope.plans.model import GameData
from ludoscope.sources.store import TableStore
from tests.helpers import rows_of


def test_refresh_leaves_other_rows_untouched(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    d = GameData(spark, folder)
    store = TableStore(spark, f"{scratch}/refresh2")
    base = rows_of(d.item_year_score.select("item_id", "title", "posted_year", "score"))
    empty = d.raw.user_reviews.limit(0)
    assert rows_of(BT.refresh_item_year_score(store, d.raw.user_reviews, empty, d.games,
                                              d.raw.sentiment_lexicon)) == base

"""A tiny hand-made catalogue, review export and library export (all made up for tests).

Odd rows on purpose: a repeated id, a missing id, a missing title, a two-year
date, a genre listed twice, a review without a year, a repeated record, a
review of a game not in the catalogue and an empty library.
"""

from decimal import Decimal

from ludoscope.sources.schemas import RAW_SCHEMAS


def _game(line_no, id_, title, genres, price, date, tags=None, developer=None):
    return (line_no, id_, title, title, None, developer, None, None, date, price, False, genres,
            tags, None)


GAMES = [
    _game(0, "10", "Alpha: Strike", ["Action", "Indie"], "10.0", "2010-05-01", ["Action", "Co-op"], "Acme"),
    _game(1, "10", "Alpha copy", ["Racing"], "77.0", "2009-01-01"),
    _game(2, "20", "Beta", ["Action"], "Free to Play", "Jun 2011"),
    _game(3, "30", "Gamma's [HD]", ["Action", "RPG"], "Starting at $5.00", "2012-01-01"),
    _game(4, "40", "Delta", ["Indie", "Indie"], None, "2012-07-07"),
    _game(5, "50", "Epsilon", ["Action"], "25.0", "2017 - 2018"),
    _game(6, "60", None, ["Indie"], "99.0", "2013-01-01"),
    _game(7, "70", "Eta", None, "Third-party", "2014-02-02"),
    _game(8, None, None, None, None, None),
]


def _review(item_id, posted, recommend, review):
    return ("", posted, "", item_id, "", recommend, review)


REVIEWS = [
    (0, "Ann", None, [_review("10", "Posted May 5, 2014.", True, "It's great"),
                      _review("20", "Posted June 1, 2014.", False, "bad\xa0port"),
                      _review("30", "Posted May 20.", True, "great")]),
    (1, "bob", None, [_review("10", "Posted July 9, 2014.", False, ""),
                      _review("30", "Posted July 9, 2014.", True, "great"),
                      _review("10", "Posted March 3, 2015.", True, "True story: great")]),
    (2, "bob", None, [_review("30", "Posted July 9, 2014.", True, "great"),
                      _review("99", "Posted July 9, 2014.", True, "great")]),
    (3, "cy", None, []),
]


def _item(item_id, playtime):
    return (item_id, None, playtime, 0)


LIBRARIES = [
    (0, "Ann", 4, "1", "http://example.com/Ann",
     [_item("10", 100), _item("20", 50), _item("30", 20), _item("40", 70)]),
    (1, "bob", 4, "2", "http://example.com/bob",
     [_item("10", 30), _item("20", 200), _item("50", 40), _item("99", 5)]),
    (2, "cy", 0, "3", "http://example.com/cy", []),
]

LEXICON = [("great", Decimal("1.00"), "word"), ("bad", Decimal("-1.00"), "word")]
STOP_WORDS = [("the",)]


def write_golden(spark, folder: str) -> str:
    tables = {"game_catalog": GAMES, "user_reviews": REVIEWS, "user_libraries": LIBRARIES,
              "sentiment_lexicon": LEXICON, "stop_words": STOP_WORDS, "literal_lines": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder

"""Declared schemas of the raw inputs.

Declaring them keeps scans free of inference passes and lets Spark prune
nested fields.  Field order follows the exported records.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

REVIEW_ELEMENT = T.StructType([
    T.StructField("funny", S), T.StructField("posted", S), T.StructField("last_edited", S),
    T.StructField("item_id", S), T.StructField("helpful", S),
    T.StructField("recommend", T.BooleanType()), T.StructField("review", S),
])

LIBRARY_ELEMENT = T.StructType([
    T.StructField("item_id", S), T.StructField("item_name", S),
    T.StructField("playtime_forever", L), T.StructField("playtime_2weeks", L),
])

GAME_CATALOG = T.StructType([
    T.StructField("line_no", L), T.StructField("id", S), T.StructField("title", S),
    T.StructField("app_name", S), T.StructField("publisher", S), T.StructField("developer", S),
    T.StructField("url", S), T.StructField("reviews_url", S), T.StructField("release_date", S),
    T.StructField("price", S), T.StructField("early_access", T.BooleanType()),
    T.StructField("genres", T.ArrayType(S)), T.StructField("tags", T.ArrayType(S)),
    T.StructField("specs", T.ArrayType(S)),
])

REVIEW_RECORD = T.StructType([
    T.StructField("user_id", S), T.StructField("user_url", S),
    T.StructField("reviews", T.ArrayType(REVIEW_ELEMENT)),
])

LIBRARY_RECORD = T.StructType([
    T.StructField("user_id", S), T.StructField("items_count", L),
    T.StructField("account_id", S), T.StructField("user_url", S),
    T.StructField("items", T.ArrayType(LIBRARY_ELEMENT)),
])

USER_REVIEWS = T.StructType([T.StructField("line_no", L)] + REVIEW_RECORD.fields)
USER_LIBRARIES = T.StructType([T.StructField("line_no", L)] + LIBRARY_RECORD.fields)

LITERAL_LINES = T.StructType([
    T.StructField("line_no", L), T.StructField("source", S),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("line", S),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("word", S), T.StructField("polarity", T.DecimalType(4, 2)),
    T.StructField("kind", S),
])

STOP_WORDS = T.StructType([T.StructField("word", S)])

RAW_SCHEMAS = {
    "game_catalog": GAME_CATALOG,
    "user_reviews": USER_REVIEWS,
    "user_libraries": USER_LIBRARIES,
    "literal_lines": LITERAL_LINES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "stop_words": STOP_WORDS,
}

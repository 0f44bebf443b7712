"""Profiling and distribution reports over the raw and cleaned tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.functions.text import as_clean_id, as_integer_id, clean_text, row_key, stable
from ludoscope.functions.words import dash_tokens, words
from ludoscope.operators import profile as P
from ludoscope.operators import stats as St
from ludoscope.operators.core import arg_best, top_k
from ludoscope.operators.encode import dense_codes

APPROX_ACCURACY = 10_000  # rank error at most n / 10,000


def profile_inputs(tables: dict) -> DataFrame:
    return reduce(DataFrame.unionByName, [P.profile_columns(n, df) for n, df in tables.items()])


def first_examples(tables: dict) -> DataFrame:
    return reduce(DataFrame.unionByName, [P.first_examples(n, df) for n, df in tables.items()])


def catalog_preview(catalog: DataFrame, n: int = 5) -> DataFrame:
    return catalog.orderBy("line_no").limit(n)


def early_access_counts(catalog: DataFrame) -> DataFrame:
    return P.value_counts(catalog, "early_access").select("early_access", "n")


def dash_token_share(catalog: DataFrame, col: str, k: int = 10) -> DataFrame:
    """Top tokens of a text column split on '-' (every line, nulls skipped)."""
    tokens = catalog.where(F.col(col).isNotNull()).select(F.explode(dash_tokens(col)).alias("token"))
    return P.token_share(tokens, k)


def element_token_share(catalog: DataFrame, col: str, k: int = 10) -> DataFrame:
    """Top elements of a list column (null lists and elements skipped)."""
    tokens = catalog.select(F.explode(col).alias("token")).where(F.col("token").isNotNull())
    return P.token_share(tokens, k)


def word_weights(texts: DataFrame, col: str, stop_words: DataFrame, k: int = 200) -> DataFrame:
    w = texts.select(F.explode(words(col)).alias("word"))
    return P.word_weights(w, stop_words, k)


def list_texts(df: DataFrame, col: str) -> DataFrame:
    """Each element of a list column as a row of column ``text``."""
    return df.select(F.explode(col).alias("text"))


def review_texts(user_reviews: DataFrame) -> DataFrame:
    return user_reviews.select(F.explode("reviews.review").alias("review"))


def release_year_box_stats(games: DataFrame, approx: bool = False) -> DataFrame:
    stats = St.box_stats(games, "release_year", APPROX_ACCURACY if approx else None)
    return stats.select("n", "q1", "median", "q3", F.col("lower_whisker").cast("int"),
                        F.col("upper_whisker").cast("int"), "outliers")


def price_box_stats(games: DataFrame) -> DataFrame:
    return St.box_stats(games, "price")


def price_without_outliers(games: DataFrame) -> DataFrame:
    return St.within_fences(games.where(F.col("price").isNotNull()), "price").select("item_id", "price")


def price_histogram(games: DataFrame, bins: int = 20) -> DataFrame:
    return St.histogram(games, "price", bins, trimmed=True)


def playtime_histogram(ownership: DataFrame, bins: int = 20) -> DataFrame:
    return St.histogram(ownership, "playtime_forever", bins, trimmed=True)


def price_density(games: DataFrame, points: int = 100) -> DataFrame:
    return St.gaussian_density(games, "price", points, trimmed=True)


def price_year_scatter_grid(games: DataFrame, bins: int = 20) -> DataFrame:
    return St.scatter_grid(games, "release_year", "price", bins)


def catalog_correlation_matrix(games: DataFrame) -> DataFrame:
    return St.correlation_matrix(games, ["price", "release_year"])


def library_correlation_matrix(ownership: DataFrame) -> DataFrame:
    return St.correlation_matrix(ownership, ["items_count", "playtime_forever", "playtime_2weeks"])


# ---------------------------------------------------------------- labels and codes

def label_vocabulary(item_labels: DataFrame) -> DataFrame:
    """Per (block, label): distinct games carrying it and total occurrences."""
    return item_labels.groupBy("block", "label").agg(
        F.countDistinct("item_id").alias("games"), F.count(F.lit(1)).alias("occurrences"))


def genre_label_counts(item_labels: DataFrame) -> DataFrame:
    """Long multi-hot genres: occurrences of each label in each game's list."""
    return (item_labels.where(F.col("block") == "genre")
            .groupBy("item_id", F.col("label").alias("genre")).agg(F.count(F.lit(1)).alias("n")))


def capped_label_indicators(item_label_rows: DataFrame, cap: int = 100) -> DataFrame:
    """Tag, spec and developer indicators over only the first ``cap`` label rows of each
    block in source order (line_no of the game's first line, then position).

    The per-block limit is planned as a group limit before the shuffle, so at
    most ``cap`` rows per block and partition move.
    """
    rows = item_label_rows.where(F.col("block").isin("tag", "spec", "developer"))
    first = top_k(rows, cap, [F.col("line_no"), F.col("pos")], per="block")
    return first.groupBy("block", "item_id", "label").agg(F.count(F.lit(1)).alias("n"))


FEATURE_TEXT_COLUMNS = ["app_name", "publisher", "developer", "url", "reviews_url", "tags", "specs"]
FEATURE_NUMBER_COLUMNS = ["release_year", "price", "early_access"]


def item_feature_codes(games: DataFrame) -> DataFrame:
    """Label codes of catalogue columns: each value's 0-based rank among the column's
    sorted distinct values (text by code point, numbers numerically, false before
    true); null ranks after every value."""
    cells = ([F.struct(F.lit(c).alias("column_name"), F.col(c).alias("s"),
                       F.lit(None).cast("double").alias("d")) for c in FEATURE_TEXT_COLUMNS]
             + [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("s"),
                         F.col(c).cast("int").cast("double").alias("d") if c == "early_access"
                         else F.col(c).cast("double").alias("d")) for c in FEATURE_NUMBER_COLUMNS])
    long = games.select("item_id", F.inline(F.array(*cells)))
    present = long.where(F.col("s").isNotNull() | F.col("d").isNotNull())
    codes = dense_codes(present.select("column_name", "s", "d").distinct(), "column_name", ["s", "d"])
    n_values = codes.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_values"))
    codes = codes.select(F.col("column_name").alias("c_name"), F.col("s").alias("c_s"),
                         F.col("d").alias("c_d"), "code")
    joined = long.join(codes, (F.col("column_name") == F.col("c_name"))
                       & F.col("s").eqNullSafe(F.col("c_s")) & F.col("d").eqNullSafe(F.col("c_d")),
                       "left")
    return (joined.join(n_values, "column_name", "left")
            .select("item_id", "column_name",
                    F.coalesce("code", "n_values", F.lit(0)).cast("bigint").alias("code")))


# ---------------------------------------------------------------- validation

def free_games(games_detail: DataFrame) -> DataFrame:
    """Cleaned games whose kept line's raw price text says free."""
    return games_detail.select("item_id", "is_free")


def orphan_item_refs(user_reviews: DataFrame, user_libraries: DataFrame,
                     games: DataFrame) -> DataFrame:
    """Item ids referenced by reviews or libraries with no cleaned game, and how often.

    References are counted per stored id first (map-side combined), so the
    anti-join sees one row per distinct id, not one per reference.
    """
    refs = (user_reviews.select(F.lit("reviews").alias("source"),
                                F.explode("reviews.item_id").alias("item_id"))
            .unionByName(user_libraries.select(F.lit("libraries").alias("source"),
                                               F.explode("items.item_id").alias("item_id"))))
    counted = refs.groupBy("source", "item_id").agg(F.count(F.lit(1)).alias("n"))
    known = games.select(F.col("item_id").alias("_id")).distinct()
    keyed = counted.withColumn("_id", as_integer_id("item_id"))
    return keyed.join(known, "_id", "left_anti").select("source", "item_id", "n")


def owned_but_unreviewed(games: DataFrame, ownership: DataFrame, review_elements: DataFrame) -> DataFrame:
    """Per game, its distinct owners and how many of them have no review of it."""
    reviewed = (review_elements.select(clean_text("user_id").alias("user_id"),
                                       as_clean_id("item_id").alias("item_id"))
                .distinct().withColumn("reviewed", F.lit(1)))
    owners = (ownership.select("item_id", "user_id").where(F.col("user_id").isNotNull()).distinct()
              .join(reviewed, ["item_id", "user_id"], "left").groupBy("item_id")
              .agg(F.count(F.lit(1)).alias("owners"), F.count_if(F.col("reviewed").isNull()).alias("unreviewed")))
    return games.select("item_id", "title").join(owners, "item_id", "left").select(
        "item_id", "title", F.coalesce("owners", F.lit(0)).cast("bigint").alias("owners"),
        F.coalesce("unreviewed", F.lit(0)).cast("bigint").alias("unreviewed_owners"))


def left_out_entries(elements: DataFrame, source: str, same: list, reason) -> DataFrame:
    """Entries that a build leaves out: repeats of an entry equal in the columns ``same``, and
    those for which ``reason`` is not null.

    The first of equal entries is found by a grouped minimum of a fixed-size key, which is
    combined before the shuffle however often an entry repeats.
    """
    keyed = elements.withColumn("_k", row_key(*same))
    first = keyed.groupBy("_k").agg(F.min(F.struct("line_no", "pos")).alias("_first"))
    return (keyed.select("_k", "line_no", "pos", "item_id", reason.alias("_reason"))
            .join(first, "_k")
            .select(F.lit(source).alias("source"), "line_no", "pos", "item_id",
                    F.when(F.struct("line_no", "pos") != F.col("_first"), "repeated")
                    .otherwise(F.col("_reason")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def review_preview(user_reviews: DataFrame) -> DataFrame:
    """Every review of every record as stored; a record without reviews keeps one row."""
    fields = ["item_id", "posted", "last_edited", "funny", "helpful", "recommend", "review"]
    return (user_reviews.select("line_no", "user_id", "user_url", F.posexplode_outer("reviews").alias("pos", "r"))
            .select("line_no", F.coalesce(F.col("pos") + 1, F.lit(0)).alias("entry"), "user_id", "user_url",
                    *[F.col(f"r.{c}").alias(c) for c in fields]))


def indicator_feature_codes(games: DataFrame, genre_counts: DataFrame, capped: DataFrame) -> DataFrame:
    """Label codes of the genre, tag, spec and developer indicators of every game.

    Each (block, label) is a column that holds how often the game lists the label, and
    nothing for a game without any label of the block.  A code is the value's rank among the
    column's distinct values; a missing value ranks last.
    """
    cells = (genre_counts.select(F.lit("genre").alias("block"), "item_id", F.col("genre").alias("label"), "n")
             .unionByName(capped.select("block", "item_id", "label", "n")))
    known = cells.join(games.select("item_id"), "item_id", "left_semi")
    holders = known.groupBy("block").agg(F.countDistinct("item_id").alias("holders"))
    values = known.groupBy("block", "label", "n").agg(F.count(F.lit(1)).alias("games"))
    columns = (cells.select("block", "label").distinct().join(
        values.groupBy("block", "label").agg(F.sum("games").alias("carriers"),
                                             F.array_sort(F.collect_list("n")).alias("counts")),
        ["block", "label"], "left").join(holders, "block", "left")
        .select("block", F.struct(
            "label", (F.coalesce("carriers", F.lit(0)) < F.coalesce("holders", F.lit(0))).cast("int").alias("zero"),
            F.coalesce("counts", F.array().cast("array<bigint>")).alias("counts")).alias("column"))
        .groupBy("block").agg(F.collect_list("column").alias("columns")))
    own = known.groupBy("item_id", "block").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("own"))
    count = F.col("own")[F.col("label")]
    code = (F.when(F.col("own").isNull(), F.col("zero") + F.size("counts"))
            .when(count.isNull(), F.lit(0))
            .otherwise(F.col("zero") + F.array_position("counts", count) - 1))
    return (games.select("item_id", F.explode(F.array(*map(F.lit, ["genre", "tag", "spec", "developer"])))
                         .alias("block"))
            .join(columns, "block").join(own, ["item_id", "block"], "left")
            .select("item_id", "block", "own", F.inline("columns"))
            .select("item_id", "block", "label", code.cast("bigint").alias("code")))


def user_profiles(ownership: DataFrame, reviews: DataFrame, games: DataFrame,
                  user_genre_playtime: DataFrame) -> DataFrame:
    """Per user: games owned and played, their catalogue value, reviews and favourite genre."""
    owned = (ownership.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
             .groupBy("user_id", "item_id").agg(F.max("playtime_forever").alias("p"))
             .join(games.select("item_id", "price"), "item_id", "left").groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("p") > 0).alias("played"),
                  stable(F.sum("price")).alias("value")))
    written = reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.try_divide(F.count_if("recommend"), F.count("recommend")).alias("recommend_share"))
    favourite = arg_best(user_genre_playtime.where(F.col("playtime") > 0), "user_id", "genre",
                         F.struct(-F.col("playtime"), F.col("genre"))).withColumnRenamed("genre", "top_genre")
    users = ownership.select("user_id").unionByName(reviews.select("user_id")).where(
        F.col("user_id").isNotNull()).distinct()
    none = F.lit(0).cast("bigint")
    return (users.join(owned, "user_id", "left").join(written, "user_id", "left")
            .join(favourite, "user_id", "left")
            .select("user_id", F.coalesce("games", none).alias("games"), F.coalesce("played", none).alias("played"),
                    F.coalesce("value", F.lit(0.0)).alias("catalog_value"),
                    F.coalesce("reviews", none).alias("reviews"), "recommend_share", "top_genre"))

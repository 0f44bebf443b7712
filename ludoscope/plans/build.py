"""Table-building jobs: raw exports to clean flat tables and stored aggregates.

Step order matters and follows the cleaning rules of each table: for games,
the mean price is taken after dropping untitled lines and before dropping
undated ones; for reviews and libraries, duplicates are removed before text is
normalised, so rows that only become equal after cleaning all stay.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.functions.dates import posted_year, release_year
from ludoscope.functions.price import is_free, normalize_price
from ludoscope.functions.sentiment import score_reviews
from ludoscope.functions.text import UNKNOWN_TEXT, as_clean_id, as_integer_id, clean_text, list_to_text, stable
from ludoscope.operators.core import keep_first

GAME_COLUMNS = ["item_id", "title", "app_name", "publisher", "developer", "url", "reviews_url",
                "release_year", "price", "early_access", "tags", "specs", "genres"]
GAME_TEXT_COLUMNS = ["title", "app_name", "publisher", "developer", "url", "reviews_url",
                     "tags", "specs"]
GAME_FILLED_COLUMNS = ["publisher", "title", "url", "tags", "specs", "developer"]
REVIEW_KEY = ["user_id", "item_id", "posted", "recommend", "review"]
REVIEW_COLUMNS = ["user_id", "item_id", "posted_year", "recommend", "review", "sentiment"]
OWNERSHIP_COLUMNS = ["item_id", "playtime_forever", "playtime_2weeks", "user_id",
                     "items_count", "user_url"]
LABEL_STRUCT = "array<struct<block:string,label:string,pos:int>>"


# ---------------------------------------------------------------- catalogue

def first_catalog_lines(catalog: DataFrame) -> DataFrame:
    """The first line (smallest line_no) of every non-null id, ids compared exactly."""
    return keep_first(catalog.where(F.col("id").isNotNull()), "id", "line_no")


def games_detail(catalog: DataFrame) -> DataFrame:
    """Cleaned games plus ``line_no`` of the kept line and ``is_free`` of its raw price."""
    first = first_catalog_lines(catalog)
    titled = (first.where(F.col("title").isNotNull())
              .withColumn("is_free", is_free("price"))
              .withColumn("price", normalize_price("price")))
    mean_price = titled.agg(F.avg("price")).scalar()
    dated = (titled.withColumn("price", stable(F.coalesce(F.col("price"), mean_price)))
             .withColumn("release_year", release_year("release_date"))
             .where(F.col("release_year").isNotNull())
             .withColumn("tags", list_to_text("tags"))
             .withColumn("specs", list_to_text("specs")))
    filled = dated.select(*[
        F.coalesce(F.col(c), F.lit(UNKNOWN_TEXT)).alias(c) if c in GAME_FILLED_COLUMNS else F.col(c)
        for c in dated.columns])
    return filled.select(
        as_integer_id("id").alias("item_id"),
        *[clean_text(c).alias(c) if c in GAME_TEXT_COLUMNS else F.col(c)
          for c in GAME_COLUMNS[1:]],
        "line_no", "is_free")


def build_games(catalog: DataFrame) -> DataFrame:
    """One clean row per game: integer id, numeric price, release year, normalised text."""
    return games_detail(catalog).select(*GAME_COLUMNS)


def catalog_quarantine(catalog: DataFrame) -> DataFrame:
    """Every catalogue line the games build leaves out, with the first reason that applies."""
    first_line = catalog.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("line_no").alias("first_line_no"))
    lines = catalog.select("line_no", "id", "title", "release_date").join(
        first_line, "id", "left")
    reason = (F.when(F.col("id").isNull(), "missing_id")
              .when(F.col("line_no") != F.col("first_line_no"), "repeated_id")
              .when(F.col("title").isNull(), "missing_title")
              .when(release_year("release_date").isNull(), "no_release_year"))
    return (lines.select("line_no", "id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def item_label_rows(catalog: DataFrame) -> DataFrame:
    """Raw genre, tag, spec and developer labels of each game's first line, as long rows.

    One projection builds every label of a line into one array, so the first
    lines are exploded in a single pass.  Keeps the ``line_no`` of the line.
    """
    first = first_catalog_lines(catalog)

    def block(name, col):
        return F.transform(F.coalesce(F.col(col), F.array().cast("array<string>")),
                           lambda x, i: F.struct(F.lit(name).alias("block"), x.alias("label"),
                                                 i.alias("pos")))

    developer = F.array(F.struct(F.lit("developer").alias("block"),
                                 F.col("developer").alias("label"), F.lit(0).alias("pos")))
    labels = F.concat(block("genre", "genres"), block("tag", "tags"), block("spec", "specs"),
                      developer).cast(LABEL_STRUCT)
    return (first.select(as_integer_id("id").alias("item_id"), "line_no", F.inline(labels))
            .where(F.col("label").isNotNull()))


def build_item_labels(catalog: DataFrame) -> DataFrame:
    return item_label_rows(catalog).select("item_id", "block", "label", "pos")


def genre_items(item_labels: DataFrame) -> DataFrame:
    """(item_id, genre) once per distinct genre label of a game."""
    return (item_labels.where(F.col("block") == "genre")
            .select("item_id", F.col("label").alias("genre")).distinct())


# ---------------------------------------------------------------- reviews

def review_elements(user_reviews: DataFrame) -> DataFrame:
    """One row per review element with its record's line_no, user_id and 0-based pos."""
    return (user_reviews.select("line_no", "user_id", F.posexplode("reviews").alias("pos", "r"))
            .select("line_no", "pos", "user_id", "r.item_id", "r.posted", "r.recommend",
                    "r.review"))


def clean_reviews(scored_elements: DataFrame) -> DataFrame:
    """Scored review elements to the reviews table: de-duplicate, date, clean."""
    distinct = scored_elements.select(*REVIEW_KEY, "sentiment").distinct()
    return (distinct.withColumn("posted_year", posted_year("posted"))
            .where(F.col("posted_year").isNotNull())
            .select(clean_text("user_id").alias("user_id"),
                    as_clean_id("item_id").alias("item_id"),
                    "posted_year", "recommend", clean_text("review").alias("review"),
                    "sentiment"))


def undated_reason():
    """Why a review element that is no repeat is left out; null if it is kept."""
    return F.when(posted_year("posted").isNull(), "no_year")


def build_reviews(user_reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per distinct review with sentiment class, posted year and cleaned text.

    Sentiment reads the raw review, before cleaning.
    """
    scored = score_reviews(review_elements(user_reviews), "review", lexicon)
    return clean_reviews(scored)


# ---------------------------------------------------------------- libraries

def library_elements(user_libraries: DataFrame) -> DataFrame:
    """One row per owned-game element with its record's fields, line_no and pos."""
    return (user_libraries.select("line_no", "user_id", "items_count", "user_url",
                                  F.posexplode("items").alias("pos", "i"))
            .select("line_no", "pos", "user_id", "items_count", "user_url", "i.item_id",
                    "i.playtime_forever", "i.playtime_2weeks"))


def split_libraries(user_libraries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records without repeated elements, and those that may hold some.

    Elements can only repeat within a record or between records that agree in user, count and
    url.  Records are therefore compared by hashes; different values with one hash only add to
    the records whose elements have to be compared one by one.
    """
    played = F.transform("items", lambda i: F.xxhash64(i["item_id"], i["playtime_forever"], i["playtime_2weeks"]))
    records = user_libraries.withColumn("_record", F.xxhash64("user_id", "items_count", "user_url"))
    repeated = (records.select("_record", (F.size(played) != F.size(F.array_distinct(played))).alias("_twice"))
                .groupBy("_record").agg(F.count(F.lit(1)).alias("_n"), F.bool_or("_twice").alias("_twice"))
                .where("_n > 1 or _twice").select("_record"))
    return tuple(records.join(repeated, "_record", how) for how in ("left_anti", "left_semi"))


def distinct_owned(user_libraries: DataFrame) -> DataFrame:
    """The distinct rows of ``OWNERSHIP_COLUMNS`` among the elements of all libraries.

    Only elements of records that may hold repeats are compared row by row; the others are
    never exchanged one by one.
    """
    single, several = (library_elements(records).select(*OWNERSHIP_COLUMNS)
                       for records in split_libraries(user_libraries))
    return single.unionByName(several.distinct())


def _clean_users(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: clean_text(c) for c in ("user_id", "user_url")})


def _clean_items(rows: DataFrame, *kept: str) -> DataFrame:
    return (rows.select(*OWNERSHIP_COLUMNS, *kept).na.drop("any", subset=OWNERSHIP_COLUMNS)
            .select(*kept, as_clean_id("item_id").alias("item_id"), *OWNERSHIP_COLUMNS[1:]))


def clean_ownership(rows: DataFrame, *kept: str) -> DataFrame:
    """Distinct owned-game elements to the ownership table: drop incomplete ones, clean text.

    Columns named in ``kept`` stay as they are.
    """
    return _clean_items(_clean_users(rows), *kept)


def incomplete_reason():
    """Why a library element that is no repeat is left out; null if it is kept."""
    return F.when(reduce(or_, [F.col(c).isNull() for c in OWNERSHIP_COLUMNS]), "missing_value")


def build_ownership(user_libraries: DataFrame) -> DataFrame:
    """One row per distinct complete owned-game element, with cleaned ids and urls.

    Users are cleaned once for each record where its elements needn't be compared.
    """
    single, several = split_libraries(user_libraries)
    compared = library_elements(several).select(*OWNERSHIP_COLUMNS).distinct()
    return _clean_items(library_elements(_clean_users(single))).unionByName(clean_ownership(compared))


# ---------------------------------------------------------------- genre playtime

def _game_years(games: DataFrame) -> DataFrame:
    return games.select("item_id", "release_year")


def build_genre_facts(item_labels: DataFrame, games: DataFrame, ownership: DataFrame) -> DataFrame:
    """Each game's distinct genres with its release year (0 when unknown) and every owner.

    Owned games are an inner join, in which Spark may broadcast the small genre
    side or split a game that a large share of users own; the others are added.
    """
    with_year = (genre_items(item_labels).join(_game_years(games), "item_id", "left")
                 .select("item_id", "genre",
                         F.coalesce("release_year", F.lit(0)).alias("release_year")))
    owners = ownership.select("item_id", "user_id", "playtime_forever")
    owned = with_year.join(owners, "item_id")
    unowned = (with_year.join(owners.select("item_id").distinct(), "item_id", "left_anti")
               .withColumns({"user_id": F.lit(None).cast("string"), "playtime_forever": F.lit(0)}))
    return (owned.unionByName(unowned)
            .select("item_id", "genre", "release_year", "user_id",
                    F.coalesce("playtime_forever", F.lit(0)).cast("bigint")
                    .alias("playtime_forever")))


def build_genre_year_playtime(item_labels, games, ownership) -> DataFrame:
    """Playtime per (genre, release_year) over all owners.

    Ownership is summed per game first (map-side combined), so only one row
    per game meets the genre join instead of one per owner.
    """
    per_game = ownership.groupBy("item_id").agg(F.sum("playtime_forever").alias("p"))
    return (genre_items(item_labels).join(_game_years(games), "item_id", "left")
            .join(per_game, "item_id", "left")
            .groupBy("genre", F.coalesce("release_year", F.lit(0)).alias("release_year"))
            .agg(F.sum(F.coalesce("p", F.lit(0))).cast("bigint").alias("playtime")))


def build_genre_user_playtime(item_labels, games, ownership) -> DataFrame:
    """Playtime per (genre, user_id, release_year), from games with owners.

    A user seldom has a game twice, so summing per game and user first would only exchange
    the whole ownership once more.
    """
    return (genre_items(item_labels).join(_game_years(games), "item_id", "left")
            .join(ownership.select("item_id", "user_id", "playtime_forever"), "item_id")
            .groupBy("genre", "user_id", F.coalesce("release_year", F.lit(0)).alias("release_year"))
            .agg(F.sum("playtime_forever").cast("bigint").alias("playtime")))


# ---------------------------------------------------------------- review scores

def item_year_counts(reviews: DataFrame) -> DataFrame:
    """Exact per (item_id, posted_year) counts from which the score is derived."""
    return reviews.groupBy("item_id", "posted_year").agg(
        F.count(F.lit(1)).alias("n"), F.count("recommend").alias("n_rec"),
        F.count_if(F.col("recommend")).alias("s_rec"), F.sum("sentiment").alias("s_sent"))


def score_from_counts(n="n", n_rec="n_rec", s_rec="s_rec", s_sent="s_sent"):
    """Recommend share plus mean sentiment, as one division of exact integers.

    ``s_rec / n_rec + s_sent / n`` equals ``(s_rec * n + s_sent * n_rec) / (n_rec * n)``;
    the single division keeps equal scores bit-identical, so ties stay ties.
    """
    num = (F.col(s_rec) * F.col(n) + F.col(s_sent) * F.col(n_rec)).cast("double")
    return F.try_divide(num, (F.col(n_rec) * F.col(n)).cast("double"))


def build_item_year_score(games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Score per (item_id, posted_year) of catalogued games: recommend share + mean class."""
    titles = games.select("item_id", "title")
    return (item_year_counts(reviews).join(titles, "item_id", "inner")
            .select("item_id", "title", "posted_year", score_from_counts().alias("score")))


def build_release_year_sentiment(games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Positive, neutral and negative review counts per game release year."""
    per_game = reviews.groupBy("item_id").agg(
        F.count_if(F.col("sentiment") == 2).alias("pos"),
        F.count_if(F.col("sentiment") == 1).alias("neu"),
        F.count_if(F.col("sentiment") == 0).alias("neg"))
    return (_game_years(games).join(per_game, "item_id", "left").groupBy("release_year")
            .agg(F.sum(F.coalesce("pos", F.lit(0))).cast("bigint").alias("positive"),
                 F.sum(F.coalesce("neu", F.lit(0))).cast("bigint").alias("neutral"),
                 F.sum(F.coalesce("neg", F.lit(0))).cast("bigint").alias("negative")))


def item_overall_score(item_year_score: DataFrame) -> DataFrame:
    """Unweighted mean of each game's yearly scores, and how many years it has."""
    return item_year_score.groupBy("item_id").agg(
        stable(F.avg("score")).alias("score"), F.count(F.lit(1)).alias("n_years"))


def build_item_features(games, item_labels, item_year_score) -> DataFrame:
    """Per game: overall score (0 if unreviewed) and its sorted set of block:label texts."""
    labels = (item_labels.select("item_id", F.concat("block", F.lit(":"), "label").alias("l"))
              .groupBy("item_id").agg(F.array_sort(F.collect_set("l")).alias("labels")))
    overall = item_overall_score(item_year_score).select("item_id", "score")
    return (games.select("item_id", "title").join(overall, "item_id", "left")
            .join(labels, "item_id", "left")
            .select("item_id", "title", F.coalesce("score", F.lit(0.0)).alias("score"),
                    F.coalesce("labels", F.array().cast("array<string>")).alias("labels")))

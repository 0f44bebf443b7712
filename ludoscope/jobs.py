"""One entry point per job.

Each takes ``(spark, source_dir)`` - the folder holding the raw Parquet
tables - plus optional parameters, and returns a DataFrame.  Jobs that store
tables write under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludoscope.functions.sentiment import score_reviews
from ludoscope.functions.text import as_integer_id
from ludoscope.plans import approx as AP
from ludoscope.plans import batch as BT
from ludoscope.plans import classifier as CL
from ludoscope.plans import build as B
from ludoscope.plans import genre as G
from ludoscope.plans import lookups as LK
from ludoscope.plans import market as MK
from ludoscope.plans import playtime as PT
from ludoscope.plans import recommend as R
from ludoscope.plans import reports as Rp
from ludoscope.plans import scores as S
from ludoscope.plans import segments as SG
from ludoscope.plans import summaries as SM
from ludoscope.plans import together as TG
from ludoscope.plans.model import GameData
from ludoscope.session import job_dir, run_dir
from ludoscope.sources import literal as L
from ludoscope.sources.schemas import LITERAL_LINES, USER_LIBRARIES, USER_REVIEWS
from ludoscope.sources.store import TableStore, new_version
from ludoscope.sources.tables import table_path
from ludoscope.streaming import jobs as SJ


# ---------------------------------------------------------------- builds

def warehouse(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> TableStore:
    """The published tables of a source folder, by default under the shared folder."""
    return TableStore(spark, out_dir or job_dir(spark, "warehouse", source_dir))


def _publish(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    store.write({table: df}, partition_by=BT.PARTITION_KEYS)
    return store.read(table)


def build_games(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build table ``games`` and publish it (replacing the previous version)."""
    return _publish(warehouse(spark, source_dir, out_dir), "games", GameData(spark, source_dir).games)


def catalog_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalogue line the games build leaves out, with the first reason (missing id,
    repeated id, missing title, no release year).
    """
    return B.catalog_quarantine(GameData(spark, source_dir).raw.game_catalog)


def build_item_labels(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build table ``item_labels`` and publish it (replacing the previous version)."""
    return _publish(warehouse(spark, source_dir, out_dir), "item_labels", GameData(spark, source_dir).item_labels)


def build_reviews(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build table ``reviews`` and publish it (replacing the previous version)."""
    return _publish(warehouse(spark, source_dir, out_dir), "reviews", GameData(spark, source_dir).reviews)


def build_ownership(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build table ``ownership`` and publish it (replacing the previous version)."""
    return _publish(warehouse(spark, source_dir, out_dir), "ownership", GameData(spark, source_dir).ownership)


def build_genre_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each game's distinct genres with its release year (0 when unknown) and every owner's
    playtime; unowned games keep one row with playtime 0.
    """
    return GameData(spark, source_dir).genre_facts


def build_genre_year_playtime(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build table ``genre_year_playtime`` and publish it (replacing the previous version)."""
    return _publish(warehouse(spark, source_dir, out_dir), "genre_year_playtime", GameData(spark, source_dir).genre_year_playtime)


def build_genre_user_playtime(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build table ``genre_user_playtime`` and publish it (replacing the previous version)."""
    return _publish(warehouse(spark, source_dir, out_dir), "genre_user_playtime", GameData(spark, source_dir).genre_user_playtime)


def build_item_year_score(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build table ``item_year_score`` and publish it (replacing the previous version)."""
    return _publish(warehouse(spark, source_dir, out_dir), "item_year_score", GameData(spark, source_dir).item_year_score)


def build_release_year_sentiment(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build table ``release_year_sentiment`` and publish it (replacing the previous version)."""
    return _publish(warehouse(spark, source_dir, out_dir), "release_year_sentiment", GameData(spark, source_dir).release_year_sentiment)


def build_item_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build table ``item_features`` and publish it (replacing the previous version)."""
    return _publish(warehouse(spark, source_dir, out_dir), "item_features", GameData(spark, source_dir).item_features)


# ---------------------------------------------------------------- genre queries

def top_year_for_genre(spark: SparkSession, source_dir: str, genre: str | None = None) -> DataFrame:
    """Per genre, the release year with the most playtime (ties: earliest); ``genre`` keeps one
    genre, ignoring case.
    """
    return G.top_year_for_genre(GameData(spark, source_dir).genre_year_playtime, genre)


def top_user_for_genre(spark: SparkSession, source_dir: str, genre: str | None = None) -> DataFrame:
    """Per genre, the user with the most playtime and that user's three best release years;
    ``genre`` keeps one genre, ignoring case.
    """
    return G.top_user_for_genre(GameData(spark, source_dir).genre_user_playtime, genre)


def user_genre_playtime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Playtime per (genre, user) over all release years: the ranking behind the top user per
    genre.
    """
    return G.user_genre_playtime(GameData(spark, source_dir).genre_user_playtime)


def genre_report_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """One JSON answer per genre: its top year and its top user's best years, ready to serve."""
    d = GameData(spark, source_dir)
    return G.genre_report_json(G.top_year(d.genre_year_playtime), G.top_user(d.genre_user_playtime))


def _first_owner(d: GameData) -> DataFrame:
    return G.first_owner_games(d.item_label_rows, d.games, B.library_elements(d.raw.user_libraries))


def genre_year_playtime_first_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre and release-year playtime counting each game once, with its first owner's playtime
    (the original service's numbers).
    """
    return G.genre_year_playtime_first_owner(_first_owner(GameData(spark, source_dir)))


def genre_user_playtime_first_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre, user and release-year playtime from each game's first owner only (the original
    service's numbers).
    """
    return G.genre_user_playtime_first_owner(_first_owner(GameData(spark, source_dir)))


def top_year_for_genre_as_written(spark: SparkSession, source_dir: str,
                                  genre: str | None = None) -> DataFrame:
    """Top year per genre from first-owner playtime; the argument is title-cased and matched
    exactly, as the original service did.
    """
    per_year = G.genre_year_playtime_first_owner(_first_owner(GameData(spark, source_dir)))
    return G.top_year_for_genre_as_written(per_year, genre)


def top_user_for_genre_as_written(spark: SparkSession, source_dir: str,
                                  genre: str | None = None) -> DataFrame:
    """Top user per genre from first-owner playtime; the argument is title-cased and matched
    exactly, as the original service did.
    """
    per_user = G.genre_user_playtime_first_owner(_first_owner(GameData(spark, source_dir)))
    return G.top_user_for_genre_as_written(per_user, genre)


def genre_indicator_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide multi-hot genre table: one column per genre label with each game's occurrence count."""
    d = GameData(spark, source_dir)
    ids = B.first_catalog_lines(d.raw.game_catalog).select(as_integer_id("id").alias("item_id"))
    return G.genre_indicator_matrix(d.item_label_rows, ids)


# ---------------------------------------------------------------- score queries

def most_recommended(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Per review year, the three games with the highest score (ties: smallest item id); ``year``
    keeps one year.
    """
    return S.most_recommended(GameData(spark, source_dir).item_year_score, year)


def least_recommended(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Per review year, the three games with the lowest score (ties: smallest item id); ``year``
    keeps one year.
    """
    return S.least_recommended(GameData(spark, source_dir).item_year_score, year)


def sentiment_for_year(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Negative, neutral and positive review counts of the games released in each year; ``year``
    keeps one year.
    """
    return S.sentiment_for_year(GameData(spark, source_dir).release_year_sentiment, year)


def item_overall_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reviewed game, the unweighted mean of its yearly scores and how many years it has."""
    return B.item_overall_score(GameData(spark, source_dir).item_year_score)


# ---------------------------------------------------------------- recommendations

def recommendation_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games whose overall score is above the mean over all games: the recommendable set."""
    return R.recommendation_candidates(GameData(spark, source_dir).item_features)


def recommendation_seeds(spark: SparkSession, source_dir: str, seed: str = "0") -> DataFrame:
    """One owned game per user, drawn reproducibly by the smallest MD5 of ``seed:user:item``."""
    d = GameData(spark, source_dir)
    return R.recommendation_seeds(d.ownership, d.games, seed)


def recommend_for_user(spark: SparkSession, source_dir: str, user_id: str | None = None,
                       seed: str = "0") -> DataFrame:
    """For every user (or one, after cleaning the id), five games similar to the user's seed game
    among the candidates.
    """
    d = GameData(spark, source_dir)
    return R.recommend_for_user(d.ownership, d.games, d.item_features, user_id, 5, seed)


def similar_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every game, its five most similar candidate games: a precomputed item-to-item table."""
    return R.similar_items(GameData(spark, source_dir).item_features)


def games_owned_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every game, the five games whose owners overlap most with its own."""
    d = GameData(spark, source_dir)
    return TG.games_owned_together(d.ownership, d.games)


def user_recommendations_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """One JSON answer per user: the seed game and the recommended titles in rank order."""
    return R.user_recommendations_json(recommend_for_user(spark, source_dir))


# ---------------------------------------------------------------- profiling reports

def _raw_tables(d: GameData) -> dict:
    return {"game_catalog": d.raw.game_catalog, "user_reviews": d.raw.user_reviews,
            "user_libraries": d.raw.user_libraries}


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of the three raw inputs: type, numeric or categorical, row count and non-null
    count.
    """
    return Rp.profile_inputs(_raw_tables(GameData(spark, source_dir)))


def first_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first non-missing value of every column of the raw inputs, in source order, as text."""
    return Rp.first_examples(_raw_tables(GameData(spark, source_dir)))


def catalog_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five catalogue lines in source order, as stored."""
    return Rp.catalog_preview(GameData(spark, source_dir).raw.game_catalog)


def early_access_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many catalogue lines hold each early-access value."""
    return Rp.early_access_counts(GameData(spark, source_dir).raw.game_catalog)


def publisher_token_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most common '-'-separated publisher tokens and their share of all tokens."""
    return Rp.dash_token_share(GameData(spark, source_dir).raw.game_catalog, "publisher")


def app_name_token_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most common '-'-separated store-name tokens and their share of all tokens."""
    return Rp.dash_token_share(GameData(spark, source_dir).raw.game_catalog, "app_name")


def tag_token_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most common tags and their share of all tag occurrences."""
    return Rp.element_token_share(GameData(spark, source_dir).raw.game_catalog, "tags")


def spec_token_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most common specs and their share of all spec occurrences."""
    return Rp.element_token_share(GameData(spark, source_dir).raw.game_catalog, "specs")


def review_word_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word-cloud weights of review text: 200 commonest words without stop words, scaled to the
    commonest.
    """
    d = GameData(spark, source_dir)
    return Rp.word_weights(Rp.review_texts(d.raw.user_reviews), "review", d.raw.stop_words)


def app_name_word_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word-cloud weights of store names: 200 commonest words without stop words, scaled to the
    commonest.
    """
    d = GameData(spark, source_dir)
    return Rp.word_weights(d.raw.game_catalog, "app_name", d.raw.stop_words)


def release_year_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot figures of release years: exact quartiles, whiskers and outlier count."""
    return Rp.release_year_box_stats(GameData(spark, source_dir).games)


def release_year_box_stats_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot figures of release years from sketch quartiles with bounded rank error."""
    return Rp.release_year_box_stats(GameData(spark, source_dir).games, approx=True)


def price_without_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games whose price lies inside the box-plot fences: the input of price histograms and
    densities.
    """
    return Rp.price_without_outliers(GameData(spark, source_dir).games)


def price_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """20-bin histogram of prices after removing outliers."""
    return Rp.price_histogram(GameData(spark, source_dir).games)


def playtime_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """20-bin histogram of owned-game playtime after removing outliers."""
    return Rp.playtime_histogram(GameData(spark, source_dir).ownership)


def price_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian kernel density of prices after removing outliers, at 100 points."""
    return Rp.price_density(GameData(spark, source_dir).games)


def price_year_scatter_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of games per cell of a 20 x 20 grid of release year against price."""
    return Rp.price_year_scatter_grid(GameData(spark, source_dir).games)


def catalog_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlations of the cleaned catalogue's numeric columns."""
    return Rp.catalog_correlation_matrix(GameData(spark, source_dir).games)


def library_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlations of the ownership table's numeric columns."""
    return Rp.library_correlation_matrix(GameData(spark, source_dir).ownership)


def label_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (block, label) with the number of games carrying it and its occurrences."""
    return Rp.label_vocabulary(GameData(spark, source_dir).item_labels)


def genre_label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long multi-hot genres: occurrences of each label in each game's list."""
    return Rp.genre_label_counts(GameData(spark, source_dir).item_labels)


def capped_label_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag, spec and developer indicators over only the first hundred label rows of each block, as
    the original encoding built them.
    """
    return Rp.capped_label_indicators(GameData(spark, source_dir).item_label_rows)


def item_feature_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label codes of catalogue columns: each value's rank among the column's sorted distinct
    values, nulls last.
    """
    return Rp.item_feature_codes(GameData(spark, source_dir).games)


def free_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each cleaned game's raw price text marks it as free."""
    return Rp.free_games(GameData(spark, source_dir).games_detail)


def orphan_item_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item ids referenced by reviews or libraries with no cleaned game, and how often each
    occurs.
    """
    d = GameData(spark, source_dir)
    return Rp.orphan_item_refs(d.raw.user_reviews, d.raw.user_libraries, d.games)


def review_polarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Polarity and sentiment class of every raw review element, by (line_no, pos)."""
    d = GameData(spark, source_dir)
    scored = score_reviews(B.review_elements(d.raw.user_reviews), "review",
                           d.raw.sentiment_lexicon)
    return scored.select("line_no", "pos", "polarity", "sentiment")


# ---------------------------------------------------------------- jobs that write tables

def _store(spark: SparkSession, job: str, source_dir: str, out_dir: str | None) -> TableStore:
    """The tables of ``job`` for this source, which later runs replace, merge into or resume."""
    return TableStore(spark, out_dir or job_dir(spark, job, source_dir))


def full_build(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build every derived table into ``out_dir`` (default: the source's warehouse under
    the shared folder), replacing earlier versions; returns (table_name, row_count) of the published version."""
    return BT.full_build(GameData(spark, source_dir).raw, warehouse(spark, source_dir, out_dir))


def answer_stored_lookups(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          requests: DataFrame | None = None) -> DataFrame:
    """Answer ``requests`` (``lookup, argument``; default: every genre and year) from stored tables.

    Only where the source has no stored tables yet, they are built first.
    """
    store = warehouse(spark, source_dir, out_dir)
    if not all(store.exists(table) for table, *_ in LK.LOOKUPS.values()):
        full_build(spark, source_dir, out_dir)
    return LK.answer_lookups(store.read, LK.every_request(store.read) if requests is None else requests)


def ingest_literal_lines(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw literal-line feed into review and library records plus a quarantine."""
    store = _store(spark, "ingest_literal_lines", source_dir, out_dir)
    return BT.ingest_literal_lines(GameData(spark, source_dir).raw.literal_lines, store)


def refresh_item_year_score(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the accepted review lines of the literal-line feed into the yearly scores."""
    d = GameData(spark, source_dir)
    store = _store(spark, "refresh_item_year_score", source_dir, out_dir)
    parsed = store.stage("parsed_lines", L.parse_lines(d.raw.literal_lines), new_version())
    export = L.accepted_reviews(parsed)
    return BT.refresh_item_year_score(store, d.raw.user_reviews, export, d.games,
                                      d.raw.sentiment_lexicon)


def refresh_genre_playtime(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the accepted library lines of the literal-line feed into the genre playtime tables."""
    d = GameData(spark, source_dir)
    store = _store(spark, "refresh_genre_playtime", source_dir, out_dir)
    export = L.accepted_libraries(L.parse_lines(d.raw.literal_lines.where("source = 'libraries'")))
    return PT.merge_libraries(store, d.raw.user_libraries, export, d.item_labels, d.games)


def refresh_build(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the accepted lines of the literal-line feed into all derived tables; returns how many
    rows each table has, gained and lost.

    ``out_dir`` holds the tables of ``full_build``; without it, the merge starts from a new build.
    """
    raw = GameData(spark, source_dir).raw
    store = TableStore(spark, out_dir or run_dir(spark, "refresh_build"))
    parsed = store.stage("parsed_lines", L.parse_lines(raw.literal_lines), new_version())
    return BT.refresh_build(raw, store, L.accepted_reviews(parsed), L.accepted_libraries(parsed))


# ---------------------------------------------------------------- streaming jobs

def _feed(spark: SparkSession, source_dir: str, table: str, schema):
    """A raw table as a feed, whether it is one file or a folder of parts.

    Spark takes a plain path for a folder, but a pattern for either; this one fits one name only.
    """
    return SJ.read_feed(spark, table_path(source_dir, f"{{{table}}}"), schema, "*")


def stream_ingest_literal_lines(spark: SparkSession, source_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Stream the literal-line feed through the parser; returns the per-line report."""
    store = _store(spark, "stream_ingest_literal_lines", source_dir, out_dir)
    lines = _feed(spark, source_dir, "literal_lines", LITERAL_LINES)
    SJ.run_to_end(SJ.start_ingest(spark, lines, store))
    return SJ.line_report(spark, store)


def stream_review_sentiment_by_year(spark: SparkSession, source_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Stream the review export and keep sentiment counts per release year current; returns the
    published counts.
    """
    d = GameData(spark, source_dir)
    store = _store(spark, "stream_review_sentiment_by_year", source_dir, out_dir)
    records = _feed(spark, source_dir, "user_reviews", USER_REVIEWS)
    SJ.run_to_end(SJ.start_review_sentiment_by_year(spark, records, d.games,
                                                    d.raw.sentiment_lexicon, store))
    return store.read("release_year_sentiment")


def stream_genre_year_playtime(spark: SparkSession, source_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Stream the library export and keep playtime per genre and release year current; returns the
    published totals.
    """
    d = GameData(spark, source_dir)
    store = _store(spark, "stream_genre_year_playtime", source_dir, out_dir)
    records = _feed(spark, source_dir, "user_libraries", USER_LIBRARIES)
    SJ.run_to_end(SJ.start_genre_year_playtime(spark, records, SJ.genre_years(d.item_labels, d.games),
                                               store))
    return store.read("genre_year_playtime")


def stream_lines_per_hour(spark: SparkSession, source_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Stream the literal-line feed and count lines and rejected lines per arrival hour and
    source.
    """
    store = _store(spark, "stream_lines_per_hour", source_dir, out_dir)
    lines = _feed(spark, source_dir, "literal_lines", LITERAL_LINES)
    SJ.run_to_end(SJ.start_lines_per_hour(spark, lines, store))
    return store.read("lines_per_hour")


def stream_item_year_score(spark: SparkSession, source_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Stream the literal-line feed and merge accepted review lines into the yearly scores as they
    arrive.
    """
    d = GameData(spark, source_dir)
    store = _store(spark, "stream_item_year_score", source_dir, out_dir)
    lines = _feed(spark, source_dir, "literal_lines", LITERAL_LINES)
    SJ.run_to_end(SJ.start_item_year_score(spark, lines, d.raw.user_reviews, d.games,
                                           d.raw.sentiment_lexicon, store))
    return store.read("item_year_score")


# ---------------------------------------------------------------- approximate and learned jobs

def playtime_quantiles_by_genre_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre, exact row count and sketch estimates of the 50th, 90th and 99th playtime
    percentiles.
    """
    d = GameData(spark, source_dir)
    return AP.playtime_quantiles_by_genre(d.item_labels, d.ownership)


def distinct_owners_by_genre_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre, a sketch estimate of the number of distinct owners."""
    d = GameData(spark, source_dir)
    return AP.distinct_owners_by_genre(d.item_labels, d.ownership)


def review_recommend_classifier(spark: SparkSession, source_dir: str,
                                model_dir: str | None = None) -> DataFrame:
    """Fit the review-text classifier (saved under the shared folder) and score held-out reviews.
    """
    model_dir = model_dir or f"{run_dir(spark, 'review_recommend_classifier')}/model"
    return CL.review_recommend_classifier(GameData(spark, source_dir).raw.user_reviews, model_dir)


def similar_items_approx(spark: SparkSession, source_dir: str, seed: str = "0") -> DataFrame:
    """User recommendations through the approximate similarity index."""
    d = GameData(spark, source_dir)
    return R.recommend_for_user_approx(d.ownership, d.games, d.item_features, 5, seed)


def recommend_for_user_as_written(spark: SparkSession, source_dir: str, seed: str = "0") -> DataFrame:
    """User recommendations from label-encoded wide feature vectors and dense cosine."""
    d = GameData(spark, source_dir)
    features = R.materialize(d.item_features)
    vectors = R.dense_code_vectors(Rp.item_feature_codes(d.games),
                                   indicator_feature_codes(spark, source_dir), features)
    return R.recommend_for_user_as_written(d.ownership, d.games, features, vectors, 5, seed)


def publisher_word_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word-cloud weights of publisher names over every catalogue line."""
    d = GameData(spark, source_dir)
    return Rp.word_weights(d.raw.game_catalog, "publisher", d.raw.stop_words)


def tag_word_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word-cloud weights of the words in every catalogue line's tags."""
    d = GameData(spark, source_dir)
    return Rp.word_weights(Rp.list_texts(d.raw.game_catalog, "tags"), "text", d.raw.stop_words)


def spec_word_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word-cloud weights of the words in every catalogue line's specs."""
    d = GameData(spark, source_dir)
    return Rp.word_weights(Rp.list_texts(d.raw.game_catalog, "specs"), "text", d.raw.stop_words)


def library_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five library records in source order, as stored."""
    return Rp.catalog_preview(GameData(spark, source_dir).raw.user_libraries)


def price_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot figures of cleaned prices: exact quartiles, whiskers and outlier count."""
    return Rp.price_box_stats(GameData(spark, source_dir).games)


def sentiment_for_posted_year(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Negative, neutral and positive reviews written in each year; ``year`` keeps one year."""
    return S.sentiment_for_posted_year(GameData(spark, source_dir).reviews, year)


def review_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw review as stored, numbered within its record."""
    return Rp.review_preview(GameData(spark, source_dir).raw.user_reviews)


def owned_but_unreviewed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game, how many users own it and how many of them never reviewed it."""
    d = GameData(spark, source_dir)
    return Rp.owned_but_unreviewed(d.games, d.ownership, B.review_elements(d.raw.user_reviews))


def entry_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every review and library entry that the reviews and ownership builds leave out, with the
    first reason (repeated, no year, missing value).
    """
    raw = GameData(spark, source_dir).raw
    return Rp.left_out_entries(
        B.review_elements(raw.user_reviews), "reviews", B.REVIEW_KEY, B.undated_reason()
    ).unionByName(Rp.left_out_entries(
        B.library_elements(raw.user_libraries), "libraries", B.OWNERSHIP_COLUMNS, B.incomplete_reason()))


def user_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile per user: games owned and played, catalogue value, reviews, favourite genre."""
    d = GameData(spark, source_dir)
    return Rp.user_profiles(d.ownership, d.reviews, d.games, G.user_genre_playtime(d.genre_user_playtime))


def indicator_feature_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label codes of every game's genre, tag, spec and developer indicators; a missing indicator
    has its column's highest code.
    """
    d = GameData(spark, source_dir)
    return Rp.indicator_feature_codes(d.games, Rp.genre_label_counts(d.item_labels),
                                      Rp.capped_label_indicators(d.item_label_rows))


def market_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games, owners, playtime, reviews and score by genre, release year and developer, with all
    subtotals.
    """
    d = GameData(spark, source_dir)
    return MK.market_report(d.games, d.item_labels, d.ownership, d.reviews)


def _stored_summary(store: TableStore, table: str, build) -> DataFrame:
    """A summary table as stored; ``build`` makes it where the source has none yet."""
    return store.read(table) if store.exists(table) else _publish(store, table, build())


def playtime_quantiles_by_year_span(spark: SparkSession, source_dir: str, first_year: int | None = None,
                                    last_year: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Playtime percentiles of games released in any span of years, from stored yearly summaries."""
    d = GameData(spark, source_dir)
    yearly = _stored_summary(_store(spark, "summaries", source_dir, out_dir), "yearly_playtime",
                             lambda: SM.yearly_playtime(d.games, d.ownership))
    return SM.playtime_of_spans(yearly, first_year, last_year)


def genre_audience_overlap(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many users each two genres have in common, from stored summaries of their owners."""
    d = GameData(spark, source_dir)
    audiences = _stored_summary(_store(spark, "summaries", source_dir, out_dir), "genre_audiences",
                                lambda: SM.genre_audiences(d.item_labels, d.ownership))
    return SM.audience_overlap(audiences)


def user_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight segments of users by the genres they spend their playtime on."""
    return SG.user_segments(GameData(spark, source_dir).genre_user_playtime)


def recommend_from_libraries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five games for every user, learned from who owns what; one game of each library is held out
    to measure the recommendations by.
    """
    d = GameData(spark, source_dir)
    learned, _ = SG.split_libraries(d.ownership, d.games)
    return SG.recommend_games(learned, d.item_labels, d.games)

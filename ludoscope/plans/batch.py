"""Batch jobs that write tables: the full build, literal-line ingest and score refresh."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.functions.sentiment import score_reviews
from ludoscope.functions.text import row_key
from ludoscope.plans import build as B
from ludoscope.sources import literal as L
from ludoscope.sources.store import TableStore, new_version
from ludoscope.sources.tables import RawInputs

# Stored layout: tables answering per-key lookups are split on that key.
PARTITION_KEYS = {"genre_user_playtime": ["genre"], "item_year_score": ["posted_year"]}

BUILD_TABLES = ["games", "item_labels", "reviews", "ownership", "genre_year_playtime",
                "genre_user_playtime", "item_year_score", "release_year_sentiment", "item_features"]


def _stage_all(store: TableStore, version: str, tables: dict) -> dict:
    """Write independent tables of one commit as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(store.stage, name, df, version, parts)
                   for name, (df, parts) in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def full_build(raw: RawInputs, store: TableStore) -> DataFrame:
    """Build and publish every derived table as one commit; returns (table_name, row_count).

    The four clean tables are written first and read back, so the lexicon
    scoring and the de-duplications run once and the aggregates read compact
    Parquet.  Tables that do not depend on each other are written by
    concurrent jobs.  Nothing is visible until the final commit, and a rerun
    (or a restart after a stop) publishes a complete new version with the same
    rows.  The per-genre and per-year tables are partitioned on the key lookups
    filter by.
    """
    v = new_version()
    clean = _stage_all(store, v, {
        "games": (B.build_games(raw.game_catalog), None),
        "item_labels": (B.build_item_labels(raw.game_catalog), None),
        "reviews": (B.build_reviews(raw.user_reviews, raw.sentiment_lexicon), None),
        "ownership": (B.build_ownership(raw.user_libraries), None),
    })
    games, labels, reviews, ownership = (clean[t] for t in ["games", "item_labels", "reviews", "ownership"])
    aggregates = _stage_all(store, v, {
        "genre_year_playtime": (B.build_genre_year_playtime(labels, games, ownership), None),
        "genre_user_playtime": (B.build_genre_user_playtime(labels, games, ownership),
                                PARTITION_KEYS["genre_user_playtime"]),
        "item_year_score": (B.build_item_year_score(games, reviews), PARTITION_KEYS["item_year_score"]),
        "release_year_sentiment": (B.build_release_year_sentiment(games, reviews), None),
    })
    store.stage("item_features",
                B.build_item_features(games, labels, aggregates["item_year_score"]), v)
    return store.commit(v, BUILD_TABLES)


def ingest_literal_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Parse raw literal lines; publish accepted review records, accepted library
    records and the quarantine of rejected lines; return the per-line report.

    The parse result is written once, so the Python parser runs once per line
    and the three sinks and the report all read its stored output.
    """
    v = new_version()
    parsed = store.stage("parsed_lines", L.parse_lines(lines), v)
    store.stage("review_records", L.accepted_reviews(parsed), v)
    store.stage("library_records", L.accepted_libraries(parsed), v)
    store.stage("quarantine", L.quarantined(parsed), v)
    store.commit(v, ["parsed_lines", "review_records", "library_records", "quarantine"])
    return L.line_report(store.read("parsed_lines"))


def _unseen(elements: DataFrame, key: list[str], seen: DataFrame) -> DataFrame:
    """Distinct rows that ``seen`` has no ``row_key`` of yet, with their own."""
    return (elements.select(*key).distinct().withColumn("row_key", row_key(*key))
            .join(seen, "row_key", "left_anti"))


def refresh_item_year_score(store: TableStore, user_reviews: DataFrame, export_records: DataFrame,
                            games: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Merge a later export's review records into the stored yearly scores.

    A score follows from four counts, which are stored as sums that every merge adds to, so
    the original reviews are read only if nothing is stored yet.  Reviews that an earlier
    merge or the first build has counted add nothing; merging the same export again writes
    no scores, and scores of other games and years are carried over unchanged.
    """
    titles = games.select("item_id", "title")
    keys = ["item_id", "posted_year"]

    def scores(counts: DataFrame) -> DataFrame:
        return counts.join(titles, "item_id").select(
            "item_id", "title", "posted_year", B.score_from_counts().alias("score"))

    def add(elements: DataFrame, appended: list[str]) -> None:
        version = new_version()
        new = store.stage("new_reviews", score_reviews(elements, "review", lexicon)
                          .select("row_key", *B.REVIEW_KEY, "sentiment"), version)
        if appended and new.isEmpty():
            return
        store.stage("counted_reviews", new.select("row_key"), version)
        counts = store.stage("item_year_counts", B.item_year_counts(B.clean_reviews(new)), version)
        if appended:
            touched = counts.select(*keys)
            counts = (store.read("item_year_counts").join(touched, keys, "left_semi").unionByName(counts)
                      .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts.columns if c not in keys]))
            current = store.read("item_year_score")
            merged = (current.join(touched, keys, "left_anti").unionByName(scores(counts))
                      .select(*current.columns))
        else:
            merged = scores(counts)
        store.stage("item_year_score", merged, version, partition_by=PARTITION_KEYS["item_year_score"])
        store.commit(version, ["counted_reviews", "item_year_counts", "item_year_score"], appended=appended)

    if not store.exists("counted_reviews"):
        original = B.review_elements(user_reviews).select(*B.REVIEW_KEY).distinct()
        add(original.withColumn("row_key", row_key(*B.REVIEW_KEY)), appended=[])
    add(_unseen(B.review_elements(export_records), B.REVIEW_KEY, store.read("counted_reviews")),
        appended=["counted_reviews", "item_year_counts"])
    return store.read("item_year_score")


def _changes(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """How many rows a table has now, gained and lost; rows that occur several times count each."""
    def counted(df: DataFrame, change: int) -> DataFrame:
        columns = [F.round(c, 9).alias(c) if c == "score" else F.col(c) for c in before.columns]
        return df.select(*columns, F.lit(change).alias("_change"))

    rows = counted(before, -1).unionByName(counted(after, 1)).groupBy(*before.columns).agg(
        F.sum("_change").alias("change"), F.count_if(F.col("_change") > 0).alias("now"))
    total = {"row_count": F.sum("now"), "added": F.sum(F.greatest("change", F.lit(0))),
             "removed": F.sum(F.greatest(-F.col("change"), F.lit(0)))}
    return rows.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in total.items()]).select(
        F.lit(table).alias("table_name"), *total)


def _unchanged(table: str, rows: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """As ``_changes`` for a table whose ``rows`` stay, with the ``new`` ones beside them."""
    none = F.lit(0).cast("bigint")
    kept = rows.agg(F.count("*").alias("row_count"))
    added = kept.select(none.alias("added")) if new is None else new.agg(F.count("*").alias("added"))
    return kept.crossJoin(added).select(F.lit(table).alias("table_name"), (F.col("row_count") + F.col("added"))
                                        .alias("row_count"), "added", none.alias("removed"))


def refresh_build(raw: RawInputs, store: TableStore, new_reviews: DataFrame,
                  new_libraries: DataFrame) -> DataFrame:
    """Bring the tables of ``full_build`` to what it would give with the new records as well.

    Only records not merged before are cleaned and scored.  They are appended to the reviews
    and the ownership; playtimes and sentiments are added to the stored totals, and only scores
    of games and years with new reviews are computed again.  All tables change in one commit.
    Returns ``table_name, row_count, added, removed``; without new records nothing is written.
    """
    if not store.exists("item_features"):
        full_build(raw, store)
    seen = ["seen_reviews", "seen_libraries"]
    sources = [(B.review_elements, B.REVIEW_KEY), (B.library_elements, B.OWNERSHIP_COLUMNS)]
    if not store.exists(seen[0]):
        # Distinct rows have distinct keys.
        original = [B.review_elements(raw.user_reviews).select(*B.REVIEW_KEY).distinct(),
                    B.distinct_owned(raw.user_libraries)]
        store.write({name: rows.select(row_key(*key).alias("row_key"))
                     for name, rows, (_, key) in zip(seen, original, sources)})
    version = new_version()
    fresh = [store.stage(f"new_{name}", _unseen(elements(records), key, store.read(name)), version)
             for name, records, (elements, key) in zip(seen, (new_reviews, new_libraries), sources)]
    before = {name: store.read(name) for name in BUILD_TABLES}
    if all(rows.isEmpty() for rows in fresh):
        return reduce(DataFrame.unionByName, [_unchanged(name, before[name]) for name in BUILD_TABLES])

    def added_up(name: str, new: DataFrame, totals: list[str]) -> DataFrame:
        keys = [c for c in new.columns if c not in totals]
        return before[name].unionByName(new).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in totals])

    games, labels = before["games"], before["item_labels"]
    clean = _stage_all(store, version, {
        "reviews": (B.clean_reviews(score_reviews(fresh[0], "review", raw.sentiment_lexicon)), None),
        "ownership": (B.clean_ownership(fresh[1]), None),
        seen[0]: (fresh[0].select("row_key"), None),
        seen[1]: (fresh[1].select("row_key"), None),
    })
    reviews, ownership = clean["reviews"], clean["ownership"]
    keys = ["item_id", "posted_year"]
    touched = reviews.select(*keys).distinct()
    of_touched = before["reviews"].join(touched, keys, "left_semi").unionByName(reviews)
    scores = before["item_year_score"].join(touched, keys, "left_anti").unionByName(
        B.build_item_year_score(games, of_touched)).select(*before["item_year_score"].columns)
    after = _stage_all(store, version, {
        "genre_year_playtime": (added_up("genre_year_playtime", B.build_genre_year_playtime(
            labels, games, ownership), ["playtime"]), None),
        "genre_user_playtime": (added_up("genre_user_playtime", B.build_genre_user_playtime(
            labels, games, ownership), ["playtime"]), PARTITION_KEYS["genre_user_playtime"]),
        "item_year_score": (scores, PARTITION_KEYS["item_year_score"]),
        "release_year_sentiment": (added_up("release_year_sentiment", B.build_release_year_sentiment(
            games, reviews), ["positive", "neutral", "negative"]), None),
    })
    after["item_features"] = store.stage(
        "item_features", B.build_item_features(games, labels, after["item_year_score"]), version)
    appended = [*seen, "reviews", "ownership"]
    store.commit(version, [*appended, *after], appended=appended)
    # Only tables that were written anew are compared row by row.
    return reduce(DataFrame.unionByName, [
        _changes(name, before[name], after[name]) if name in after else _unchanged(name, before[name], clean.get(name))
        for name in BUILD_TABLES])

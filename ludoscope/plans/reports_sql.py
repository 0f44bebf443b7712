"""DuckDB statements of the profiling reports, independent checks of ``reports``."""

from ludoscope.plans.build_sql import BASE_TABLES, clean_sql, id_sql

RELEASE_YEAR_BOX_STATS_SQL = BASE_TABLES + """,
q AS (SELECT count(*) AS n, quantile_cont(release_year, 0.25) AS q1,
             quantile_cont(release_year, 0.5) AS median, quantile_cont(release_year, 0.75) AS q3
      FROM games)
SELECT n, q1, median, q3,
  (SELECT min(release_year) FROM games WHERE release_year >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(release_year) FROM games WHERE release_year <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM games WHERE release_year < q1 - 1.5 * (q3 - q1)
                                  OR release_year > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q"""

_PRICE_KEPT = BASE_TABLES + """,
pq AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM games),
kept AS (SELECT item_id, price FROM games, pq
         WHERE price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
"""

PRICE_WITHOUT_OUTLIERS_SQL = _PRICE_KEPT + "SELECT * FROM kept"


def _histogram(values_cte: str) -> str:
    return values_cte + """,
s AS (SELECT min(v) AS lo, max(v) AS hi FROM vals),
b AS (SELECT CASE WHEN hi = lo THEN 1
                  ELSE least(CAST(floor((v - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) END AS bin
      FROM vals, s)
SELECT CAST(g.bin AS INTEGER) AS bin, round(lo + (g.bin - 1) * (hi - lo) / 20, 12) AS bin_start,
       round(lo + g.bin * (hi - lo) / 20, 12) AS bin_end,
       CAST((SELECT count(*) FROM b WHERE b.bin = g.bin) AS BIGINT) AS n
FROM range(1, 21) g(bin), s"""


PRICE_HISTOGRAM_SQL = _histogram(_PRICE_KEPT + ", vals AS (SELECT CAST(price AS DOUBLE) AS v FROM kept)")

PLAYTIME_HISTOGRAM_SQL = _histogram(BASE_TABLES + """,
oq AS (SELECT quantile_cont(playtime_forever, 0.25) AS q1,
              quantile_cont(playtime_forever, 0.75) AS q3 FROM ownership),
vals AS (SELECT CAST(playtime_forever AS DOUBLE) AS v FROM ownership, oq
         WHERE playtime_forever BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))""")

PRICE_DENSITY_SQL = _PRICE_KEPT + """,
s AS (SELECT count(*) AS m, min(price) AS lo, max(price) AS hi,
             stddev_samp(price) * pow(count(*), -0.2) AS h FROM kept),
pts AS (SELECT CAST(i AS INTEGER) AS point, lo + (i - 1) * (hi - lo) / 99 AS x FROM range(1, 101) r(i), s)
SELECT point, round(x, 12) AS x,
  round(CASE WHEN h > 0 THEN sum(exp(-0.5 * pow((x - price) / h, 2)) / sqrt(2 * pi())) / (m * h) END, 12)
    AS density
FROM pts, s, kept GROUP BY point, x, m, h"""

PRICE_YEAR_SCATTER_GRID_SQL = BASE_TABLES + """,
s AS (SELECT min(release_year) AS xlo, max(release_year) AS xhi, min(price) AS ylo, max(price) AS yhi
      FROM games WHERE release_year IS NOT NULL AND price IS NOT NULL)
SELECT CASE WHEN xhi = xlo THEN 1
            ELSE least(CAST(floor((release_year - xlo) / ((xhi - xlo) / 20.0)) AS INTEGER) + 1, 20) END AS x_bin,
       CASE WHEN yhi = ylo THEN 1
            ELSE least(CAST(floor((price - ylo) / ((yhi - ylo) / 20.0)) AS INTEGER) + 1, 20) END AS y_bin,
       count(*) AS n
FROM games, s WHERE release_year IS NOT NULL AND price IS NOT NULL GROUP BY ALL"""


def _corr(table: str, cols: list) -> str:
    parts = []
    for a in cols:
        for b in cols:
            parts.append(f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
  round(CASE WHEN regr_sxx(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) * regr_syy(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) > 0
       THEN regr_sxy(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))
            / sqrt(regr_sxx(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) * regr_syy(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)))
  END, 12) AS r FROM {table}""")
    return BASE_TABLES + "\n UNION ALL ".join(parts)


CATALOG_CORRELATION_MATRIX_SQL = _corr("games", ["price", "release_year"])

LIBRARY_CORRELATION_MATRIX_SQL = _corr("ownership", ["items_count", "playtime_forever", "playtime_2weeks"])


def _token_share(tokens_select: str) -> str:
    return f"""
WITH toks AS ({tokens_select}),
counts AS (SELECT token, count(*) AS n FROM toks GROUP BY token)
SELECT CAST(rank AS INTEGER) AS rank, token, n, 100.0 * n / (SELECT sum(n) FROM counts) AS percent FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, token) AS rank FROM counts)
WHERE rank <= 10"""


PUBLISHER_TOKEN_SHARE_SQL = _token_share(
    "SELECT unnest(string_split(publisher, '-')) AS token FROM game_catalog WHERE publisher IS NOT NULL")
APP_NAME_TOKEN_SHARE_SQL = _token_share(
    "SELECT unnest(string_split(app_name, '-')) AS token FROM game_catalog WHERE app_name IS NOT NULL")
TAG_TOKEN_SHARE_SQL = _token_share(
    "SELECT token FROM (SELECT unnest(tags) AS token FROM game_catalog) WHERE token IS NOT NULL")
SPEC_TOKEN_SHARE_SQL = _token_share(
    "SELECT token FROM (SELECT unnest(specs) AS token FROM game_catalog) WHERE token IS NOT NULL")


def _word_weights(texts_select: str) -> str:
    return r"""
WITH texts AS (""" + texts_select + r"""),
raw AS (SELECT unnest(regexp_extract_all(lower(t), '([\p{L}\p{Nd}'']+)', 1)) AS w FROM texts),
words AS (SELECT regexp_replace(w, '^''+|''+$', '', 'g') AS word FROM raw),
counts AS (SELECT word, count(*) AS n FROM words
           WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop_words) GROUP BY word)
SELECT CAST(rank AS INTEGER) AS rank, word, n, n / max(n) OVER () AS weight FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, word) AS rank FROM counts)
WHERE rank <= 200"""


REVIEW_WORD_WEIGHTS_SQL = _word_weights(
    "SELECT r.review AS t FROM (SELECT unnest(reviews) AS r FROM user_reviews)")
APP_NAME_WORD_WEIGHTS_SQL = _word_weights("SELECT app_name AS t FROM game_catalog")

PUBLISHER_WORD_WEIGHTS_SQL = _word_weights("SELECT publisher AS t FROM game_catalog")
TAG_WORD_WEIGHTS_SQL = _word_weights("SELECT unnest(tags) AS t FROM game_catalog")
SPEC_WORD_WEIGHTS_SQL = _word_weights("SELECT unnest(specs) AS t FROM game_catalog")

CATALOG_PREVIEW_SQL = "SELECT * FROM game_catalog ORDER BY line_no LIMIT 5"
LIBRARY_PREVIEW_SQL = "SELECT * FROM user_libraries ORDER BY line_no LIMIT 5"

EARLY_ACCESS_COUNTS_SQL = """
SELECT early_access, count(*) AS n FROM game_catalog WHERE early_access IS NOT NULL GROUP BY 1"""

LABEL_VOCABULARY_SQL = BASE_TABLES + """
SELECT block, label, count(DISTINCT item_id) AS games, count(*) AS occurrences
FROM label_rows GROUP BY block, label"""

GENRE_LABEL_COUNTS_SQL = BASE_TABLES + """
SELECT item_id, label AS genre, count(*) AS n FROM label_rows WHERE block = 'genre' GROUP BY 1, 2"""

CAPPED_LABEL_INDICATORS_SQL = BASE_TABLES + """
SELECT block, item_id, label, count(*) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY block ORDER BY line_no, pos) AS rk
  FROM label_rows WHERE block IN ('tag', 'spec', 'developer'))
WHERE rk <= 100 GROUP BY block, item_id, label"""


def _codes(col: str, expr: str) -> str:
    return f"""SELECT item_id, '{col}' AS column_name,
  CAST(coalesce(dense_rank() OVER (ORDER BY {expr}) - 1, (SELECT count(DISTINCT {expr}) FROM games))
       AS BIGINT) AS code
FROM games"""


ITEM_FEATURE_CODES_SQL = BASE_TABLES + """
SELECT item_id, column_name, CASE WHEN v_is_null THEN n_values ELSE code END AS code FROM (
""" + "\n UNION ALL ".join(
    f"""SELECT item_id, '{c}' AS column_name, {e} IS NULL AS v_is_null,
      CAST(dense_rank() OVER (PARTITION BY {e} IS NULL ORDER BY {e}) - 1 AS BIGINT) AS code,
      CAST((SELECT count(DISTINCT {e}) FROM games) AS BIGINT) AS n_values FROM games"""
    for c, e in [("app_name", "app_name"), ("publisher", "publisher"), ("developer", "developer"),
                 ("url", "url"), ("reviews_url", "reviews_url"), ("tags", "tags"), ("specs", "specs"),
                 ("release_year", "release_year"), ("price", "price"),
                 ("early_access", "CAST(early_access AS INTEGER)")]) + ")"

FREE_GAMES_SQL = BASE_TABLES + "SELECT item_id, is_free FROM games"

ORPHAN_ITEM_REFS_SQL = BASE_TABLES + """,
refs AS (
  SELECT 'reviews' AS source, r.item_id AS item_id FROM (SELECT unnest(reviews) AS r FROM user_reviews)
  UNION ALL
  SELECT 'libraries', i.item_id FROM (SELECT unnest(items) AS i FROM user_libraries)
)
SELECT source, item_id, count(*) AS n FROM refs
WHERE """ + id_sql("item_id") + """ IS NULL OR """ + id_sql("item_id") + """ NOT IN (SELECT item_id FROM games)
GROUP BY source, item_id"""

REVIEW_POLARITY_SQL = BASE_TABLES + """
SELECT line_no, CAST(pos AS INTEGER) AS pos, polarity, sentiment FROM review_scored"""

PRICE_BOX_STATS_SQL = BASE_TABLES + """,
q AS (SELECT count(price) AS n, quantile_cont(price, 0.25) AS q1,
             quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
      FROM games)
SELECT n, q1, median, q3,
  (SELECT min(price) FROM games WHERE price >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(price) FROM games WHERE price <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM games WHERE price < q1 - 1.5 * (q3 - q1)
                                  OR price > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q"""

REVIEW_PREVIEW_SQL = """
SELECT line_no, CAST(entry AS INTEGER) AS entry, user_id, user_url, r.item_id, r.posted,
       r.last_edited, r.funny, r.helpful, r.recommend, r.review
FROM (SELECT line_no, user_id, user_url, entry, reviews[entry] AS r
      FROM (SELECT *, unnest(CASE WHEN len(reviews) > 0 THEN range(1, len(reviews) + 1) ELSE [0] END)
                      AS entry FROM user_reviews))"""

OWNED_BUT_UNREVIEWED_SQL = BASE_TABLES + """,
owners AS (SELECT DISTINCT item_id, user_id FROM ownership),
reviewed AS (SELECT DISTINCT """ + id_sql(clean_sql("item_id")) + """ AS item_id,
                    """ + clean_sql("user_id") + """ AS user_id FROM review_elements)
SELECT g.item_id, g.title, count(o.user_id) AS owners,
       count(*) FILTER (WHERE o.user_id IS NOT NULL AND r.user_id IS NULL) AS unreviewed_owners
FROM games g LEFT JOIN owners o USING (item_id)
LEFT JOIN reviewed r ON r.item_id = o.item_id AND r.user_id = o.user_id
GROUP BY g.item_id, g.title"""

ENTRY_QUARANTINE_SQL = BASE_TABLES + """
SELECT 'reviews' AS source, line_no, CAST(pos AS INTEGER) AS pos, item_id,
  CASE WHEN row_number() OVER (PARTITION BY user_id, item_id, posted, recommend, review
                               ORDER BY line_no, pos) > 1 THEN 'repeated'
       WHEN NOT coalesce(regexp_matches(posted, '[0-9]{4}'), false) THEN 'no_year' END AS reason
FROM review_elements QUALIFY reason IS NOT NULL
UNION ALL
SELECT 'libraries', line_no, CAST(pos AS INTEGER), item_id,
  CASE WHEN row_number() OVER (PARTITION BY item_id, playtime_forever, playtime_2weeks, user_id,
                               items_count, user_url ORDER BY line_no, pos) > 1 THEN 'repeated'
       WHEN item_id IS NULL OR playtime_forever IS NULL OR playtime_2weeks IS NULL OR user_id IS NULL
            OR items_count IS NULL OR user_url IS NULL THEN 'missing_value' END AS reason
FROM library_elements QUALIFY reason IS NOT NULL"""

USER_PROFILES_SQL = BASE_TABLES + """,
owned AS (SELECT user_id, item_id, max(playtime_forever) AS p FROM ownership
          WHERE item_id IS NOT NULL GROUP BY ALL),
libraries AS (SELECT user_id, count(*) AS games, count(*) FILTER (WHERE p > 0) AS played,
                     round(sum(price), 12) AS value
              FROM owned LEFT JOIN games USING (item_id) GROUP BY user_id),
written AS (SELECT user_id, count(*) AS reviews,
                   count(*) FILTER (WHERE recommend) / nullif(count(recommend), 0) AS recommend_share
            FROM reviews GROUP BY user_id),
per_genre AS (SELECT user_id, genre, sum(playtime) AS p FROM genre_user_playtime GROUP BY ALL HAVING p > 0),
favourite AS (SELECT user_id, arg_min(genre, (-p, genre)) AS top_genre FROM per_genre GROUP BY user_id),
users AS (SELECT user_id FROM ownership UNION SELECT user_id FROM reviews)
SELECT user_id, coalesce(l.games, 0) AS games, coalesce(played, 0) AS played,
       coalesce(value, 0.0) AS catalog_value, coalesce(w.reviews, 0) AS reviews, recommend_share, top_genre
FROM users LEFT JOIN libraries l USING (user_id) LEFT JOIN written w USING (user_id)
LEFT JOIN favourite USING (user_id) WHERE user_id IS NOT NULL"""

INDICATOR_FEATURE_CODES_SQL = BASE_TABLES + """,
cells AS (
  SELECT block, item_id, label, count(*) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY block ORDER BY line_no, pos) AS place FROM label_rows)
  WHERE block = 'genre' OR place <= 100 GROUP BY ALL),
indicators AS (SELECT DISTINCT block, label FROM cells),
holders AS (SELECT DISTINCT block, item_id FROM cells)
SELECT g.item_id, i.block, i.label,
  dense_rank() OVER (PARTITION BY i.block, i.label ORDER BY
    CASE WHEN h.item_id IS NOT NULL THEN coalesce(c.n, 0) END NULLS LAST) - 1 AS code
FROM games g CROSS JOIN indicators i
LEFT JOIN holders h ON h.block = i.block AND h.item_id = g.item_id
LEFT JOIN cells c ON c.block = i.block AND c.item_id = g.item_id AND c.label = i.label"""

MARKET_REPORT_SQL = BASE_TABLES + """,
grouped AS (SELECT item_id, genre, release_year, developer FROM games JOIN genre_items USING (item_id)
            UNION ALL SELECT item_id, NULL, release_year, developer FROM games),
played AS (SELECT item_id, sum(playtime_forever) AS p FROM ownership GROUP BY item_id),
reviewed AS (SELECT item_id, count(*) AS n, count(recommend) AS n_rec, count(*) FILTER (WHERE recommend) AS s_rec,
                    sum(sentiment) AS s_sent FROM reviews GROUP BY item_id),
totals AS (SELECT genre, release_year, developer, count(*) AS games, coalesce(sum(p), 0) AS playtime,
                  coalesce(sum(n), 0) AS reviews, sum(s_rec) / nullif(sum(n_rec), 0) + sum(s_sent) / sum(n) AS score
           FROM grouped LEFT JOIN played USING (item_id) LEFT JOIN reviewed USING (item_id)
           GROUP BY GROUPING SETS ((genre), (genre, release_year), (genre, developer), (genre, release_year, developer))),
audience AS (SELECT genre, release_year, developer, count(DISTINCT user_id) AS owners
             FROM grouped JOIN ownership USING (item_id)
             GROUP BY GROUPING SETS ((genre), (genre, release_year), (genre, developer), (genre, release_year, developer)))
SELECT t.genre, t.release_year, t.developer, games, coalesce(owners, 0) AS owners, CAST(playtime AS BIGINT) AS playtime,
       CAST(reviews AS BIGINT) AS reviews, score
FROM totals t LEFT JOIN audience a ON t.genre IS NOT DISTINCT FROM a.genre
  AND t.release_year IS NOT DISTINCT FROM a.release_year AND t.developer IS NOT DISTINCT FROM a.developer"""

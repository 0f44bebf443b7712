"""DuckDB statements of the build tables, used as independent checks of the Spark jobs.

Each constant is one SELECT over the raw tables registered as views under
their own names (game_catalog, user_reviews, user_libraries,
sentiment_lexicon, stop_words).  ``BASE_TABLES`` is a WITH clause that
defines the cleaned tables once; the statements below append their final
SELECT to it.
"""

# Python's white space for str.strip(), as an RE2 character class.
WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"


def strip_sql(x: str) -> str:
    return "regexp_replace(" + x + ", '^" + WS + "+|" + WS + "+$', '', 'g')"


def clean_sql(x: str) -> str:
    return "lower(" + strip_sql("translate(" + x + ", '{}''[]:,\";/', '')") + ")"


def id_sql(x: str) -> str:
    return "TRY_CAST(" + strip_sql(x) + " AS BIGINT)"


BASE_TABLES = """
WITH
first_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn
    FROM game_catalog WHERE id IS NOT NULL) WHERE rn = 1
),
titled AS (
  SELECT *,
    CASE WHEN price IS NULL THEN NULL
         WHEN regexp_full_match(""" + strip_sql("price") + r""", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(""" + strip_sql("price") + r""" AS DOUBLE)
         WHEN contains(lower(price), 'free') THEN 0.0
         WHEN contains(lower(price), 'starting')
              THEN coalesce(CAST(nullif(regexp_extract(lower(price), '\$\s*([0-9]+(\.[0-9]+)?|\.[0-9]+)', 1), '') AS DOUBLE), 0.0)
         ELSE 0.0 END AS price_num,
    coalesce(contains(lower(price), 'free'), false) AS is_free
  FROM first_lines WHERE title IS NOT NULL
),
dated AS (
  SELECT *, round(coalesce(price_num, (SELECT avg(price_num) FROM titled)), 12) AS price_filled,
         array_to_string(regexp_extract_all(release_date, '([0-9]{4})', 1), '') AS ydigits
  FROM titled
),
games AS (
  SELECT """ + id_sql("id") + """ AS item_id,
    """ + clean_sql("coalesce(title, 'Dato Desconocido')") + """ AS title,
    """ + clean_sql("app_name") + """ AS app_name,
    """ + clean_sql("coalesce(publisher, 'Dato Desconocido')") + """ AS publisher,
    """ + clean_sql("coalesce(developer, 'Dato Desconocido')") + """ AS developer,
    """ + clean_sql("coalesce(url, 'Dato Desconocido')") + """ AS url,
    """ + clean_sql("reviews_url") + """ AS reviews_url,
    CAST(ydigits AS INTEGER) AS release_year,
    price_filled AS price, early_access,
    """ + clean_sql("coalesce(array_to_string(tags, ' '), 'Dato Desconocido')") + """ AS tags,
    """ + clean_sql("coalesce(array_to_string(specs, ' '), 'Dato Desconocido')") + """ AS specs,
    genres, line_no, is_free
  FROM dated
  WHERE length(ydigits) = 4 AND CAST(ydigits AS INTEGER) BETWEEN 1678 AND 2262
),
label_rows AS (
  SELECT item_id, line_no, block, label, pos FROM (
    SELECT """ + id_sql("id") + """ AS item_id, line_no, 'genre' AS block,
           unnest(genres) AS label, generate_subscripts(genres, 1) - 1 AS pos FROM first_lines
    UNION ALL
    SELECT """ + id_sql("id") + """, line_no, 'tag', unnest(tags), generate_subscripts(tags, 1) - 1
    FROM first_lines
    UNION ALL
    SELECT """ + id_sql("id") + """, line_no, 'spec', unnest(specs), generate_subscripts(specs, 1) - 1
    FROM first_lines
    UNION ALL
    SELECT """ + id_sql("id") + """, line_no, 'developer', developer, 0
    FROM first_lines WHERE developer IS NOT NULL
  ) WHERE label IS NOT NULL
),
review_elements AS (
  SELECT line_no, pos - 1 AS pos, user_id, r.item_id AS item_id, r.posted AS posted,
         r.recommend AS recommend, r.review AS review
  FROM (SELECT line_no, user_id, unnest(reviews) AS r, generate_subscripts(reviews, 1) AS pos
        FROM user_reviews)
),
review_tokens AS (
  SELECT line_no, pos, toks[i] AS tok, toks[i - 1] AS prev FROM (
    SELECT line_no, pos, toks, generate_subscripts(toks, 1) AS i FROM (
      SELECT line_no, pos, regexp_extract_all(lower(review), '(\\p{L}+)', 1) AS toks
      FROM review_elements))
),
review_contrib AS (
  SELECT t.line_no, t.pos,
         sum(CAST(w.polarity AS DECIMAL(24, 4)) * coalesce(n.polarity, 1)) AS total,
         count(*) AS n
  FROM review_tokens t
  JOIN sentiment_lexicon w ON w.kind = 'word' AND w.word = t.tok
  LEFT JOIN sentiment_lexicon n ON n.kind = 'negator' AND n.word = t.prev AND t.prev IS NOT NULL
  GROUP BY t.line_no, t.pos
),
review_scored AS (
  SELECT e.*, coalesce(CAST(c.total AS DOUBLE) / c.n, 0.0) AS polarity,
         CASE WHEN c.total > 0 THEN 2 WHEN c.total < 0 THEN 0 ELSE 1 END AS sentiment
  FROM review_elements e LEFT JOIN review_contrib c USING (line_no, pos)
),
reviews AS (
  SELECT """ + clean_sql("user_id") + """ AS user_id,
         """ + id_sql(clean_sql("item_id")) + """ AS item_id,
         CAST(nullif(regexp_extract(posted, '([0-9]{4})', 1), '') AS INTEGER) AS posted_year,
         recommend, """ + clean_sql("review") + """ AS review, sentiment
  FROM (SELECT DISTINCT user_id, item_id, posted, recommend, review, sentiment FROM review_scored)
  WHERE nullif(regexp_extract(posted, '([0-9]{4})', 1), '') IS NOT NULL
),
library_elements AS (
  SELECT line_no, pos - 1 AS pos, user_id, items_count, user_url, i.item_id AS item_id,
         i.playtime_forever AS playtime_forever, i.playtime_2weeks AS playtime_2weeks
  FROM (SELECT line_no, user_id, items_count, user_url, unnest(items) AS i,
               generate_subscripts(items, 1) AS pos FROM user_libraries)
),
ownership AS (
  SELECT """ + id_sql(clean_sql("item_id")) + """ AS item_id, playtime_forever, playtime_2weeks,
         """ + clean_sql("user_id") + """ AS user_id, items_count,
         """ + clean_sql("user_url") + """ AS user_url
  FROM (SELECT DISTINCT item_id, playtime_forever, playtime_2weeks, user_id, items_count, user_url
        FROM library_elements)
  WHERE item_id IS NOT NULL AND playtime_forever IS NOT NULL AND playtime_2weeks IS NOT NULL
    AND user_id IS NOT NULL AND items_count IS NOT NULL AND user_url IS NOT NULL
),
genre_items AS (
  SELECT DISTINCT item_id, label AS genre FROM label_rows WHERE block = 'genre'
),
genre_facts AS (
  SELECT gi.item_id, gi.genre, coalesce(g.release_year, 0) AS release_year, o.user_id,
         CAST(coalesce(o.playtime_forever, 0) AS BIGINT) AS playtime_forever
  FROM genre_items gi LEFT JOIN games g USING (item_id) LEFT JOIN ownership o USING (item_id)
),
genre_year_playtime AS (
  SELECT genre, release_year, CAST(sum(playtime_forever) AS BIGINT) AS playtime
  FROM genre_facts GROUP BY genre, release_year
),
genre_user_playtime AS (
  SELECT genre, user_id, release_year, CAST(sum(playtime_forever) AS BIGINT) AS playtime
  FROM genre_facts WHERE user_id IS NOT NULL GROUP BY genre, user_id, release_year
),
item_year_score AS (
  SELECT r.item_id, g.title, r.posted_year,
         -- recommend share plus mean sentiment, written as one division of exact counts
         CAST(count(*) FILTER (WHERE r.recommend) * count(*) + sum(r.sentiment) * count(r.recommend)
              AS DOUBLE) / nullif(CAST(count(r.recommend) * count(*) AS DOUBLE), 0) AS score
  FROM reviews r JOIN games g USING (item_id)
  GROUP BY r.item_id, g.title, r.posted_year
),
release_year_sentiment AS (
  SELECT g.release_year,
         CAST(count(*) FILTER (WHERE r.sentiment = 2) AS BIGINT) AS positive,
         CAST(count(*) FILTER (WHERE r.sentiment = 1) AS BIGINT) AS neutral,
         CAST(count(*) FILTER (WHERE r.sentiment = 0) AS BIGINT) AS negative
  FROM games g LEFT JOIN reviews r USING (item_id)
  GROUP BY g.release_year
),
item_overall AS (
  SELECT item_id, round(avg(score), 12) AS score, count(*) AS n_years FROM item_year_score GROUP BY item_id
),
item_features AS (
  SELECT g.item_id, g.title, coalesce(o.score, 0.0) AS score,
         coalesce(l.labels, CAST([] AS VARCHAR[])) AS labels
  FROM games g LEFT JOIN item_overall o USING (item_id)
  LEFT JOIN (SELECT item_id, list_sort(list(DISTINCT block || ':' || label)) AS labels
             FROM label_rows GROUP BY item_id) l USING (item_id)
),
candidates AS (
  SELECT item_id, title, score FROM item_features
  WHERE round(score, 9) > round((SELECT avg(score) FROM item_features), 9)
)
"""

GAMES_SQL = BASE_TABLES + """
SELECT item_id, title, app_name, publisher, developer, url, reviews_url, release_year, price,
       early_access, tags, specs, genres FROM games"""

ITEM_LABELS_SQL = BASE_TABLES + "SELECT item_id, block, label, CAST(pos AS INTEGER) AS pos FROM label_rows"

REVIEWS_SQL = BASE_TABLES + "SELECT * FROM reviews"

OWNERSHIP_SQL = BASE_TABLES + "SELECT * FROM ownership"

GENRE_FACTS_SQL = BASE_TABLES + "SELECT * FROM genre_facts"

GENRE_YEAR_PLAYTIME_SQL = BASE_TABLES + "SELECT * FROM genre_year_playtime"

GENRE_USER_PLAYTIME_SQL = BASE_TABLES + "SELECT * FROM genre_user_playtime"

ITEM_YEAR_SCORE_SQL = BASE_TABLES + "SELECT * FROM item_year_score"

RELEASE_YEAR_SENTIMENT_SQL = BASE_TABLES + "SELECT * FROM release_year_sentiment"

ITEM_OVERALL_SCORE_SQL = BASE_TABLES + "SELECT * FROM item_overall"

ITEM_FEATURES_SQL = BASE_TABLES + "SELECT * FROM item_features"

CATALOG_QUARANTINE_SQL = """
SELECT line_no, id,
  CASE WHEN id IS NULL THEN 'missing_id'
       WHEN line_no <> min(line_no) OVER (PARTITION BY id) THEN 'repeated_id'
       WHEN title IS NULL THEN 'missing_title'
       WHEN NOT coalesce(length(array_to_string(regexp_extract_all(release_date, '([0-9]{4})', 1), '')) = 4
            AND TRY_CAST(array_to_string(regexp_extract_all(release_date, '([0-9]{4})', 1), '') AS INTEGER)
                BETWEEN 1678 AND 2262, false)
            THEN 'no_release_year' END AS reason
FROM game_catalog
QUALIFY reason IS NOT NULL"""

FULL_BUILD_SQL = BASE_TABLES + """
SELECT 'games' AS table_name, count(*) AS row_count FROM games
UNION ALL SELECT 'item_labels', count(*) FROM label_rows
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'ownership', count(*) FROM ownership
UNION ALL SELECT 'genre_year_playtime', count(*) FROM genre_year_playtime
UNION ALL SELECT 'genre_user_playtime', count(*) FROM genre_user_playtime
UNION ALL SELECT 'item_year_score', count(*) FROM item_year_score
UNION ALL SELECT 'release_year_sentiment', count(*) FROM release_year_sentiment
UNION ALL SELECT 'item_features', count(*) FROM item_features"""

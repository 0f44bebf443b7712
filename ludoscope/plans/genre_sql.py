"""DuckDB statements of the genre rankings, independent checks of ``genre``."""

from ludoscope.plans.build_sql import BASE_TABLES, clean_sql, id_sql

TOP_YEAR_FOR_GENRE_SQL = BASE_TABLES + """
SELECT genre, arg_min(release_year, (-playtime, release_year)) AS release_year, max(playtime) AS playtime
FROM genre_year_playtime GROUP BY genre"""

USER_GENRE_PLAYTIME_SQL = BASE_TABLES + """
SELECT genre, user_id, CAST(sum(playtime) AS BIGINT) AS playtime
FROM genre_user_playtime GROUP BY genre, user_id"""

TOP_USER_FOR_GENRE_SQL = BASE_TABLES + """,
totals AS (SELECT genre, user_id, sum(playtime) AS total FROM genre_user_playtime GROUP BY ALL),
winners AS (SELECT genre, arg_min(user_id, (-total, user_id)) AS user_id FROM totals GROUP BY genre)
SELECT genre, user_id, CAST(rank AS INTEGER) AS rank, release_year, playtime FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.genre ORDER BY p.playtime DESC, p.release_year) AS rank
  FROM genre_user_playtime p JOIN winners w USING (genre, user_id))
WHERE rank <= 3"""

FIRST_OWNER_GAMES = BASE_TABLES + """,
first_owner AS (
  SELECT """ + id_sql(clean_sql("item_id")) + """ AS item_id,
         arg_min(""" + clean_sql("user_id") + """, (line_no, pos)) AS user_id,
         arg_min(playtime_forever, (line_no, pos)) AS playtime_forever
  FROM library_elements
  WHERE item_id IS NOT NULL AND playtime_forever IS NOT NULL AND playtime_2weeks IS NOT NULL
    AND user_id IS NOT NULL AND items_count IS NOT NULL AND user_url IS NOT NULL
  GROUP BY 1
),
single_genres AS (
  SELECT item_id, label AS genre FROM label_rows WHERE block = 'genre'
  GROUP BY item_id, label HAVING count(*) = 1
),
first_owner_games AS (
  SELECT s.item_id, s.genre, coalesce(g.release_year, 0) AS release_year, f.user_id,
         CAST(coalesce(f.playtime_forever, 0) AS BIGINT) AS playtime_forever
  FROM single_genres s LEFT JOIN games g USING (item_id) LEFT JOIN first_owner f USING (item_id)
),
fo_year AS (
  SELECT genre, release_year, CAST(sum(playtime_forever) AS BIGINT) AS playtime
  FROM first_owner_games GROUP BY ALL
),
fo_user AS (
  SELECT genre, user_id, release_year, CAST(sum(playtime_forever) AS BIGINT) AS playtime
  FROM first_owner_games WHERE user_id IS NOT NULL GROUP BY ALL
)
"""

GENRE_YEAR_PLAYTIME_FIRST_OWNER_SQL = FIRST_OWNER_GAMES + "SELECT * FROM fo_year"

GENRE_USER_PLAYTIME_FIRST_OWNER_SQL = FIRST_OWNER_GAMES + "SELECT * FROM fo_user"

TOP_YEAR_FOR_GENRE_AS_WRITTEN_SQL = FIRST_OWNER_GAMES + """
SELECT genre, arg_min(release_year, (-playtime, release_year)) AS release_year, max(playtime) AS playtime
FROM fo_year GROUP BY genre"""

TOP_USER_FOR_GENRE_AS_WRITTEN_SQL = FIRST_OWNER_GAMES + """,
totals AS (SELECT genre, user_id, sum(playtime) AS total FROM fo_user GROUP BY ALL),
winners AS (SELECT genre, arg_min(user_id, (-total, user_id)) AS user_id FROM totals GROUP BY genre)
SELECT genre, user_id, CAST(rank AS INTEGER) AS rank, release_year, playtime FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.genre ORDER BY p.playtime DESC, p.release_year) AS rank
  FROM fo_user p JOIN winners w USING (genre, user_id))
WHERE rank <= 3"""

STREAM_GENRE_YEAR_PLAYTIME_SQL = BASE_TABLES + """
SELECT genre, release_year, CAST(sum(playtime_forever) AS BIGINT) AS playtime
FROM genre_facts WHERE user_id IS NOT NULL GROUP BY genre, release_year"""

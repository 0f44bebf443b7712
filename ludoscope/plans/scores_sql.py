"""DuckDB statements of the yearly score rankings, independent checks of ``scores``."""

from ludoscope.plans.build_sql import BASE_TABLES

MOST_RECOMMENDED_SQL = BASE_TABLES + """
SELECT posted_year, CAST(rank AS INTEGER) AS rank, item_id, title, score FROM (
  SELECT *, row_number() OVER (PARTITION BY posted_year ORDER BY round(score, 9) DESC, item_id) AS rank
  FROM item_year_score WHERE score IS NOT NULL)
WHERE rank <= 3"""

LEAST_RECOMMENDED_SQL = BASE_TABLES + """
SELECT posted_year, CAST(rank AS INTEGER) AS rank, item_id, title, score FROM (
  SELECT *, row_number() OVER (PARTITION BY posted_year ORDER BY round(score, 9), item_id) AS rank
  FROM item_year_score WHERE score IS NOT NULL)
WHERE rank <= 3"""

SENTIMENT_FOR_YEAR_SQL = BASE_TABLES + """
SELECT release_year, negative, neutral, positive FROM release_year_sentiment"""

STREAM_REVIEW_SENTIMENT_BY_YEAR_SQL = BASE_TABLES + """
SELECT release_year, positive, neutral, negative FROM release_year_sentiment
WHERE positive + neutral + negative > 0"""

SENTIMENT_FOR_POSTED_YEAR_SQL = BASE_TABLES + """
SELECT posted_year, count(*) FILTER (WHERE sentiment = 0) AS negative,
       count(*) FILTER (WHERE sentiment = 1) AS neutral, count(*) FILTER (WHERE sentiment = 2) AS positive
FROM reviews GROUP BY posted_year"""

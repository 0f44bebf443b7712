"""DuckDB statements of the recommendation jobs, independent checks of ``recommend``.

Similarity is computed here by brute force over every (seed, candidate) pair.
"""

from ludoscope.plans.build_sql import BASE_TABLES

CANDIDATES_SQL = BASE_TABLES + "SELECT * FROM candidates"

_SEEDS = BASE_TABLES + """,
seeds AS (
  SELECT o.user_id, arg_min(o.item_id, md5('0:' || o.user_id || ':' || CAST(o.item_id AS VARCHAR)))
         AS seed_item_id
  FROM ownership o SEMI JOIN item_features f USING (item_id)
  WHERE o.item_id <> 0
  GROUP BY o.user_id
),
pair_scores AS (
  SELECT s.item_id AS seed_id, c.item_id, c.title,
         round(CASE WHEN sqrt(len(s.labels) + s.score * s.score) * sqrt(len(f.labels) + c.score * c.score) = 0
                    THEN 0.0
                    ELSE (len(list_filter(s.labels, lambda x: list_contains(f.labels, x))) + s.score * c.score)
                         / (sqrt(len(s.labels) + s.score * s.score) * sqrt(len(f.labels) + c.score * c.score))
               END, 9) AS similarity
  FROM item_features s, candidates c JOIN item_features f ON f.item_id = c.item_id
  WHERE s.item_id <> c.item_id
    AND s.item_id IN (SELECT seed_item_id FROM seeds UNION SELECT item_id FROM item_features)
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY seed_id ORDER BY similarity DESC, item_id) AS INTEGER)
            AS rank
  FROM pair_scores
)
"""

SEEDS_SQL = _SEEDS + "SELECT * FROM seeds"

SIMILAR_ITEMS_SQL = _SEEDS + """
SELECT seed_id AS item_id, rank, item_id AS similar_item_id, title, similarity
FROM ranked WHERE rank <= 5"""

RECOMMEND_FOR_USER_SQL = _SEEDS + """
SELECT s.user_id, s.seed_item_id, r.rank, r.item_id, r.title, r.similarity
FROM seeds s JOIN ranked r ON r.seed_id = s.seed_item_id WHERE r.rank <= 5"""

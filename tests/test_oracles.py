"""Each job against its DuckDB statement on the smallest scale and the odd-rows folder."""

import pytest

from ludoscope import jobs
from ludoscope.plans import build_sql, genre_sql, recommend_sql, reports_sql, scores_sql
from tests.conftest import duck_views
from tests.helpers import rows_of, rows_of_duck

CASES = [
    ("catalog_quarantine", build_sql.CATALOG_QUARANTINE_SQL),
    ("build_games", build_sql.GAMES_SQL),
    ("build_item_labels", build_sql.ITEM_LABELS_SQL),
    ("build_reviews", build_sql.REVIEWS_SQL),
    ("build_ownership", build_sql.OWNERSHIP_SQL),
    ("build_genre_facts", build_sql.GENRE_FACTS_SQL),
    ("build_genre_year_playtime", build_sql.GENRE_YEAR_PLAYTIME_SQL),
    ("build_genre_user_playtime", build_sql.GENRE_USER_PLAYTIME_SQL),
    ("build_item_year_score", build_sql.ITEM_YEAR_SCORE_SQL),
    ("build_release_year_sentiment", build_sql.RELEASE_YEAR_SENTIMENT_SQL),
    ("build_item_features", build_sql.ITEM_FEATURES_SQL),
    ("item_overall_score", build_sql.ITEM_OVERALL_SCORE_SQL),
    ("full_build", build_sql.FULL_BUILD_SQL),
    ("release_year_box_stats", reports_sql.RELEASE_YEAR_BOX_STATS_SQL),
    ("price_without_outliers", reports_sql.PRICE_WITHOUT_OUTLIERS_SQL),
    ("price_histogram", reports_sql.PRICE_HISTOGRAM_SQL),
    ("playtime_histogram", reports_sql.PLAYTIME_HISTOGRAM_SQL),
    ("price_density", reports_sql.PRICE_DENSITY_SQL),
    ("price_year_scatter_grid", reports_sql.PRICE_YEAR_SCATTER_GRID_SQL),
    ("catalog_correlation_matrix", reports_sql.CATALOG_CORRELATION_MATRIX_SQL),
    ("library_correlation_matrix", reports_sql.LIBRARY_CORRELATION_MATRIX_SQL),
    ("item_feature_codes", reports_sql.ITEM_FEATURE_CODES_SQL),
    ("genre_label_counts", reports_sql.GENRE_LABEL_COUNTS_SQL),
    ("capped_label_indicators", reports_sql.CAPPED_LABEL_INDICATORS_SQL),
    ("label_vocabulary", reports_sql.LABEL_VOCABULARY_SQL),
    ("catalog_preview", reports_sql.CATALOG_PREVIEW_SQL),
    ("publisher_token_share", reports_sql.PUBLISHER_TOKEN_SHARE_SQL),
    ("app_name_token_share", reports_sql.APP_NAME_TOKEN_SHARE_SQL),
    ("tag_token_share", reports_sql.TAG_TOKEN_SHARE_SQL),
    ("spec_token_share", reports_sql.SPEC_TOKEN_SHARE_SQL),
    ("review_word_weights", reports_sql.REVIEW_WORD_WEIGHTS_SQL),
    ("app_name_word_weights", reports_sql.APP_NAME_WORD_WEIGHTS_SQL),
    ("early_access_counts", reports_sql.EARLY_ACCESS_COUNTS_SQL),
    ("publisher_word_weights", reports_sql.PUBLISHER_WORD_WEIGHTS_SQL),
    ("tag_word_weights", reports_sql.TAG_WORD_WEIGHTS_SQL),
    ("spec_word_weights", reports_sql.SPEC_WORD_WEIGHTS_SQL),
    ("library_preview", reports_sql.LIBRARY_PREVIEW_SQL),
    ("free_games", reports_sql.FREE_GAMES_SQL),
    ("orphan_item_refs", reports_sql.ORPHAN_ITEM_REFS_SQL),
    ("review_polarity", reports_sql.REVIEW_POLARITY_SQL),
    ("top_year_for_genre", genre_sql.TOP_YEAR_FOR_GENRE_SQL),
    ("top_user_for_genre", genre_sql.TOP_USER_FOR_GENRE_SQL),
    ("user_genre_playtime", genre_sql.USER_GENRE_PLAYTIME_SQL),
    ("genre_year_playtime_first_owner", genre_sql.GENRE_YEAR_PLAYTIME_FIRST_OWNER_SQL),
    ("genre_user_playtime_first_owner", genre_sql.GENRE_USER_PLAYTIME_FIRST_OWNER_SQL),
    ("top_year_for_genre_as_written", genre_sql.TOP_YEAR_FOR_GENRE_AS_WRITTEN_SQL),
    ("top_user_for_genre_as_written", genre_sql.TOP_USER_FOR_GENRE_AS_WRITTEN_SQL),
    ("most_recommended", scores_sql.MOST_RECOMMENDED_SQL),
    ("least_recommended", scores_sql.LEAST_RECOMMENDED_SQL),
    ("sentiment_for_year", scores_sql.SENTIMENT_FOR_YEAR_SQL),
    ("sentiment_for_posted_year", scores_sql.SENTIMENT_FOR_POSTED_YEAR_SQL),
    ("price_box_stats", reports_sql.PRICE_BOX_STATS_SQL),
    ("review_preview", reports_sql.REVIEW_PREVIEW_SQL),
    ("owned_but_unreviewed", reports_sql.OWNED_BUT_UNREVIEWED_SQL),
    ("entry_quarantine", reports_sql.ENTRY_QUARANTINE_SQL),
    ("user_profiles", reports_sql.USER_PROFILES_SQL),
    ("indicator_feature_codes", reports_sql.INDICATOR_FEATURE_CODES_SQL),
    ("market_report", reports_sql.MARKET_REPORT_SQL),
    ("recommendation_candidates", recommend_sql.CANDIDATES_SQL),
    ("recommendation_seeds", recommend_sql.SEEDS_SQL),
    ("similar_items", recommend_sql.SIMILAR_ITEMS_SQL),
    ("recommend_for_user", recommend_sql.RECOMMEND_FOR_USER_SQL),
]

BUILDS = {name for name, _ in CASES if name.startswith("build_")} | {
    "catalog_quarantine", "recommend_for_user", "top_user_for_genre", "review_polarity",
    "item_feature_codes", "genre_user_playtime_first_owner", "entry_quarantine", "review_preview",
    "owned_but_unreviewed", "user_profiles", "indicator_feature_codes",
    "market_report"}


def _check(spark, folder, name, sql):
    got_df = getattr(jobs, name)(spark, folder)
    rel = duck_views(folder).sql(sql)
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in rel.columns]
    assert rows_of(got_df) == rows_of_duck(rel)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_smallest_scale(spark, data_root, name, sql):
    _check(spark, f"{data_root}/sf0.001", name, sql)


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] in BUILDS],
                         ids=[c[0] for c in CASES if c[0] in BUILDS])
def test_odd_rows(spark, data_root, name, sql):
    _check(spark, f"{data_root}/odd", name, sql)

"""Queries compared with their test SQL on DuckDB at sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import pytest

from folio.plans import catalog, collaborative, content, hybrid, quality, requestlog, vectors
from tests.conftest import assert_same

CASES = [
    ("clean_ratings", catalog.clean_ratings, catalog.CLEAN_RATINGS_SQL),
    ("filter_by_activity", catalog.filter_by_activity, catalog.ACTIVE_RATINGS_SQL),
    ("attach_catalog", catalog.attach_catalog, catalog.ATTACH_CATALOG_SQL),
    ("user_item_matrix", catalog.user_item_matrix, catalog.USER_ITEM_MATRIX_SQL),
    ("title_covers", catalog.title_covers, catalog.TITLE_COVERS_SQL),
    ("filter_cascade", catalog.filter_cascade, catalog.FILTER_CASCADE_SQL),
    ("title_user_matrix", collaborative.title_user_matrix, collaborative.TITLE_USER_MATRIX_SQL),
    ("item_similarity", collaborative.item_similarity, collaborative.ITEM_SIMILARITY_SQL),
    ("similar_items", collaborative.similar_items, collaborative.SIMILAR_ITEMS_SQL),
    ("similar_items_euclidean", collaborative.similar_items_euclidean, collaborative.SIMILAR_ITEMS_EUCLIDEAN_SQL),
    ("similar_users", collaborative.similar_users, collaborative.SIMILAR_USERS_SQL),
    ("recommend_for_users", collaborative.recommend_for_users, collaborative.RECOMMEND_FOR_USERS_SQL),
    ("popular_items", collaborative.popular_items, collaborative.POPULAR_ITEMS_SQL),
    ("popular_requests", collaborative.popular_requests, collaborative.POPULAR_REQUESTS_SQL),
    ("collaborative_stats", collaborative.collaborative_stats, collaborative.COLLABORATIVE_STATS_SQL),
    ("matrix_report", collaborative.matrix_report, collaborative.MATRIX_REPORT_SQL),
    ("normalize_scores", collaborative.normalize_scores, collaborative.NORMALIZE_SCORES_SQL),
    ("pair_similarity", collaborative.pair_similarity, collaborative.PAIR_SIMILARITY_SQL),
    ("cold_start_fallback", collaborative.cold_start_fallback, collaborative.COLD_START_FALLBACK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder)

MORE_CASES = [
    ("item_text", content.item_text, content.ITEM_TEXT_SQL),
    ("fit_tfidf", content.fit_tfidf, content.FIT_TFIDF_SQL),
    ("transform_tfidf", content.transform_tfidf, content.TRANSFORM_TFIDF_SQL),
    ("similar_by_text", content.similar_by_text, content.SIMILAR_BY_TEXT_SQL),
    ("content_stats", content.content_stats, content.CONTENT_STATS_SQL),
    ("preference_text", content.preference_text, content.PREFERENCE_TEXT_SQL),
    ("keyword_search", content.keyword_search, content.KEYWORD_SEARCH_SQL),
    ("popular_content", content.popular_content, content.POPULAR_CONTENT_SQL),
    ("item_details", content.item_details, content.ITEM_DETAILS_SQL),
    ("resolve_titles", content.resolve_titles, content.RESOLVE_TITLES_SQL),
    ("content_features", content.content_features, content.CONTENT_FEATURES_SQL),
    ("recommend_by_preferences", content.recommend_by_preferences, content.RECOMMEND_BY_PREFERENCES_SQL),
    ("content_requests", content.content_requests, content.CONTENT_REQUESTS_SQL),
    ("similar_hybrid", hybrid.similar_hybrid, hybrid.SIMILAR_HYBRID_SQL),
    ("similar_by_embedding", vectors.similar_by_embedding, vectors.SIMILAR_BY_EMBEDDING_SQL),
    ("score_vector_pairs", vectors.score_vector_pairs, vectors.SCORE_VECTOR_PAIRS_SQL),
    ("vector_search", vectors.vector_search, vectors.VECTOR_SEARCH_SQL),
    ("endpoint_metrics", requestlog.endpoint_metrics, requestlog.ENDPOINT_METRICS_SQL),
    ("numeric_summary", quality.numeric_summary, quality.NUMERIC_SUMMARY_SQL),
    ("iqr_outliers", quality.iqr_outliers, quality.IQR_OUTLIERS_SQL),
    ("text_report", quality.text_report, quality.TEXT_REPORT_SQL),
    ("rating_distributions", quality.rating_distributions, quality.RATING_DISTRIBUTIONS_SQL),
    ("validate_user_rows", quality.validate_user_rows, quality.VALIDATE_USER_ROWS_SQL),
    ("categorical_summary", quality.categorical_summary, quality.CATEGORICAL_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE_CASES, ids=[c[0] for c in MORE_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_content_and_quality_match_reference_sql(spark, name, job, sql, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder)

"""Tests that every built-in query expressible in SQL matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_SCALE_CONF, assert_matches_sql
from trimeter.queries import (
    clustering,
    clustering_sql,
    ratings,
    ratings_sql,
    text,
    text_sql,
)
from trimeter.settings import temporarily

CASES = [
    (clustering.silhouette_job, clustering_sql.SILHOUETTE_REPORT_OF_LINES),
    (ratings.top_products_job, ratings_sql.TOP_PRODUCTS_OF_LINES),
    (text.corpus_summary_job, text_sql.ONE_LINE_CORPUS_SUMMARY),
    (clustering.silhouette_experiment_table, clustering_sql.EXPERIMENT_TABLE),
    (ratings.read_ratings, ratings_sql.TYPED_RATINGS),
    (clustering.read_clustering, clustering_sql.TYPED_POINTS),
    (text.read_documents, text_sql.FILE_LINES),
    (ratings.spread, ratings_sql.RAW_RATING_LINES),
    (ratings.rejected_rating_lines, ratings_sql.REJECTED_RATING_LINES),
    (clustering.rejected_point_lines, clustering_sql.REJECTED_POINT_LINES),
    (clustering.compare_clusterings, clustering_sql.RUN_AGREEMENTS),
    (ratings.rater_agreement, ratings_sql.RATER_AGREEMENTS),
    (clustering.validate_clustering_runs, clustering_sql.RUN_VALIDATION),
    (ratings.user_mean_rating, ratings_sql.USER_MEANS),
    (ratings.normalize_ratings, ratings_sql.NORMALIZED_RATINGS),
    (ratings.normalize_ratings_as_of, ratings_sql.NORMALIZED_RATINGS_AS_OF),
    (ratings.max_normalized_rating, ratings_sql.PRODUCT_SCORES),
    (ratings.top_products, ratings_sql.TOP_PRODUCTS),
    (ratings.top_products_report, ratings_sql.TOP_PRODUCTS_REPORT),
    (ratings.top_products_explained, ratings_sql.TOP_PRODUCTS_EXPLAINED),
    (ratings.top_products_by_month, ratings_sql.TOP_PRODUCTS_BY_MONTH),
    (ratings.product_ranking, ratings_sql.PRODUCT_RANKING),
    (ratings.product_rating_profile, ratings_sql.PRODUCT_PROFILES),
    (ratings.similar_products, ratings_sql.SIMILAR_PRODUCTS),
    (ratings.product_effects, ratings_sql.PRODUCT_EFFECTS),
    (text.document_count, text_sql.DOCUMENT_COUNT),
    (text.tokenize, text_sql.WORDS_IN_ORDER),
    (text.term_frequencies, text_sql.TERM_FREQUENCIES),
    (text.word_count, text_sql.WORD_COUNTS),
    (text.word_count_salted, text_sql.WORD_COUNTS),
    (text.word_count_random_groups, text_sql.WORD_COUNTS),
    (text.word_count_by_partition, text_sql.WORD_COUNTS),
    (text.distinct_word_count, text_sql.DISTINCT_WORD_COUNT),
    (text.average_word_length, text_sql.AVERAGE_WORD_LENGTH),
    (text.corpus_summary, text_sql.MULTI_LINE_CORPUS_SUMMARY),
    (text.corpus_summary_by_language, text_sql.LANGUAGE_SUMMARIES),
    (text.top_words_by_feed, text_sql.TOP_WORDS_BY_FEED),
    (text.word_length_distribution, text_sql.WORD_LENGTH_DISTRIBUTION),
    (text.document_word_stats, text_sql.DOCUMENT_WORD_STATS),
    (text.vocabulary_growth, text_sql.VOCABULARY_GROWTH),
    (text.feed_silhouette, text_sql.FEED_SILHOUETTES),
    (clustering.cluster_sizes, clustering_sql.CLUSTER_SIZES),
    (clustering.stratified_sample, clustering_sql.STRATIFIED_SAMPLE),
    (clustering.sample_sizes, clustering_sql.SAMPLE_SIZES),
    (clustering.nearest_sample_point, clustering_sql.NEAREST_SAMPLE_POINTS),
    (clustering.centroid_distances, clustering_sql.CENTROID_DISTANCES),
    (clustering.cluster_distance_sums, clustering_sql.CLUSTER_DISTANCE_SUMS),
    (clustering.cluster_mean_distances, clustering_sql.CLUSTER_MEAN_DISTANCES),
    (clustering.cohesion_separation, clustering_sql.COHESION_AND_SEPARATION),
    (clustering.approx_silhouette_points, clustering_sql.ESTIMATED_POINT_SILHOUETTES),
    (clustering.exact_silhouette_points, clustering_sql.EXACT_POINT_SILHOUETTES),
    (clustering.exact_silhouette, clustering_sql.EXACT_SILHOUETTE),
    (clustering.silhouette_report, clustering_sql.SILHOUETTE_REPORT_OF_MAP_POINTS),
    (
        clustering.embedding_silhouette_report,
        clustering_sql.SILHOUETTE_REPORT_OF_EMBEDDINGS,
    ),
    (clustering.silhouette_accuracy_sweep, clustering_sql.ESTIMATES_BY_SAMPLE_SIZE),
    (clustering.silhouette_seed_spread, clustering_sql.ESTIMATES_BY_SEED),
    (clustering.rank_clusterings, clustering_sql.RUN_RANKING),
    (clustering.silhouette_by_cluster, clustering_sql.CLUSTER_SILHOUETTES),
    (clustering.daily_silhouette, clustering_sql.DAILY_SILHOUETTES),
    (clustering.misplaced_points, clustering_sql.MISPLACED_POINTS),
    (clustering.assign_unlabelled_points, clustering_sql.UNLABELLED_POINT_ASSIGNMENTS),
    (clustering.cluster_profiles, clustering_sql.CLUSTER_PROFILES),
    (clustering.cluster_pair_distances, clustering_sql.CLUSTER_PAIR_DISTANCES),
    (clustering.cluster_outliers, clustering_sql.CLUSTER_OUTLIERS),
    (clustering.refine_clusters, clustering_sql.REFINED_LABELS),
    (ratings.upsert_current_ratings, ratings_sql.CURRENT_RATINGS),
    (ratings.refresh_product_scores, ratings_sql.PRODUCT_SCORES_AFTER_LOADS),
    (text.merge_word_counts, text_sql.WORD_COUNTS_WITH_MONTHS),
    (clustering.apply_label_corrections, clustering_sql.CURRENT_LABELS),
    (ratings.stream_rating_intake, ratings_sql.USER_MEANS_OF_LINES),
    (ratings.stream_top_products, ratings_sql.TOP_PRODUCTS),
    (ratings.stream_daily_product_ratings, ratings_sql.DAILY_PRODUCT_RATINGS),
    (text.stream_word_count, text_sql.WORD_COUNTS_WITH_TIMES),
    (clustering.stream_cluster_profiles, clustering_sql.CLUSTER_CENTRES_AND_COHESION),
    (clustering.stream_cluster_sample, clustering_sql.LOWEST_DRAW_SAMPLE),
    (clustering.stream_score_points, clustering_sql.LATER_POINT_SILHOUETTES),
    (clustering.labels_as_of, clustering_sql.LABELS_BESIDE_BASELINE),
    (clustering.label_history, clustering_sql.PERIODS_BESIDE_BASELINE),
    (clustering.monthly_run_silhouettes, clustering_sql.MONTHLY_RUN_SILHOUETTES),
    (clustering.cluster_scatter_rollup, clustering_sql.SCATTER_ROLLUP),
    (ratings.top_rater_histories, ratings_sql.TOP_RATER_HISTORIES),
    (ratings.scores_without_top_raters, ratings_sql.SCORES_WITHOUT_TOP_RATERS),
    (ratings.rating_anomalies, ratings_sql.RATING_ANOMALIES),
    (ratings.rating_bursts, ratings_sql.RATING_BURSTS),
    (ratings.rater_sessions, ratings_sql.RATER_SESSIONS),
    (ratings.stream_rater_sessions, ratings_sql.RATER_SESSIONS),
    (clustering.stream_cluster_drift_alarms, clustering_sql.DRIFT_ALARMS),
]

# Maps each scenario to its data directory fixture and the Spark session config to run with.
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", {"spark.sql.session.timeZone": "Pacific/Kiritimati"}),
    "large_scale_plans": ("awkward_dir", LARGE_SCALE_CONF),
    "empty": ("empty_dir", {}),
}


def compare(spark, options: dict, folder: str, query, sql: str) -> None:
    session = spark.newSession()
    with temporarily(session, options):
        assert_matches_sql(query(session, folder), sql, folder)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Submit all selected comparisons to a thread pool up front: on tables this small, each mostly waits for Spark."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {}
        for item in request.session.items:
            if item.module is request.module:
                scenario, query, sql = (
                    item.callspec.params[name] for name in ("scenario", "query", "sql")
                )
                fixture_name, options = SCENARIOS[scenario]
                folder = request.getfixturevalue(fixture_name)
                futures[scenario, query, sql] = pool.submit(
                    compare, spark, options, folder, query, sql
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query, sql", CASES, ids=[query.__name__ for query, _ in CASES]
)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_query_matches_reference_sql(comparisons, scenario, query, sql):
    comparisons[scenario, query, sql].result()

"""Compare each query expressible in SQL with its reference SQL, run by DuckDB on the same tables."""

import pytest

from placecast.queries import (
    exploration,
    exploration_sql,
    jobs,
    jobs_sql,
    linear,
    linear_sql,
    loading,
    loading_sql,
    matches,
    matches_sql,
    preparation,
    preparation_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_table, run_sql

REFERENCE_SQL = {
    loading.csv_scan_typed: loading_sql.CSV_SCAN_TYPED,
    loading.csv_scan_inferred: loading_sql.CSV_SCAN_INFERRED,
    loading.csv_file_audit: loading_sql.CSV_FILE_AUDIT,
    loading.prepare_training_table: loading_sql.PREPARE_TRAINING_TABLE,
    loading.schema_profile: loading_sql.SCHEMA_PROFILE,
    loading.null_label_audit: loading_sql.NULL_LABEL_AUDIT,
    loading.incomplete_rows_report: loading_sql.INCOMPLETE_ROWS_REPORT,
    loading.implausible_rows_report: loading_sql.IMPLAUSIBLE_ROWS_REPORT,
    loading.preview_rows: loading_sql.PREVIEW_ROWS,
    loading.merge_stat_corrections: loading_sql.MERGE_STAT_CORRECTIONS,
    exploration.column_statistics: exploration_sql.COLUMN_STATISTICS,
    exploration.feature_label_pairs: exploration_sql.FEATURE_LABEL_PAIRS,
    exploration.screen_training_files: exploration_sql.SCREEN_TRAINING_FILES,
    exploration.feature_response: exploration_sql.FEATURE_RESPONSE,
    exploration.feature_label_density: exploration_sql.FEATURE_LABEL_DENSITY,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.rank_correlation_screen: exploration_sql.RANK_CORRELATION_SCREEN,
    exploration.rating_screen: exploration_sql.RATING_SCREEN,
    exploration.winner_profile: exploration_sql.WINNER_PROFILE,
    exploration.feature_drift: exploration_sql.FEATURE_DRIFT,
    matches.team_placements: matches_sql.TEAM_PLACEMENTS,
    matches.match_consistency_audit: matches_sql.MATCH_CONSISTENCY_AUDIT,
    matches.match_overlap_check: matches_sql.MATCH_OVERLAP_CHECK,
    matches.match_ranking_accuracy: matches_sql.MATCH_RANKING_ACCURACY,
    matches.predicted_team_standings: matches_sql.PREDICTED_TEAM_STANDINGS,
    matches.team_standings_accuracy: matches_sql.TEAM_STANDINGS_ACCURACY,
    matches.team_context_model: matches_sql.TEAM_CONTEXT_MODEL,
    preparation.assemble_features: preparation_sql.ASSEMBLE_FEATURES,
    preparation.keyed_split_folds: preparation_sql.KEYED_SPLIT_FOLDS,
    preparation.match_split_comparison: preparation_sql.MATCH_SPLIT_COMPARISON,
    linear.linear_baseline_report: linear_sql.LINEAR_BASELINE_REPORT,
    linear.ridge_coefficients: linear_sql.RIDGE_COEFFICIENTS,
    linear.ridge_feature_effects: linear_sql.RIDGE_FEATURE_EFFECTS,
    linear.linear_equation: linear_sql.LINEAR_EQUATION,
    linear.ridge_penalty_search: linear_sql.RIDGE_PENALTY_SEARCH,
    linear.ridge_per_mode: linear_sql.RIDGE_PER_MODE,
    linear.feature_ablation: linear_sql.FEATURE_ABLATION,
    linear.holdout_residuals: linear_sql.HOLDOUT_RESIDUALS,
    linear.linear_holdout_scores: linear_sql.LINEAR_HOLDOUT_SCORES,
    linear.holdout_metrics_by_mode: linear_sql.HOLDOUT_METRICS_BY_MODE,
    linear.calibration_bins: linear_sql.CALIBRATION_BINS,
    linear.worst_predictions: linear_sql.WORST_PREDICTIONS,
    linear.prediction_contributions: linear_sql.PREDICTION_CONTRIBUTIONS,
    linear.ad_hoc_sql: linear_sql.ERROR_BY_KILLS_ON_VIEWS,
    jobs.score_files_with_saved_model: jobs_sql.SCORE_FILES_WITH_SAVED_MODEL,
    jobs.resume_file_scoring: jobs_sql.RESUME_FILE_SCORING,
    jobs.score_with_filled_features: jobs_sql.SCORE_WITH_FILLED_FEATURES,
    jobs.retrain_and_promote: jobs_sql.RETRAIN_AND_PROMOTE,
    streams.stream_ingest_files: streams_sql.STREAM_INGEST_FILES,
    streams.stream_score_feed: streams_sql.STREAM_SCORE_FEED,
    streams.stream_upsert_predictions: streams_sql.STREAM_UPSERT_PREDICTIONS,
    streams.stream_daily_accuracy: streams_sql.STREAM_DAILY_ACCURACY,
    streams.stream_input_monitor: streams_sql.STREAM_INPUT_MONITOR,
    streams.stream_ridge_refresh: streams_sql.STREAM_RIDGE_REFRESH,
}

parametrize_all_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


def assert_query_matches_sql(spark, query, data_dir):
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(REFERENCE_SQL[query], data_dir)
    )


@parametrize_all_queries
def test_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_query_matches_sql(spark, query, sample_dir)


@parametrize_all_queries
@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_sql_on_edge_cases(spark, odd_dir, query):
    assert_query_matches_sql(spark, query, odd_dir)


@parametrize_all_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_query_matches_sql(spark, query, empty_dir)

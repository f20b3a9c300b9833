"""Queries for exploratory data analysis and feature selection."""

from pyspark.sql import DataFrame, SparkSession

from placecast import schema
from placecast.functions.game import game_mode
from placecast.operators import drift, profiling, screening
from placecast.plans.training_files import screen_files
from placecast.queries.inputs import (
    restore_csv_folder,
    match_stats,
    scoring_stats,
    read_valid_stats,
)
from placecast.schema import (
    FEATURES,
    MATCH_ID,
    MODEL_COLUMNS,
    PLAYER_ID,
    SCREENED,
    TEAM_ID,
)


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of every numeric column."""
    return profiling.compute_column_statistics(
        match_stats(spark, data_dir), schema.NUMERIC_COLUMNS
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of the features and label, to help spot outliers."""
    probabilities = (0.01, 0.25, 0.5, 0.75, 0.99)
    return profiling.approx_quantiles(
        match_stats(spark, data_dir), MODEL_COLUMNS, probabilities
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players, teams and matches, per game mode and overall."""
    distinct_keys = {
        "n_players": [PLAYER_ID],
        "n_teams": [MATCH_ID, TEAM_ID],
        "n_matches": [MATCH_ID],
    }
    matches_df = match_stats(spark, data_dir).withColumn("mode", game_mode())
    return profiling.approx_distinct_counts(matches_df, "mode", distinct_keys)


def feature_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the six screened columns to long format, paired with the label for plotting."""
    return screening.melt_with_label(match_stats(spark, data_dir), SCREENED)


def screen_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which screened columns in the raw training files correlate with placement."""
    return screen_files(spark, restore_csv_folder(spark, data_dir, "match_lines"))


def feature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean placement per bin of each screened column."""
    return screening.compute_response_curves(match_stats(spark, data_dir), SCREENED)


def feature_label_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of each screened column against placement, as an alternative to a scatter plot."""
    return screening.compute_label_density(match_stats(spark, data_dir), SCREENED)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and label, to find redundant features."""
    return screening.compute_correlation_matrix(
        read_valid_stats(spark, data_dir), MODEL_COLUMNS
    )


def rank_correlation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every candidate column by Spearman correlation, which is robust to outliers and monotonic nonlinearity."""
    return screening.compute_rank_correlations(
        match_stats(spark, data_dir), schema.CANDIDATE_FEATURES
    )


def rating_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the three player ratings excluded from the models correlate with placement."""
    return screening.rating_screen(match_stats(spark, data_dir))


def winner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature means between winners and all other players."""
    return screening.profile_winners(read_valid_stats(spark, data_dir), FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and scoring data."""
    return drift.compute_distribution_drift(
        match_stats(spark, data_dir), scoring_stats(spark, data_dir), FEATURES
    )

"""Team-level and match-level queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from placecast.functions.numeric import to_double_array
from placecast.models.linear import fit_ridge
from placecast.operators import matches
from placecast.operators.cleaning import filter_finite_rows
from placecast.operators.evaluation import compute_metrics, format_metrics
from placecast.operators.splitting import assign_splits_by_key, split_by_key
from placecast.operators.team_context import build_team_features, get_team_feature_names
from placecast.queries.inputs import match_stats, scoring_stats, read_valid_stats
from placecast.schema import LABEL, MATCH_ID, PREDICTION, TEAM_ID
from placecast.sources.scratch import materialize

log = logging.getLogger(__name__)


def team_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate players by team and derive each team's finishing place."""
    return matches.compute_team_placements(match_stats(spark, data_dir))


def match_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every match's team counts, labels and settings against the data dictionary."""
    return matches.audit_match_consistency(match_stats(spark, data_dir))


def match_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches that appear in both the training and the scoring data."""
    return matches.find_overlapping_matches(
        match_stats(spark, data_dir), scoring_stats(spark, data_dir)
    )


def match_ranking_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the linear model ranks the teams in each match and whether it predicts the winner."""
    valid_df = read_valid_stats(spark, data_dir)
    return matches.evaluate_rankings(fit_ridge(valid_df).score(valid_df))


def predicted_team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams in each scored match by their mean linear model prediction."""
    model = fit_ridge(read_valid_stats(spark, data_dir))
    return matches.compute_team_standings(
        model.score(filter_finite_rows(scoring_stats(spark, data_dir), model.features))
    )


def team_standings_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE of player predictions, team means and team rank percentiles on holdout matches."""
    train_df, test_df = split_by_key(read_valid_stats(spark, data_dir), key=MATCH_ID)
    return matches.evaluate_standings(fit_ridge(train_df).score(test_df))


def team_context_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each team's placement from its aggregated features and their percentile ranks within the match."""
    teams_df = materialize(
        assign_splits_by_key(
            build_team_features(read_valid_stats(spark, data_dir)), key=MATCH_ID
        )
    )
    scored_df = fit_ridge(
        teams_df.filter("split = 'train'"), get_team_feature_names()
    ).score(teams_df)
    log.info(
        "Team model: %s",
        format_metrics(*compute_metrics(scored_df.filter("split = 'test'")).first()),
    )
    return scored_df.select(
        MATCH_ID,
        TEAM_ID,
        "split",
        "n_rows",
        to_double_array(get_team_feature_names()).alias("inputs"),
        LABEL,
        PREDICTION,
    )

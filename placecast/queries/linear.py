"""Queries for the linear baseline: coefficients, model variants and holdout evaluation."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from placecast.functions.game import game_mode
from placecast.functions.hashing import assign_fold
from placecast.models import linear_reports, linear_studies
from placecast.models.linear import TERMS_DDL, LinearModel, fit_ridge, solve
from placecast.operators import evaluation
from placecast.operators.cleaning import filter_finite_rows
from placecast.operators.layout import with_total_group
from placecast.operators.moments import compute_moments
from placecast.operators.splitting import FOLD, split_by_key
from placecast.plans.training_files import report_baseline
from placecast.plans.views import RESIDUALS_VIEW, TRAINING_VIEW, register_views
from placecast.queries.inputs import (
    restore_csv_folder,
    match_stats,
    scoring_stats,
    read_valid_stats,
)
from placecast.schema import (
    CANDIDATE_FEATURES,
    LABEL,
    MATCH_ID,
    MODEL_COLUMNS,
    PLAYER_ID,
    PREDICTION,
    SCREENED_OUT,
)
from placecast.sources.scratch import create_scratch_folder
from placecast.sources.tables import create_local_df

# Mean placement and residual by kill count, to show where the baseline is biased.
ERROR_BY_KILLS = f"""
SELECT kills, n_players, mean_label, coalesce(n_held_out, 0) AS n_held_out, mean_residual, share_within_rmse
FROM (
    SELECT kills, count(*) AS n_players, avg({LABEL}) AS mean_label
    FROM {TRAINING_VIEW}
    WHERE {LABEL} BETWEEN 0 AND 1
    GROUP BY kills
) AS placements
LEFT JOIN (
    SELECT kills,
           count(*) AS n_held_out,
           avg(residual) AS mean_residual,
           avg(CASE WHEN abs(rmse_multiple) <= 1 THEN 1 ELSE 0 END) AS share_within_rmse
    FROM {RESIDUALS_VIEW}
    GROUP BY kills
) AS errors USING (kills)
"""


def _fit_baseline(spark: SparkSession, data_dir: str) -> LinearModel:
    return fit_ridge(split_by_key(read_valid_stats(spark, data_dir)).train)


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df, test_df = split_by_key(read_valid_stats(spark, data_dir))
    return fit_ridge(train_df).score(test_df)


def _read_valid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite_rows(
        match_stats(spark, data_dir), [*CANDIDATE_FEATURES, LABEL]
    )


def linear_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline on the raw training files and report its accuracy and error bands."""
    training_dir = restore_csv_folder(spark, data_dir, "match_lines")
    return report_baseline(spark, training_dir, create_scratch_folder(spark)).drop(
        "n_test"
    )


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's intercept and feature coefficients, ranked by magnitude."""
    return linear_reports.coefficient_table(spark, _fit_baseline(spark, data_dir))


def ridge_feature_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the baseline's features by standardised coefficient, since raw coefficients have different units."""
    train_moments = compute_moments(
        split_by_key(read_valid_stats(spark, data_dir)).train, MODEL_COLUMNS
    )
    return linear_reports.effect_table(spark, solve(train_moments), train_moments)


def linear_equation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the baseline as a human-readable equation."""
    return linear_reports.equation_table(spark, _fit_baseline(spark, data_dir))


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the baseline's ridge penalty by cross-validation on the training set."""
    train_df = split_by_key(read_valid_stats(spark, data_dir)).train
    return linear_studies.penalty_search(
        train_df, penalties=(0.0015, 0.015, 0.05, 0.15, 0.5, 1.5)
    )


def ridge_per_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model per game mode to compare coefficients across modes."""
    valid_df = read_valid_stats(spark, data_dir).withColumn("mode", game_mode())
    return linear_studies.fit_ridge_per_group(valid_df, "mode")


def elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net variant of the baseline, which shrinks weak features' coefficients to exactly 0."""
    model = solve(
        compute_moments(read_valid_stats(spark, data_dir), MODEL_COLUMNS), l1_share=0.5
    )
    return create_local_df(spark, model.terms(), TERMS_DDL)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ablation study that drops each feature and adds each excluded column, one at a time."""
    return linear_studies.ablation(
        _read_valid_candidates(spark, data_dir), extras=SCREENED_OUT
    )


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward feature selection until the cross-validated error stops improving."""
    folds_df = _read_valid_candidates(spark, data_dir).withColumn(
        FOLD, assign_fold(PLAYER_ID)
    )
    return linear_studies.forward_selection(folds_df, CANDIDATE_FEATURES)


def linear_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout features, labels and baseline predictions in the same schema as the tree queries."""
    return _score_holdout(spark, data_dir).select(PLAYER_ID, *MODEL_COLUMNS, PREDICTION)


def holdout_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout player's residual, both raw and as a multiple of the RMSE."""
    residuals_df = linear_studies.holdout_residuals(read_valid_stats(spark, data_dir))
    return residuals_df.select(
        PLAYER_ID, LABEL, PREDICTION, "residual", "rmse_multiple"
    )


def holdout_metrics_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the baseline's holdout RMSE and r2 for each game mode and overall."""
    scored_df = _score_holdout(spark, data_dir).select(
        game_mode().alias("mode"), LABEL, PREDICTION
    )
    return evaluation.compute_metrics(with_total_group(scored_df, "mode"), by=["mode"])


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and actual placement in each prediction bin."""
    return evaluation.compute_calibration(_score_holdout(spark, data_dir))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 holdout rows with the largest absolute residuals, which are likely cheaters or bad records."""
    return evaluation.get_worst_predictions(
        _score_holdout(spark, data_dir), size=100, keys=[PLAYER_ID, MATCH_ID]
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the absolute error on the holdout set."""
    return evaluation.estimate_error_quantiles(
        _score_holdout(spark, data_dir), coverage=(0.5, 0.8, 0.9, 0.95, 0.99)
    )


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for the holdout RMSE, to distinguish model differences from sampling noise."""
    return evaluation.rmse_interval(_score_holdout(spark, data_dir))


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that contribute most to each scored player's predicted placement."""
    model = fit_ridge(read_valid_stats(spark, data_dir))
    return linear_reports.top_contributions(
        model, scoring_stats(spark, data_dir), keep=[PLAYER_ID, MATCH_ID]
    )


def ad_hoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = ERROR_BY_KILLS,
    args: dict[str, Any] | None = None,
) -> DataFrame:
    """Run an ad hoc SQL statement against the ``training_rows`` and ``holdout_residuals`` views.

    ``args`` binds the statement's ``:name`` parameters. The views remain registered for later queries.
    """
    register_views(match_stats(spark, data_dir))
    return spark.sql(statement, args=args)

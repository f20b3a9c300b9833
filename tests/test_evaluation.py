import numpy as np
import pytest
from pyspark.sql import Row

from placecast.operators import evaluation
from placecast.queries import linear
from placecast.schema import LABEL, PREDICTION
from placecast.sources.tables import create_local_df
from tests.helpers import to_pandas, collect_sorted_rows


def create_predictions_df(spark, *pairs):
    return create_local_df(spark, pairs, f"{LABEL} double, {PREDICTION} double")


def test_rmse_and_r2(spark):
    result = evaluation.compute_metrics(
        create_predictions_df(spark, (0.0, 0.1), (0.5, 0.5), (1.0, 0.8))
    ).first()
    assert tuple(result) == pytest.approx((3, 0.129099, 0.9), abs=1e-6)


def test_perfect_predictions_of_constant_label_fall_in_first_band(spark):
    df = create_predictions_df(spark, *[(0.1, 0.1)] * 3)
    assert collect_sorted_rows(
        evaluation.compute_error_bands(df, evaluation.compute_metrics(df).first())
    ) == [(1, 3, 3, 1, 0, None)]


def test_error_band_upper_bounds_are_inclusive(spark):
    df = create_predictions_df(
        spark, *((error, 0.0) for error in (0.0, 1, -1, 1.0001, 2, -2, 2.0001))
    )
    bands_df = evaluation.compute_error_bands(df, Row(n=7, rmse=1.0, r2=None))
    assert collect_sorted_rows(bands_df.select("band", "n")) == [(1, 3), (2, 3), (3, 1)]
    custom_bands_df = evaluation.compute_error_bands(
        df, Row(n=7, rmse=1.0, r2=None), edges=[0.5]
    )
    assert collect_sorted_rows(custom_bands_df.select("band", "n")) == [(1, 1), (2, 6)]


def test_out_of_range_predictions_fall_in_underflow_and_overflow_bins(spark):
    df = create_predictions_df(
        spark, *((0.0, prediction) for prediction in (-1e30, -1e-9, 0, 0.999, 1, 1e30))
    )
    assert collect_sorted_rows(
        evaluation.compute_calibration(df).select("bin", "n")
    ) == [(-1, 2), (0, 1), (9, 1), (10, 2)]


def test_approx_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    errors = to_pandas(linear.holdout_residuals(spark, data_dir))["residual"].abs()
    quantiles = collect_sorted_rows(linear.approx_error_quantiles(spark, data_dir))
    assert len(quantiles) == 5
    for p, n, quantile in quantiles:
        assert n == len(errors)
        assert (errors < quantile - 1e-12).sum() <= (p + 0.001) * n + 1
        assert (errors <= quantile + 1e-12).sum() >= (p - 0.001) * n - 1


def test_bootstrap_rmse_interval_matches_numpy_resampling(spark, data_dir):
    squared_errors = (
        to_pandas(linear.holdout_residuals(spark, data_dir))["residual"].to_numpy() ** 2
    )
    resampled_rmse = np.sqrt(
        np.random.default_rng(3)
        .choice(squared_errors, (5_000, len(squared_errors)))
        .mean(axis=1)
    )

    result = linear.bootstrap_rmse_interval(spark, data_dir).first()
    assert (result.n, result.rmse) == pytest.approx(
        (len(squared_errors), np.sqrt(squared_errors.mean()))
    )
    assert result.std_error == pytest.approx(resampled_rmse.std(), rel=0.2)
    assert 0.002 < (resampled_rmse < result.low).mean() < 0.08
    assert 0.002 < (resampled_rmse > result.high).mean() < 0.08


def test_estimates_are_null_for_empty_input(spark):
    assert collect_sorted_rows(
        evaluation.rmse_interval(create_predictions_df(spark))
    ) == [(0, None, None, None, None)]
    assert collect_sorted_rows(
        evaluation.estimate_error_quantiles(create_predictions_df(spark), [0.5])
    ) == [(0.5, 0, None)]

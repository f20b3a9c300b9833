"""Cross-validation reuses one fit across compatible hyperparameter settings and matches the scores of separate fits."""

from unittest.mock import patch

import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from placecast.models import regressors
from placecast.models.linear import LinearRegressor
from placecast.models.training import training_set
from placecast.models.tuning import GridSearch, cross_validate
from placecast.operators import moments

METRICS = ("mae", "rmse", "r2")


@pytest.fixture(scope="module")
def training(spark):
    df = spark.range(900).selectExpr(
        "id % 31 AS a", "id % 17 AS b", "a * sqrt(b) + sin(id) AS y", "id % 2 AS fold"
    )
    with training_set(df, ["a", "b"], "y") as cached:
        yield cached


def assert_equals_separate_fits(result, training):
    expected_scores = {
        fold[:3]: fold.scores
        for trial in result.search.trials()
        for fold in trial.run(training)
    }
    assert len(result.folds) == len(expected_scores) == 8
    for fold in result.folds:
        assert fold.scores == pytest.approx(expected_scores[fold[:3]], rel=1e-12)


def test_tree_fit_is_reused_across_depths_for_all_metrics(training):
    search = GridSearch(
        "tree",
        regressors.tree,
        {"max_bins": (4, 16), "max_depth": (3, 1)},
        METRICS,
        folds=2,
    )
    with patch.object(
        DecisionTreeRegressor,
        "fit",
        autospec=True,
        side_effect=DecisionTreeRegressor.fit,
    ) as fit_spy:
        (result,) = cross_validate([search], training)
    assert fit_spy.call_count == 4
    assert_equals_separate_fits(result, training)


def test_moments_scan_is_reused_across_linear_hyperparameters(training):
    search = GridSearch(
        "linear",
        LinearRegressor,
        {"penalty": (0.1, 2), "l1_share": (0, 0.5)},
        METRICS,
        folds=2,
    )
    with patch.object(
        moments, "moments_by", side_effect=moments.moments_by
    ) as moments_spy:
        (result,) = cross_validate([search], training)
    assert moments_spy.call_count == 2
    assert_equals_separate_fits(result, training)

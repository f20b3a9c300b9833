"""Test partial dependence computed from per-leaf row counts against a brute-force reference."""

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import avg, lit

from placecast.models import regressors
from placecast.models.regressors import FittedModel
from placecast.models.training import fit_regressor
from placecast.models.tree_reports import partial_dependence
from placecast.schema import PREDICTION

# 3.5 is a split threshold; -1 and 500 are outside the range of the training data.
GRID = {"a": [-1, 3.5, 4], "b": [7, 500]}
TREES = {
    "one leaf": lambda: regressors.tree(0),
    "uneven tree": lambda: regressors.tree(7, min_leaf_rows=400),
    "forest": lambda: regressors.forest(trees=3, max_depth=4),
    "boosted": lambda: regressors.boosted_trees(max_depth=2, trees=3),
}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(40_001).selectExpr(
        "id % 11 AS a", "id % 37 AS b", "id % 5 AS c", "a * c + sqrt(b) AS y"
    )


def brute_force_partial_dependence(model, df):
    points = [(feature, value) for feature, values in GRID.items() for value in values]
    return [
        model.score(df.withColumn(name, lit(val))).agg(avg(PREDICTION)).first()[0]
        for name, val in points
    ]


@pytest.mark.parametrize("kind", TREES)
def test_tree_models_match_brute_force_without_calling_predict(rows, monkeypatch, kind):
    model = fit_regressor(TREES[kind](), rows, ["a", "b", "c"], "y")
    expected = brute_force_partial_dependence(model, rows)
    monkeypatch.delattr(FittedModel, "predict")
    curve = partial_dependence(model, rows, GRID).collect()
    assert {point.n for point in curve} == {40_001}
    assert [point.mean_prediction for point in curve] == pytest.approx(
        expected, rel=1e-11
    )
    assert {
        point[2:]
        for point in partial_dependence(model, rows.filter("a < 0"), GRID).collect()
    } == {(0, None)}


def test_non_tree_models_fall_back_to_scoring_each_grid_point(rows):
    model = fit_regressor(LinearRegression(), rows, ["a", "b", "c"], "y")
    curve = partial_dependence(model, rows, GRID).collect()
    assert [point.mean_prediction for point in curve] == pytest.approx(
        brute_force_partial_dependence(model, rows)
    )

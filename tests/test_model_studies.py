"""Tests for permutation importance, model blending and team features."""

import numpy as np
import pandas as pd
import pytest

from placecast.models.blending import blend, simplex_weights
from placecast.models.linear import LinearRegressor, fit_ridge
from placecast.models.permutation import permutation_importance, with_permuted_values
from placecast.operators.splitting import Split
from placecast.operators.team_context import build_team_features
from placecast.queries.inputs import read_valid_stats
from tests.helpers import to_pandas, to_spark, assert_same_table


@pytest.mark.usefixtures("as_on_a_cluster")
def test_values_are_permuted_across_partitions_without_replacement(spark):
    paired_pdf = to_pandas(
        with_permuted_values(
            spark.range(3_000, numPartitions=6).selectExpr("id DIV 2 AS x"), ["x"]
        )
    )
    permuted = paired_pdf["donated"].str[0]
    assert sorted(permuted) == sorted(paired_pdf["x"]) == [x // 2 for x in range(3_000)]
    assert abs(permuted.corr(paired_pdf["x"])) < 0.08


def test_importance_is_near_zero_for_noise_and_zero_for_constant(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"constant": 0.1, "noise": rng.random(2_000), "signal": rng.random(2_000)}
    )
    features = list(pdf)
    df = to_spark(spark, pdf.assign(y=pdf["signal"] + rng.normal(0, 0.05, 2_000)))
    report_pdf = to_pandas(
        permutation_importance(
            {"linear": fit_ridge(df, features, "y")}, df, features, "y"
        )
    )
    importance = report_pdf.set_index("feature")["importance"]
    assert (
        importance["constant"] == 0
        and abs(importance["noise"]) < 0.001
        and importance["signal"] > 0.2
    )


@pytest.mark.parametrize(
    ("error_products", "weights"),
    [
        (np.diag([1, 2, 2]), [0.5, 0.25, 0.25]),
        ([[1, 2], [2, 5]], [1, 0]),
        ([[1, -1, 0], [-1, 1, 0], [0, 0, 1]], [0.5, 0.5, 0]),
        (np.zeros((3, 3)), [1, 0, 0]),
    ],
)
def test_blend_weights_are_constrained_to_simplex(error_products, weights):
    assert list(simplex_weights(np.array(error_products, float))) == pytest.approx(
        weights, abs=1e-12
    )


def test_blend_computes_training_data_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = spark.range(60, numPartitions=2).selectExpr(
        "id", "id % 7 AS x", "2 * x AS y", "-id AS unused"
    )
    train_df = df.selectExpr("*", "int(id % 2) AS fold")
    split = Split(train_df.mapInArrow(count_rows, train_df.schema), df)
    blended = blend(
        {"linear": LinearRegressor()}, split, ["id", "x"], ["x"], "y", folds=2
    )
    assert blended.predictions.count() == 120 and row_counter.value == 60


def test_team_features_are_unchanged_when_match_exceeds_window_limit(spark, odd_dir):
    df = read_valid_stats(spark, odd_dir)
    features = ["kills", "walkdistance"]
    assert_same_table(
        build_team_features(df, features, window_rows=8).toArrow(),
        build_team_features(df, features).toArrow(),
    )

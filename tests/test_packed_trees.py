"""Test that large training sets use packed rows to fit tree models identical to MLlib's."""

from functools import partial
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression

from placecast.models import packed_trees, regressors
from placecast.models.histograms import count_draws
from placecast.models.linear import LinearRegressor
from placecast.models.packed_trees import can_pack
from placecast.models.regressors import FittedModel
from placecast.models.store import load_model, save_model
from placecast.models.training import fit_regressor, training_set
from placecast.models.tree_nodes import read_nodes
from placecast.models.tuning import GridSearch, cross_validate
from placecast.schema import PREDICTION
from tests.helpers import collect_sorted_rows

FEATURES = ["constant", "few", "twin", "many", "rare", "wave", "noise"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame large enough that split thresholds are computed from a sample.

    ``twin`` is the negation of ``few``, so floating-point rounding breaks ties between their splits.
    """
    return spark.range(18_000).selectExpr(
        "id",
        "1 AS constant",
        "id % 5 AS few",
        "-few AS twin",
        "sqrt(id) AS many",
        "int(id % 997 = 0) AS rare",
        "sin(id) AS wave",
        "hash(id) AS noise",
        "if(few = 0, 0.1, round(few * wave + many / 100, 1)) AS y",
        "id % 3 AS fold",
    )


@pytest.fixture(scope="module")
def training(rows):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr("placecast.models.training._MIN_PACKED_ROWS", 1)
        with training_set(rows, FEATURES, "y") as cached_training:
            monkeypatch.undo()
            yield cached_training


def assert_matches_mllib(training, regressor, without_fold=None):
    with patch.object(
        type(regressor), "fit", side_effect=AssertionError("The rows were not packed")
    ):
        packed_model = training.fit(regressor, without_fold)
    train_df = (
        training.vectors
        if without_fold is None
        else training.vectors.filter(f"fold != {without_fold}")
    )
    mllib_model = FittedModel(training.features, regressor.fit(train_df))
    assert read_nodes(training.spark, packed_model) == read_nodes(
        training.spark, mllib_model
    )
    assert (
        packed_model.regressor.featureImportances
        == mllib_model.regressor.featureImportances
    )
    assert packed_model.regressor.getMaxBins() == regressor.getMaxBins()
    return packed_model, mllib_model


def test_uses_packed_training_for_one_million_rows(spark):
    large_df = spark.range(1_000_000).selectExpr("id % 100 AS x", "int(x > 69) AS y")
    with patch.object(
        DecisionTreeRegressor,
        "fit",
        side_effect=AssertionError("The rows were not packed"),
    ):
        nodes = read_nodes(
            spark, fit_regressor(regressors.tree(), large_df, ["x"], "y")
        )
    assert [(node.threshold, node.n) for node in nodes] == [
        (69.5, 1_000_000),
        (None, 700_000),
        (None, 300_000),
    ]


def test_deep_tree_matches_mllib(training):
    assert_matches_mllib(training, regressors.tree(12, min_leaf_rows=2), without_fold=0)


def test_forest_matches_mllib_before_and_after_save(spark, rows, training, tmp_path):
    packed_model, mllib_model = assert_matches_mllib(
        training, regressors.forest(50, max_depth=7), without_fold=1
    )
    save_model(spark, packed_model, str(tmp_path))
    df_with_nulls = rows.replace(3, None, "few")
    models = mllib_model, packed_model, load_model(spark, str(tmp_path))
    expected, *actual = (
        collect_sorted_rows(model.score(df_with_nulls).select("id", PREDICTION))
        for model in models
    )
    assert actual == [expected, expected]


def test_handles_empty_partitions_and_bootstrap_samples(spark, monkeypatch):
    monkeypatch.setattr("placecast.models.training._MIN_PACKED_ROWS", 1)
    with training_set(
        spark.range(2).selectExpr("id AS x", "0 AS z", "id AS y"), ["x", "z"], "y"
    ) as small_training:
        assert_matches_mllib(small_training, regressors.forest(max_depth=2))


def test_count_draws_recovers_counts_from_low_bytes_of_row_indices():
    counts = np.append(np.random.default_rng(1).poisson(1, 200_000), 1)
    low_bytes = np.repeat(np.arange(len(counts)), counts).astype(np.uint8)
    assert list(count_draws([low_bytes.tobytes()])) == counts.tolist()


@pytest.mark.usefixtures("spark")
def test_can_pack_rejects_unsupported_regressors():
    assert can_pack(regressors.tree(), 16) and can_pack(regressors.forest(), 16)
    unsupported = [
        LinearRegression(),
        regressors.tree(30),
        regressors.tree(max_bins=300),
        regressors.tree().setWeightCol("weight"),
        regressors.forest(trees=1),
        regressors.forest(trees=48),
        regressors.forest().setSubsamplingRate(0.5),
        regressors.boosted_trees().setLossType("absolute"),
    ]
    assert not any(can_pack(regressor, 16) for regressor in unsupported)


def test_boosted_trees_match_mllib(training):
    assert_matches_mllib(training, regressors.boosted_trees(max_depth=4, trees=3))


def test_cross_validation_scores_match_mllib_without_building_models(rows, training):
    searches = [
        GridSearch("tree", regressors.tree, {"max_depth": (6, 2)}, folds=1),
        GridSearch(
            "forest",
            partial(regressors.forest, trees=3, max_depth=3),
            {"max_bins": (20,)},
            folds=1,
        ),
        GridSearch(
            "boosted",
            partial(regressors.boosted_trees, trees=2),
            {"max_depth": (2,)},
            folds=1,
        ),
        GridSearch("linear", LinearRegressor, {"penalty": (0.1, 2)}, folds=1),
        GridSearch("ridge", LinearRegressor, {"penalty": (0.1,)}, folds=1),
    ]
    with patch(
        "placecast.models.packed_trees.as_model",
        side_effect=AssertionError("A model was built"),
    ):
        packed_folds = [
            fold
            for result in cross_validate(searches, training)
            for fold in result.folds
        ]
    with training_set(rows, FEATURES, "y") as unpacked_training:
        expected_folds = [
            fold
            for result in cross_validate(searches, unpacked_training)
            for fold in result.folds
        ]
    assert packed_folds == [
        fold._replace(scores=pytest.approx(fold.scores, rel=1e-12))
        for fold in expected_folds
    ]


def test_rows_are_encoded_once_across_fits_and_allow_null_folds(rows, monkeypatch):
    monkeypatch.setattr("placecast.models.training._MIN_PACKED_ROWS", 1)
    edge_case_df = rows.replace(2, None, "fold").withColumnRenamed("wave", "odd.name")
    with (
        patch.object(
            type(rows), "mapInArrow", autospec=True, side_effect=type(rows).mapInArrow
        ) as map_in_arrow_spy,
        training_set(
            edge_case_df, ["few", "many", "odd.name"], "y"
        ) as null_fold_training,
    ):
        assert_matches_mllib(
            null_fold_training, regressors.tree(3, max_bins=10), without_fold=0
        )
        assert_matches_mllib(null_fold_training, regressors.tree(3, max_bins=120))
    assert map_in_arrow_spy.call_count == 1


def test_low_parallelism_coalesces_partitions_without_changing_models(
    spark, training, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    with patch.object(
        packed_trees, "_grow", side_effect=packed_trees._grow
    ) as grow_spy:
        assert_matches_mllib(
            training, regressors.boosted_trees(max_depth=3, trees=2), without_fold=2
        )
        assert_matches_mllib(training, regressors.forest(trees=3, max_depth=3))
    assert [call.args[0].getNumPartitions() for call in grow_spy.call_args_list] == [
        1,
        1,
        2,
    ]


def test_bootstrap_samples_are_cached_eagerly(spark, training):
    bootstrap_rdd = training.packed._bootstraps(n_trees=2, seed=1)
    cached_partitions = {
        info.id(): info.numCachedPartitions()
        for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
    }
    assert cached_partitions.get(bootstrap_rdd.id()) == bootstrap_rdd.getNumPartitions()

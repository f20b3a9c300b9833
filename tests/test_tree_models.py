"""Test the tree model components against MLlib and brute-force reference implementations on small datasets."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator

from placecast.functions.hashing import is_held_out
from placecast.models import comparison, regressors, tree_reports
from placecast.models.exact_tree import grow_exact_tree
from placecast.models.regressors import TARGET_COLUMN
from placecast.models.store import load_model, save_model
from placecast.models.training import fit_regressor, training_set
from placecast.models.tree_depths import depth_curve
from placecast.models.tree_nodes import read_nodes
from placecast.models.tuning import (
    FoldScores,
    GridSearch,
    SearchResult,
    cross_validate,
    tune,
)
from placecast.operators.evaluation import compute_metrics
from placecast.operators.splitting import FOLD, split_by_key
from placecast.plans.holdout_study import write_model_texts
from placecast.queries.inputs import read_valid_stats
from placecast.schema import FEATURES, LABEL, PREDICTION
from tests.helpers import (
    to_pandas,
    to_spark,
    r2,
    collect_sorted_rows,
    predict_with_tree,
    load_valid_rows,
)


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return read_valid_stats(spark, odd_dir)


@pytest.fixture(scope="module")
def forest(rows):
    return fit_regressor(regressors.forest(trees=5, max_depth=4), rows)


def weighted_tree_predictions(spark, model, pdf):
    nodes = pd.DataFrame(read_nodes(spark, model))
    return np.array(
        [
            tree["weight"].iloc[0] * predict_with_tree(tree, pdf)
            for _, tree in nodes.groupby("tree")
        ]
    )


def test_depth_curve_matches_separate_fits(rows):
    curve = depth_curve(rows, is_held_out("id"), depths=[0, 1, 4, 7, 20]).collect()
    with training_set(rows.withColumn(FOLD, is_held_out("id").cast("int"))) as training:
        for point in curve:
            model = training.fit(regressors.tree(point.max_depth), without_fold=1)
            train_metrics, test_metrics = sorted(
                compute_metrics(
                    model.predict(training.vectors), [FOLD], TARGET_COLUMN
                ).collect()
            )
            assert point.n_leaves == (model.regressor.numNodes + 1) // 2
            assert (point.n_train, point.n_test) == (train_metrics.n, test_metrics.n)
            assert (point.train_rmse, point.test_rmse) == pytest.approx(
                (train_metrics.rmse, test_metrics.rmse), abs=1e-7
            )


@pytest.mark.parametrize(
    ("grid", "metric", "fits"),
    [
        ({"max_depth": (1, 3)}, "rmse", 3),
        ({"max_depth": (1, 3), "min_leaf_rows": (1, 60)}, "mae", 12),
        ({"max_depth": (1, 3)}, "r2", 6),
    ],
)
def test_cross_validation_matches_mllib(rows, grid, metric, fits):
    search = GridSearch("tree", regressors.tree, grid, [metric])
    tree = regressors.tree()
    param_maps = [
        dict(zip((tree.maxDepth, tree.minInstancesPerNode), setting))
        for setting in search.settings
    ]
    evaluator = RegressionEvaluator(labelCol=TARGET_COLUMN, metricName=metric)
    validator = CrossValidator(
        estimator=tree, estimatorParamMaps=param_maps, evaluator=evaluator, foldCol=FOLD
    )
    with training_set(split_by_key(rows).train) as training:
        (result,) = cross_validate([search], training)
        cv_model = validator.setParallelism(4).fit(training.vectors)
    assert len(search.trials()) == fits
    assert [
        result.mean(setting, metric) for setting in search.settings
    ] == pytest.approx(cv_model.avgMetrics)
    assert (
        result.best
        == (
            cv_model.bestModel.getMaxDepth(),
            cv_model.bestModel.getMinInstancesPerNode(),
        )[: len(grid)]
    )


@pytest.mark.parametrize(("data", "best"), [("sample_dir", 0), ("odd_dir", 50)])
def test_any_mllib_regressor_can_be_tuned(spark, request, data, best):
    """Strong regularization only helps on the edge-case dataset, where outliers distort an unregularized fit."""
    search = GridSearch(
        "ridge",
        lambda penalty: LinearRegression(regParam=penalty),
        {"penalty": (50, 0)},
    )
    models, (result,) = tune(
        [search],
        split_by_key(read_valid_stats(spark, request.getfixturevalue(data))).train,
    )
    assert result.best == (models["ridge"].regressor.getRegParam(),) == (best,)


@pytest.mark.parametrize(
    ("errors", "best"), [((0.2, 0.1), 15), ((0.1, 0.1), 14), ((None, None), 14)]
)
def test_search_selects_lowest_error_and_breaks_ties_by_grid_order(errors, best):
    search = GridSearch("tree", regressors.tree, {"max_depth": (14, 15)})
    fold_scores = [
        FoldScores(setting, 0, 9, {"rmse": error})
        for setting, error in zip(search.settings, errors, strict=True)
    ]
    assert SearchResult(search, fold_scores).best == (best,)


def test_forest_is_reproducible_after_unpersist(spark, rows):
    small_forest = regressors.forest(trees=3, max_depth=3)
    with training_set(rows.repartition(5, "id")) as training:
        from_cache = training.fit(small_forest)
        training.vectors.unpersist(blocking=True)
        recomputed = training.fit(small_forest)
    assert read_nodes(spark, recomputed) == read_nodes(spark, from_cache)


def test_feature_importance_equals_normalized_squared_error_reduction(
    spark, rows, forest
):
    models = {"tree": fit_regressor(regressors.tree(6), rows), "forest": forest}
    importance_pdf = to_pandas(
        tree_reports.build_importance_table(spark, models)
    ).set_index(["model", "feature"])
    for name, model in models.items():
        nodes = {(node.tree, node.node): node for node in read_nodes(spark, model)}
        sse_reduction = pd.DataFrame(
            0.0, sorted({tree_id for tree_id, _ in nodes}), FEATURES
        )
        for (tree_id, node_id), child in nodes.items():
            if parent := nodes.get((tree_id, node_id // 2)):
                sse_reduction.loc[tree_id, parent.feature] += (
                    child.n * (child.prediction - parent.prediction) ** 2
                )
        expected = sse_reduction.div(sse_reduction.sum(axis=1), axis=0).mean()
        assert dict(importance_pdf["importance"][name]) == pytest.approx(dict(expected))


def test_leaderboard_and_error_bands_use_per_model_errors(rows, forest):
    models = {
        "stump": fit_regressor(regressors.tree(1), rows),
        "forest": forest,
        "twin": forest,
    }
    leaderboard = {
        row.model: row for row in comparison.leaderboard(models, rows).collect()
    }
    bands_pdf = to_pandas(comparison.error_bands_by_model(models, rows)).set_index(
        ["model", "band"]
    )
    assert {name: row.rank for name, row in leaderboard.items()} == {
        "forest": 1,
        "twin": 2,
        "stump": 3,
    }
    for name, model in models.items():
        scored_pdf = to_pandas(model.score(rows))
        errors = (scored_pdf[LABEL] - scored_pdf[PREDICTION]).abs()
        rmse = np.sqrt(np.mean(errors**2))
        assert (leaderboard[name].rmse, leaderboard[name].r2) == pytest.approx(
            (rmse, r2(scored_pdf[LABEL], scored_pdf[PREDICTION]))
        )
        assert dict(bands_pdf["n"][name]) == dict(
            (1 + (errors > rmse) + (errors > 2 * rmse)).value_counts()
        )


def test_forest_dispersion_matches_per_tree_predictions(spark, forest, rows):
    scored_pdf = to_pandas(
        tree_reports.score_with_dispersion(
            forest, forest.score(rows, "own"), [*FEATURES, "own"]
        )
    )
    tree_predictions = weighted_tree_predictions(spark, forest, scored_pdf)
    np.testing.assert_allclose(scored_pdf[PREDICTION], scored_pdf["own"])
    for column, agg_func in {
        PREDICTION: np.mean,
        "lowest": np.min,
        "highest": np.max,
        "spread": np.std,
    }.items():
        np.testing.assert_allclose(
            scored_pdf[column], agg_func(tree_predictions, axis=0)
        )


def test_boosted_prediction_equals_weighted_sum_of_tree_predictions(spark, rows):
    model = fit_regressor(regressors.boosted_trees(max_depth=2, trees=3), rows)
    scored_pdf = to_pandas(model.score(rows))
    np.testing.assert_allclose(
        scored_pdf[PREDICTION],
        weighted_tree_predictions(spark, model, scored_pdf).sum(axis=0),
    )


def test_partial_dependence_equals_mean_prediction_with_feature_fixed(
    spark, forest, rows
):
    pdf = to_pandas(rows)
    curve = collect_sorted_rows(
        tree_reports.partial_dependence(
            forest, rows, {"walkdistance": [0, 900.5], "kills": [3]}
        )
    )
    assert [point[:2] for point in curve] == [
        ("kills", 3),
        ("walkdistance", 0),
        ("walkdistance", 900.5),
    ]
    for feature, value, n, mean in curve:
        assert n == len(pdf)
        assert mean == pytest.approx(
            weighted_tree_predictions(
                spark, forest, pdf.assign(**{feature: value})
            ).mean()
        )


def test_model_text_export_includes_every_split_and_leaf(spark, forest, tmp_path):
    lines_df = write_model_texts(spark, {"forest": forest}, str(tmp_path))
    (file,) = tmp_path.glob("model_text/model=forest/*.txt")
    assert file.read_text().splitlines() == [
        line for _, _, line in collect_sorted_rows(lines_df)
    ]

    lines = [line.strip() for line in file.read_text().splitlines()]
    nodes = read_nodes(spark, forest)
    assert [line.split()[1][1:] for line in lines if line.startswith("If")] == [
        n.feature for n in nodes if n.feature
    ]
    assert [float(line[8:]) for line in lines if "Predict" in line] == [
        n.prediction for n in nodes if not n.feature
    ]


def test_saved_model_round_trips_via_load_model_and_pipeline_model(
    spark, forest, rows, tmp_path
):
    save_model(spark, forest, str(tmp_path))
    expected = collect_sorted_rows(forest.score(rows).select("id", PREDICTION))
    reordered_df = rows.select(sorted(rows.columns))
    assert (
        collect_sorted_rows(
            load_model(spark, str(tmp_path))
            .score(reordered_df)
            .select("id", PREDICTION)
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            PipelineModel.load(f"{tmp_path}/model")
            .transform(rows)
            .select("id", "prediction")
        )
        == expected
    )


def brute_force_tree(rows, node_id=1):
    """Build a reference tree by evaluating every threshold of every feature, and return its nodes."""
    labels = rows[LABEL].to_numpy()
    depth = node_id.bit_length() - 1
    candidates = []
    for feature in FEATURES if depth < 4 else ():
        values = rows[feature].to_numpy()
        distinct = np.unique(values)
        for threshold in (distinct[:-1] + distinct[1:]) / 2:
            child_labels = labels[values <= threshold], labels[values > threshold]
            if min(map(len, child_labels)) >= 20:
                gain = labels.var() * len(labels) - sum(
                    child.var() * len(child) for child in child_labels
                )
                candidates.append((gain, feature, threshold))
    best_gain = max((gain for gain, _, _ in candidates), default=0)
    if best_gain <= 1e-9:
        return [(node_id, depth, None, None, len(rows), labels.mean())]
    _, feature, threshold = next(
        candidate for candidate in candidates if candidate[0] >= best_gain * (1 - 1e-9)
    )
    return [
        (node_id, depth, feature, threshold, len(rows), labels.mean()),
        *brute_force_tree(rows[rows[feature] <= threshold], 2 * node_id),
        *brute_force_tree(rows[rows[feature] > threshold], 2 * node_id + 1),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_exact_tree_matches_brute_force(spark, data_dir):
    actual = collect_sorted_rows(grow_exact_tree(read_valid_stats(spark, data_dir)))
    expected = sorted(brute_force_tree(load_valid_rows(data_dir)))
    assert [node[:-1] for node in actual] == [node[:-1] for node in expected]
    assert [node[-1] for node in actual] == pytest.approx(
        [node[-1] for node in expected], rel=1e-12
    )


def test_tied_splits_use_first_feature_and_lowest_threshold(spark):
    x = np.repeat([0, 1, 2], 4)
    df = to_spark(
        spark, pd.DataFrame({"b": x, "a": -x, "y": np.repeat([0.1, 0.7, 0.1], 4)})
    )
    nodes_df = grow_exact_tree(df, ["b", "a"], "y", max_depth=3, min_leaf_rows=1)
    assert collect_sorted_rows(
        nodes_df.select("node", "feature", "threshold", "n")
    ) == [
        (1, "b", 0.5, 12),
        (2, None, None, 4),
        (3, "b", 1.5, 8),
        (6, None, None, 4),
        (7, None, None, 4),
    ]
    assert collect_sorted_rows(
        grow_exact_tree(df, ["b"], "y").select("node", "feature", "n")
    ) == [(1, None, 12)]

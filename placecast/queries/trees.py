"""Queries for tuning, evaluating and interpreting tree-based models."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from placecast.concurrency import run_concurrently
from placecast.functions.hashing import assign_fold, is_held_out
from placecast.models import comparison, permutation, tree_reports, tuning
from placecast.models.blending import blend
from placecast.models.exact_tree import grow_exact_tree
from placecast.models.linear import LinearRegressor, fit_ridge
from placecast.models.regressors import FittedModel, forest, tree
from placecast.models.store import save_model
from placecast.models.training import fit_regressor, training_set
from placecast.models.tree_depths import depth_curve
from placecast.models.tree_nodes import build_rules_table
from placecast.models.tuning import (
    BOOSTED_SEARCH,
    FOREST_SEARCH,
    TREE_SEARCH,
    GridSearch,
)
from placecast.operators.evaluation import format_metrics
from placecast.operators.splitting import FOLD, split_by_key
from placecast.plans.holdout_study import (
    read_report,
    report_tuned_model,
    tune_and_evaluate,
    write_model_texts,
)
from placecast.queries.inputs import (
    get_persistent_folder,
    match_stats,
    read_valid_stats,
)
from placecast.schema import FEATURES, MATCH_ID, MODEL_COLUMNS, PLAYER_ID
from placecast.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)


def _run_grid_search(
    spark: SparkSession, data_dir: str, search: GridSearch
) -> DataFrame:
    with training_set(
        split_by_key(read_valid_stats(spark, data_dir)).train
    ) as training:
        (result,) = tuning.cross_validate([search], training)
    return result.to_table(spark)


def _fit_tree_and_forest(rows: DataFrame) -> dict[str, FittedModel]:
    with training_set(rows) as training:
        return training.fit_each({"tree": tree(), "forest": forest()})


def _tune_and_score_holdout(
    spark: SparkSession, data_dir: str, search: GridSearch, *identifiers: str
) -> DataFrame:
    split = split_by_key(
        read_valid_stats(spark, data_dir).select(*identifiers, *MODEL_COLUMNS)
    )
    return tune_and_evaluate(search, split, create_scratch_folder(spark))


def tree_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the tree at each depth and report the per-fold error and the selected depth."""
    return _run_grid_search(spark, data_dir, TREE_SEARCH)


def tree_leaf_size_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the deep tree's minimum leaf size to measure how much of its error is due to overfitting."""
    return _run_grid_search(
        spark, data_dir, GridSearch("tree", tree, {"min_leaf_rows": (100, 20, 1)})
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the forest at each bin count and report the per-fold error and the selected count."""
    return _run_grid_search(spark, data_dir, FOREST_SEARCH)


def multi_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the tree and the linear model over two hyperparameters each and save the best models by MAE."""
    metrics = ("mae", "rmse", "r2")
    # Grid order breaks ties, so values are listed in lexicographic order.
    searches = [
        GridSearch(
            "tree", tree, {"max_depth": (14, 15), "max_bins": (100, 50)}, metrics
        ),
        GridSearch(
            "linear",
            LinearRegressor,
            {"penalty": (0.015, 0.15), "l1_share": (0, 0.5)},
            metrics,
        ),
    ]
    models, results = tuning.tune(
        searches,
        read_valid_stats(spark, data_dir).withColumn(FOLD, assign_fold(PLAYER_ID)),
    )
    model_dir = get_persistent_folder(spark, data_dir, "searched_models")
    for name, model in models.items():
        save_model(spark, model, f"{model_dir}/{name}")
    log.info("The refitted models are in %s", model_dir)
    return tuning.build_cv_score_table(spark, results)


def tuned_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save the tree and the forest, write a report for each, and return the reported nodes and metrics."""
    dirs = {
        kind: f"{get_persistent_folder(spark, data_dir, 'model_reports')}/{kind}"
        for kind in ("tree", "forest")
    }
    matches_df = match_stats(spark, data_dir)
    run_concurrently(
        spark,
        [partial(report_tuned_model, kind, matches_df, dirs[kind]) for kind in dirs],
    )
    report_dfs = (
        read_report(spark, dirs[kind]).withColumn("model", lit(kind)) for kind in dirs
    )
    leaf_prediction = when(col("feature").isNull(), col("prediction")).alias(
        "prediction"
    )
    return reduce(DataFrame.union, report_dfs).select(
        "model",
        "setting",
        "tree",
        "node",
        "feature",
        "threshold",
        leaf_prediction,
        "n_test",
        "rmse",
        "r2",
    )


def tuned_tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the tree's depth, refit it and score the holdout set."""
    return _tune_and_score_holdout(spark, data_dir, TREE_SEARCH, PLAYER_ID)


def tuned_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest's bin count, refit it and score the holdout set."""
    return _tune_and_score_holdout(spark, data_dir, FOREST_SEARCH, PLAYER_ID)


def boosted_trees_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune gradient-boosted trees and score the holdout set for comparison with the other models."""
    return _tune_and_score_holdout(
        spark, data_dir, BOOSTED_SEARCH, PLAYER_ID, MATCH_ID
    ).drop(*FEATURES)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the linear baseline, the tuned tree and the tuned forest on the same holdout set."""
    train_df, test_df = split_by_key(read_valid_stats(spark, data_dir))
    tuned_models, _ = tuning.tune([TREE_SEARCH, FOREST_SEARCH], train_df)
    return comparison.leaderboard(
        {"linear": fit_ridge(train_df), **tuned_models}, test_df
    )


def blend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the linear model, the tree and the forest using weights learned from out-of-fold predictions."""
    base_models = {
        "linear_wp": LinearRegressor(),
        "tree_wp": tree(),
        "forest_wp": forest(),
    }
    ensemble = blend(
        base_models, split_by_key(read_valid_stats(spark, data_dir)), keep=[PLAYER_ID]
    )
    log.info(
        "Blend: %s",
        " + ".join(
            f"{weight:.4f} * {name}" for name, weight in ensemble.weights.items()
        ),
    )
    for name, *metrics in sorted(ensemble.holdout_accuracy().collect()):
        log.info("%s: %s", name, format_metrics(*metrics))
    return ensemble.predictions


def tree_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the tree's and the forest's holdout errors into bands: within one RMSE, within two, and beyond."""
    train_df, test_df = split_by_key(read_valid_stats(spark, data_dir))
    return comparison.error_bands_by_model(
        _fit_tree_and_forest(train_df), test_df
    ).drop("r2")


def tree_depth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout error by tree depth to show where the tree starts to overfit."""
    return depth_curve(
        read_valid_stats(spark, data_dir),
        is_held_out(PLAYER_ID),
        depths=range(2, 17, 2),
    )


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each node of the deep tree with its decision path as a SQL predicate."""
    return build_rules_table(
        spark, fit_regressor(tree(), read_valid_stats(spark, data_dir))
    ).drop("tree", "weight")


def forest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each node of every tree in the forest with its decision path as a SQL predicate."""
    return build_rules_table(
        spark, fit_regressor(forest(), read_valid_stats(spark, data_dir))
    ).drop("weight", "n")


def model_text_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tuned tree and the tuned forest as nested if/else text, one row per line."""
    tuned_models, _ = tuning.tune(
        [TREE_SEARCH, FOREST_SEARCH],
        split_by_key(read_valid_stats(spark, data_dir)).train,
    )
    return write_model_texts(spark, tuned_models, create_scratch_folder(spark))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by importance in the tree and the forest."""
    return tree_reports.build_importance_table(
        spark, _fit_tree_and_forest(read_valid_stats(spark, data_dir))
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of all three models by the increase in holdout RMSE when each is permuted."""
    train, test = split_by_key(read_valid_stats(spark, data_dir))
    return permutation.permutation_importance(
        {"linear": fit_ridge(train), **_fit_tree_and_forest(train)}, test
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's partial dependence on its two most important features."""
    stats_df = read_valid_stats(spark, data_dir)
    grid = {"walkdistance": range(0, 5001, 500), "killplace": (1, *range(10, 101, 10))}
    return tree_reports.partial_dependence(
        fit_regressor(forest(), stats_df), stats_df, grid
    )


def exact_shallow_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a shallow, interpretable tree using the exact best split at every node."""
    return grow_exact_tree(read_valid_stats(spark, data_dir))

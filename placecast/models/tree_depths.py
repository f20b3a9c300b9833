"""Evaluate a decision tree at every depth from a single fit.

Trees are grown greedily, so truncating one at a given depth gives exactly the tree fitted to that depth. One
pass sums the labels per leaf, and the leaf sums are then rolled up to their ancestor nodes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from placecast.models import regressors
from placecast.models.regressors import TARGET_COLUMN
from placecast.models.training import TrainingSet, training_set
from placecast.operators.splitting import FOLD
from placecast.schema import FEATURES, LABEL, PREDICTION
from placecast.sources.tables import create_local_df


class DepthError(NamedTuple):
    """Train and test metrics for a tree limited to ``max_depth``."""

    max_depth: int
    n_train: int
    n_test: int
    n_leaves: int
    train_rmse: float | None
    test_rmse: float | None


def depth_curve(
    df: DataFrame,
    is_holdout: Column,
    depths: Sequence[int],
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Return one ``DepthError`` row per depth, testing on the finite rows of ``df`` where ``is_holdout`` is true."""
    with training_set(
        df.withColumn(FOLD, is_holdout.cast("int")), features, label
    ) as training:
        errors = errors_by_depth(training, depths, test_fold=1)
    ddl = "max_depth int, n_train bigint, n_test bigint, n_leaves bigint, train_rmse double, test_rmse double"
    return create_local_df(df.sparkSession, errors, ddl)


def errors_by_depth(
    training: TrainingSet, depths: Sequence[int], test_fold: int
) -> list[DepthError]:
    """Fit one tree excluding ``test_fold``, and evaluate it truncated at each of ``depths``."""
    n_test = training.fold_sizes[test_fold]
    n_train = training.fold_sizes.total() - n_test
    tree = training.fit(regressors.tree(max(depths)), without_fold=test_fold).regressor
    if tree is None:
        return [DepthError(depth, 0, n_test, 0, None, None) for depth in depths]

    leaf_sums = _label_sums_per_leaf(
        tree, training.vectors, is_test=col(FOLD) == test_fold
    )
    positions = _leaf_positions(tree)[leaf_sums.pop("leaf")]
    is_test = leaf_sums.pop("is_test")

    errors = []
    for depth in depths:
        node_ids = pd.Series(np.floor(positions * 2**depth))
        train = leaf_sums[~is_test].groupby(node_ids).sum()
        test = leaf_sums[is_test].groupby(node_ids).sum()
        predictions = train["total"] / train["n"]
        errors.append(
            DepthError(
                depth,
                n_train,
                n_test,
                len(train),
                _rmse(train, predictions),
                _rmse(test, predictions),
            )
        )
    return errors


def predictions_by_depth(
    training: TrainingSet,
    tree: DecisionTreeRegressionModel,
    depths: Sequence[int],
    test_fold: int,
) -> DataFrame:
    """Return the rows of ``test_fold`` once per ``max_depth``, scored by ``tree`` truncated at that depth.

    ``tree`` must have been fitted on the other folds. The broadcast lookup table has one row per leaf.
    """
    is_test = col(FOLD) == test_fold
    leaf_sums = _label_sums_per_leaf(tree, training.vectors.where(~is_test), is_test)
    positions = _leaf_positions(tree)[leaf_sums["leaf"]]
    node_sums = (
        leaf_sums[["total", "n"]]
        .groupby(np.floor(positions * 2**depth))
        .transform("sum")
        for depth in depths
    )
    means = np.column_stack([sums["total"] / sums["n"] for sums in node_sums])
    leaf_means = zip(leaf_sums["leaf"].tolist(), means.tolist(), strict=True)
    leaf_means_df = create_local_df(
        training.spark, leaf_means, "leaf int, means array<double>"
    )

    joined_df = _with_leaf(tree, training.vectors.where(is_test)).join(
        broadcast(leaf_means_df), "leaf", "left"
    )
    stack_args = ", ".join(
        f"{depth}, means[{index}]" for index, depth in enumerate(depths)
    )
    return joined_df.selectExpr(
        TARGET_COLUMN,
        f"stack({len(depths)}, {stack_args}) AS (max_depth, {PREDICTION})",
    )


def _with_leaf(tree: DecisionTreeRegressionModel, df: DataFrame) -> DataFrame:
    transformed_df = tree.transform(df, {tree.leafCol: "leaf", tree.predictionCol: ""})
    return transformed_df.withColumn("leaf", col("leaf").cast("int"))


def _label_sums_per_leaf(
    tree: DecisionTreeRegressionModel, df: DataFrame, is_test: Column
) -> pd.DataFrame:
    """Aggregate labels by leaf and ``is_test``. Collects at most two rows per leaf, regardless of input size."""
    label = col(TARGET_COLUMN)
    return (
        _with_leaf(tree, df)
        .groupBy("leaf", is_test.alias("is_test"))
        .agg(
            count("*").alias("n"),
            F.sum(label).alias("total"),
            F.sum(label * label).alias("squares"),
        )
        .toArrow()
        .to_pandas()
    )


def _leaf_positions(tree: DecisionTreeRegressionModel) -> np.ndarray:
    """Return each leaf's start offset, where the root spans [0, 1) and every split halves its node's interval.

    Leaves are numbered from left to right, and ``toDebugString`` indents each one by its depth.
    """
    _, *lines = tree.toDebugString.splitlines()
    root_indent = len(lines[0]) - len(lines[0].lstrip())
    spans = np.array(
        [
            0.5 ** (line.index("Predict:") - root_indent)
            for line in lines
            if "Predict:" in line
        ]
    )
    return spans.cumsum() - spans


def _rmse(sums: pd.DataFrame, node_predictions: pd.Series) -> float | None:
    if sums.empty:
        return None
    predictions = node_predictions[sums.index]
    squared_error = (
        sums["squares"] - 2 * predictions * sums["total"] + predictions**2 * sums["n"]
    ).sum()
    return float(np.sqrt(max(squared_error, 0) / sums["n"].sum()))

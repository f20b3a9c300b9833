"""Array-backed trees and their conversion to standard MLlib models via MLlib's persistence format."""

import json
import time
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import SparkSession

from placecast.models.histograms import variance
from placecast.sources.scratch import create_scratch_folder
from placecast.sources.tables import create_local_df

MODEL_CLASS_BY_REGRESSOR = {
    DecisionTreeRegressor: DecisionTreeRegressionModel,
    RandomForestRegressor: RandomForestRegressionModel,
    GBTRegressor: GBTRegressionModel,
}

_RECORD_DDL = (
    "treeID int, id int, prediction double, impurity double, impurityStats array<double>, gain double, "
    "leftChild int, rightChild int, featureIndex int, threshold double"
)
_NODE_DATA_SQL = (
    "struct(id, prediction, impurity, impurityStats, bigint(impurityStats[0]) AS rawCount, gain, leftChild, "
    "rightChild, struct(featureIndex, if(featureIndex < 0, array(), array(threshold)) AS leftCategoriesOrThreshold, "
    "-1 AS numCategories) AS split) AS nodeData"
)
_LEAF_SPLIT = (-1.0, -1, -1, -1, 0.0)


class Tree(NamedTuple):
    """A tree as arrays indexed by node number (see ``tree_nodes``). A node is split if its ``gain`` is positive.

    A leaf with no valid split has a gain of -inf. ``sums`` holds the label statistics defined in ``histograms``.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    sums: np.ndarray

    def predictions(self) -> np.ndarray:
        """Return each node's mean label. Unused node numbers below a leaf inherit the leaf's value."""
        counts, label_sums, _ = self.sums
        means = label_sums / np.maximum(counts, 1)
        for depth in range(1, len(means).bit_length() - 1):
            empty_nodes = 2**depth + np.flatnonzero(
                counts[2**depth : 2 ** (depth + 1)] == 0
            )
            means[empty_nodes] = means[empty_nodes // 2]
        return means


def as_model(
    spark: SparkSession,
    regressor: Estimator,
    trees: Sequence[Tree],
    weights: Sequence[float],
    thresholds: Sequence[np.ndarray],
) -> Model:
    """Build an MLlib model from ``trees``, using the model type and parameters of ``regressor``."""
    model_class = MODEL_CLASS_BY_REGRESSOR[type(regressor)]
    model_dir = create_scratch_folder(spark)
    records = [
        (tree_id, *record)
        for tree_id, tree in enumerate(trees)
        for record in _build_node_records(tree, thresholds)
    ]
    nodes_df = (
        create_local_df(spark, records, _RECORD_DDL)
        .coalesce(1)
        .selectExpr("treeID", _NODE_DATA_SQL)
    )
    extra_metadata = {"numFeatures": len(thresholds)}
    if model_class is DecisionTreeRegressionModel:
        nodes_df = nodes_df.select("nodeData.*")
    else:
        extra_metadata["numTrees"] = len(trees)
        tree_metadata = _build_metadata_json(
            spark, DecisionTreeRegressionModel, regressor, {}
        )
        tree_metadata_rows = (
            (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
        )
        tree_metadata_df = create_local_df(
            spark, tree_metadata_rows, "_1 int, _2 string, _3 double"
        )
        tree_metadata_df.coalesce(1).write.parquet(f"{model_dir}/treesMetadata")
    nodes_df.write.parquet(f"{model_dir}/data")
    create_local_df(
        spark,
        [[_build_metadata_json(spark, model_class, regressor, extra_metadata)]],
        "value string",
    ).write.text(f"{model_dir}/metadata")
    return model_class.read().session(spark).load(model_dir)


def _build_metadata_json(
    spark: SparkSession,
    model_class: type[Model],
    regressor: Estimator,
    extra_metadata: dict[str, int],
) -> str:
    params = {
        param: value
        for param, value in regressor.extractParamMap().items()
        if hasattr(model_class, param.name)
    }
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.regression.{model_class.__name__}",
            "timestamp": time.time_ns() // 1_000_000,
            "sparkVersion": spark.version,
            "uid": regressor.uid,
            "paramMap": {
                param.name: value
                for param, value in params.items()
                if regressor.isSet(param)
            },
            "defaultParamMap": {
                param.name: value
                for param, value in params.items()
                if not regressor.isSet(param)
            },
            **extra_metadata,
        }
    )


def _build_node_records(tree: Tree, thresholds: Sequence[np.ndarray]) -> list[tuple]:
    """Return node records in preorder, merging sibling leaves with the same prediction into a single leaf."""
    with np.errstate(all="ignore"):
        impurities = np.where(
            np.isneginf(tree.gain), -1.0, variance(tree.sums)
        ).tolist()
    means = tree.predictions().tolist()
    gains = tree.gain.tolist()
    sums = tree.sums.T.tolist()

    def flatten_subtree(node: int, record_id: int) -> list[tuple]:
        if gains[node] <= 0:
            return [
                (record_id, means[node], impurities[node], sums[node], *_LEAF_SPLIT)
            ]
        left = flatten_subtree(2 * node, record_id + 1)
        right = flatten_subtree(2 * node + 1, record_id + 1 + len(left))
        (left_id, left_mean, *_), (right_id, right_mean, *_) = left[0], right[0]
        if len(left) == len(right) == 1 and left_mean == right_mean:
            return [(record_id, left_mean, impurities[node], sums[node], *_LEAF_SPLIT)]
        feature_index = int(tree.feature[node])
        split = (
            gains[node],
            left_id,
            right_id,
            feature_index,
            float(thresholds[feature_index][tree.cut[node]]),
        )
        return [
            (record_id, means[node], impurities[node], sums[node], *split),
            *left,
            *right,
        ]

    return flatten_subtree(1, 0)

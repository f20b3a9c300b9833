"""Partial dependence for tree models: the mean prediction with one feature fixed to the same value in every row.

A row reaches a leaf if the fixed value satisfies the leaf's split conditions on that feature and the row satisfies
the remaining conditions. Rows satisfying the remaining conditions are counted once per leaf, and the counts are
reused for every value.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placecast.functions.numeric import quoted
from placecast.models.regressors import FittedModel
from placecast.models.tree_nodes import Node, read_nodes

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREE_MODELS = (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    GBTRegressionModel,
)

# Bounds task memory: each node in a tree level needs one bit per row in the block.
_BLOCK_ROWS = 4_096


class _TreeLevel(NamedTuple):
    """The nodes of one tree at one depth, from left to right. Split and leaf indices are global to the model."""

    is_split: np.ndarray
    tests: np.ndarray
    leaves: np.ndarray


class _TreeArrays(NamedTuple):
    """Each tree's levels, the feature and threshold of each distinct split, and each leaf's weighted prediction."""

    levels: list[list[_TreeLevel]]
    features: np.ndarray
    thresholds: np.ndarray
    predictions: np.ndarray


def mean_responses(
    model: FittedModel, rows: DataFrame, points: Sequence[tuple[str, float]]
) -> DataFrame:
    """Return the row count and mean prediction per ``point``, an index into the (feature, value) pairs in ``points``.

    ``model`` must wrap one of the ``TREE_MODELS``. Each task reduces its partition to one total per point.
    """
    spark = rows.sparkSession
    features = list(model.features)
    trees = _build_tree_arrays(read_nodes(spark, model), features)
    divisor = (
        len(trees.levels)
        if isinstance(model.regressor, RandomForestRegressionModel)
        else 1
    )
    feature_indices = np.array([features.index(feature) for feature, _ in points], int)
    values = np.array([value for _, value in points], float)

    # Serialize with cloudpickle first: broadcasts pickle classes by reference, and executors may lack this module.
    broadcast_trees = spark.sparkContext.broadcast(cloudpickle.dumps(trees))
    totals_df = rows.selectExpr(
        *(f"double({quoted(name)})" for name in features)
    ).mapInArrow(
        partial(_sum_partition_predictions, broadcast_trees, feature_indices, values),
        "point bigint, n bigint, total double",
    )
    return totals_df.groupBy("point").agg(
        F.sum("n"), F.sum("total") / F.sum("n") / divisor
    )


def _build_tree_arrays(nodes: Sequence[Node], features: Sequence[str]) -> _TreeArrays:
    levels, splits, predictions = {}, {}, []
    sorted_nodes = sorted(nodes, key=lambda node: (node.tree, node.node))
    for (tree_id, _), level in groupby(
        sorted_nodes, lambda node: (node.tree, node.depth)
    ):
        is_split = []
        split_indices = []
        first_leaf = len(predictions)
        for node in level:
            is_split.append(node.feature is not None)
            if node.feature is None:
                predictions.append(node.weight * node.prediction)
            else:
                split_indices.append(
                    splits.setdefault(
                        (features.index(node.feature), node.threshold), len(splits)
                    )
                )
        leaves = np.arange(first_leaf, len(predictions))
        levels.setdefault(tree_id, []).append(
            _TreeLevel(np.array(is_split), np.array(split_indices, int), leaves)
        )
    split_features, thresholds = np.reshape(list(splits), (-1, 2)).T
    return _TreeArrays(
        list(levels.values()),
        split_features.astype(int),
        thresholds,
        np.array(predictions),
    )


def _sum_partition_predictions(
    sent: Broadcast,
    varied: np.ndarray,
    values: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trees, n_rows = cloudpickle.loads(sent.value), 0
    leaf_counts = {
        feature: np.zeros(len(trees.predictions), np.int64) for feature in set(varied)
    }
    for batch in batches:
        n_rows += batch.num_rows
        feature_matrix = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            _accumulate_leaf_counts(
                trees, feature_matrix[:, start : start + _BLOCK_ROWS], leaf_counts
            )
    if not n_rows:
        return

    totals = np.zeros(len(values))
    for point, (feature, value) in enumerate(zip(varied, values, strict=True)):
        is_other = trees.features != feature
        goes_left = value <= trees.thresholds
        for leaves, reachable in _iter_leaf_masks(
            trees, np.array(True), is_other | goes_left, is_other | ~goes_left
        ):
            totals[point] += (
                leaf_counts[feature][leaves[reachable]]
                @ trees.predictions[leaves[reachable]]
            )
    yield pa.record_batch(
        {
            "point": np.arange(len(values)),
            "n": np.full(len(values), n_rows),
            "total": totals,
        }
    )


def _accumulate_leaf_counts(
    trees: _TreeArrays, block: np.ndarray, leaf_counts: dict[int, np.ndarray]
) -> None:
    """Accumulate, per varied feature and leaf, the count of rows that meet the leaf's conditions on other features."""
    all_rows_mask = _pack_bits(np.ones((1, block.shape[1]), bool))[0]
    goes_left = _pack_bits(block[trees.features] <= trees.thresholds[:, None])
    for feature, counts in leaf_counts.items():
        is_varied = (trees.features == feature)[:, None]
        left, right = (
            np.where(is_varied, all_rows_mask, side) for side in (goes_left, ~goes_left)
        )
        for leaves, masks in _iter_leaf_masks(trees, all_rows_mask, left, right):
            counts[leaves] += np.bitwise_count(masks).sum(axis=1, dtype=np.int64)


def _iter_leaf_masks(
    trees: _TreeArrays, root_mask: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield leaf indices and masks by propagating ``root_mask`` through each split's ``left`` and ``right`` masks."""
    for levels in trees.levels:
        masks = root_mask[None]
        for is_split, splits, leaves in levels:
            if leaves.size:
                yield leaves, masks[~is_split]
                masks = masks[is_split]
            masks = np.stack(
                [masks & left[splits], masks & right[splits]], axis=1
            ).reshape(-1, *root_mask.shape)


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of ``flags`` into 64-bit words."""
    packed = np.packbits(flags, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)

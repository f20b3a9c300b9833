"""Train decision trees, random forests and boosted trees on large datasets, with the same result as MLlib's ``fit``.

MLlib keeps several objects per row and visits them once per tree and level. Here each partition is encoded once for
all fits, and each fit caches it as a few arrays, with one byte per feature and per bootstrap count. Each level is one
Spark job: every partition sums its labels per node and bin, the non-empty histogram cells are merged by node, and the
best splits are collected to the driver.
"""

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import TypeVar

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame

from placecast.concurrency import run_concurrently
from placecast.functions.numeric import quoted
from placecast.models import histograms
from placecast.models.histograms import (
    LAST_BIN,
    MAX_BATCH_SIZE,
    TreeLevel,
    SplitRules,
    variance,
)
from placecast.models.regressors import TARGET_COLUMN, FittedModel
from placecast.models.tree_draws import (
    FeatureSubsets,
    bootstrap_counts,
    sampled_thresholds,
)
from placecast.models.tree_export import MODEL_CLASS_BY_REGRESSOR, Tree, as_model
from placecast.operators.splitting import FOLD

T = TypeVar("T")

# Parameters that are supported at any value or do not affect the model. All others must be at their defaults.
_SIZE_PARAMETERS = {"maxDepth", "maxBins", "numTrees", "maxIter", "minInstancesPerNode"}
_SUPPORTED_PARAMETERS = _SIZE_PARAMETERS | {
    "minInfoGain",
    "stepSize",
    "seed",
    "cacheNodeIds",
    "checkpointInterval",
}

# Trees are stored as arrays preallocated for every possible node.
_MAX_LEAVES = 2**16

# MLlib's size estimate for one histogram cell. A level exceeding ``maxMemoryInMB`` samples features in another order.
_CELL_BYTES = 32

# Maximum number of cells in a single merge, across all partitions. Larger levels are shuffled in batches of nodes.
_CELLS_PER_MERGE = 4_000_000

# Task startup can cost more than aggregating one block for a level, so each task processes up to this many blocks.
_BLOCKS_PER_TASK = 6


def can_pack(regressor: Estimator, n_features: int) -> bool:
    """Return whether ``PackedTrees`` produces exactly the same model as ``regressor.fit``."""
    if type(regressor) not in MODEL_CLASS_BY_REGRESSOR:
        return False
    defaults = type(regressor)()
    overrides = {
        param.name: value
        for param, value in regressor.extractParamMap().items()
        if param.name not in _SUPPORTED_PARAMETERS
        and not (
            defaults.hasDefault(param.name)
            and value == defaults.getOrDefault(param.name)
        )
    }
    n_leaves = 2 ** regressor.getMaxDepth()
    n_bins = regressor.getMaxBins()
    if n_bins > LAST_BIN + 1 or (
        isinstance(regressor, GBTRegressor) and regressor.getMaxIter() < 1
    ):
        return False
    if not isinstance(regressor, RandomForestRegressor):
        return not overrides and 1 < n_leaves <= _MAX_LEAVES
    n_trees = regressor.getNumTrees()
    last_level_bytes = (
        n_trees
        * n_leaves
        // 2
        * _feature_subset_size(n_features)
        * n_bins
        * _CELL_BYTES
    )
    within_limits = (
        n_trees * n_leaves <= _MAX_LEAVES
        and last_level_bytes <= regressor.getMaxMemoryInMB() * 2**20
    )
    return (
        overrides in ({}, {"featureSubsetStrategy": "onethird"})
        and min(n_trees, n_leaves) > 1
        and within_limits
    )


class PackedTrees(ExitStack):
    """Context manager that fits trees on folds of the cached ``rows``, sharing encoded data and random samples."""

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        fold_sizes: Mapping[int | None, int],
    ) -> None:
        super().__init__()
        self._rows = rows
        self._features = features
        self._fold_sizes = fold_sizes
        self._shared: dict[Hashable, object] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    def fit(self, regressor: Estimator, without_fold: int | None) -> FittedModel:
        """Fit a regressor accepted by ``can_pack``, optionally excluding one fold."""
        trees = self._trees(regressor, without_fold)
        thresholds = self._thresholds(regressor, without_fold)
        model = as_model(
            self._rows.sparkSession,
            regressor,
            trees,
            _tree_weights(regressor),
            thresholds,
        )
        return FittedModel(self._features, model)

    def validate(self, regressors: Sequence[Estimator], fold: int) -> list[float]:
        """Train on the other folds and return each regressor's RMSE on ``fold``, computed on the packed partitions.

        If several ``regressors`` are given, they must be single trees that differ only in depth.
        """
        depths = [regressor.getMaxDepth() for regressor in regressors]
        deepest = regressors[np.argmax(depths)]
        trees = self._trees(deepest, fold)
        weights = np.array(_tree_weights(deepest))
        effective_weights = (
            weights / len(weights)
            if isinstance(deepest, RandomForestRegressor)
            else weights
        )
        models = [_finished(trees, depth, effective_weights) for depth in depths]
        blocks = self._columns().map(
            partial(histograms.fold_block, self._thresholds(deepest, fold), fold)
        )
        squared_errors = blocks.map(
            partial(histograms.squared_errors, models)
        ).collect()
        return np.sqrt(np.sum(squared_errors, axis=0) / self._fold_sizes[fold]).tolist()

    def _trees(self, regressor: Estimator, without_fold: int | None) -> list[Tree]:
        if isinstance(regressor, RandomForestRegressor):
            return self._forest(regressor, without_fold)
        blocks, rules = self._blocks(regressor, without_fold)
        with ExitStack() as stack:
            if isinstance(regressor, GBTRegressor):
                # Boosting makes many short passes and its folds run concurrently, so each needs only some of the cores.
                coalesced = _coalesce_blocks(blocks, 1 if without_fold is None else 0.5)
                return _fit_boosted_trees(
                    stack,
                    coalesced,
                    rules,
                    regressor.getMaxDepth(),
                    _tree_weights(regressor),
                )
            return _grow(
                _persist_blocks(stack, _coalesce_blocks(blocks)),
                rules,
                regressor.getMaxDepth(),
            )

    def _forest(
        self, regressor: RandomForestRegressor, without_fold: int | None
    ) -> list[Tree]:
        spark = self._rows.sparkSession
        n_features = len(self._features)
        seed = regressor.getSeed()
        n_trees = regressor.getNumTrees()
        depth = regressor.getMaxDepth()
        subsets = self._once(
            ("subsets", seed),
            partial(
                FeatureSubsets,
                spark,
                n_features,
                _feature_subset_size(n_features),
                seed,
            ),
        )

        def grow_forest() -> list[Tree]:
            blocks, rules = self._blocks(regressor, without_fold)
            bootstrapped = blocks.zip(self._bootstraps(n_trees, seed)).map(
                partial(histograms.with_draws, n_trees)
            )
            with ExitStack() as stack:
                return _grow(
                    _persist_blocks(stack, _coalesce_blocks(bootstrapped)),
                    rules,
                    depth,
                    n_trees,
                    subsets,
                )

        # Deeper levels need many feature subsets, so precompute them while the upper levels are being trained.
        return run_concurrently(
            spark, [grow_forest, partial(subsets.between, 0, n_trees << depth)]
        )[0]

    def _blocks(
        self, regressor: Estimator, without_fold: int | None
    ) -> tuple[RDD, SplitRules]:
        thresholds = self._thresholds(regressor, without_fold)
        bins_per_feature = np.array(
            [len(feature_thresholds) + 1 for feature_thresholds in thresholds]
        )
        partitions = self._columns().getNumPartitions()
        rules = SplitRules(
            bins_per_feature,
            regressor.getMinInstancesPerNode(),
            regressor.getMinInfoGain(),
            partitions,
        )
        return (
            self._columns().map(
                partial(histograms.training_block, thresholds, without_fold)
            ),
            rules,
        )

    def _columns(self) -> RDD:
        def encode_columns() -> RDD:
            columns = [*self._features, TARGET_COLUMN, FOLD]
            cast_df = self._rows.selectExpr(
                *(f"double({quoted(name)}) AS c{i}" for i, name in enumerate(columns))
            )
            encoded_df = cast_df.mapInArrow(
                partial(histograms.encode, len(columns)), "values binary, codes binary"
            )
            return _persist_blocks(
                self, encoded_df.rdd.mapPartitions(histograms.as_columns)
            )

        return self._once("columns", encode_columns)

    def _thresholds(
        self, regressor: Estimator, without_fold: int | None
    ) -> list[np.ndarray]:
        excluded_folds = () if without_fold is None else (without_fold, None)
        n_rows = sum(
            size
            for fold, size in self._fold_sizes.items()
            if fold not in excluded_folds
        )
        max_partition_rows = self._once(
            "longest", lambda: self._columns().map(histograms.count_rows).max()
        )
        sample = partial(
            sampled_thresholds,
            regressor,
            self._columns(),
            max_partition_rows,
            without_fold,
            n_rows,
        )
        return self._once(
            ("thresholds", without_fold, regressor.getMaxBins(), regressor.getSeed()),
            sample,
        )

    def _bootstraps(self, n_trees: int, seed: int) -> RDD:
        """Return bootstrap counts in each partition's row order, so a fit on fewer rows uses a prefix of them."""

        def materialize_counts() -> RDD:
            counts = _persist_blocks(self, bootstrap_counts(self._rows, n_trees, seed))
            # Cache eagerly, or concurrent fits each recompute this on their own executor or hold a core while waiting.
            counts.count()
            return counts

        return self._once(("bootstraps", n_trees, seed), materialize_counts)

    def _once(self, key: Hashable, factory: Callable[[], T]) -> T:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._shared:
                self._shared[key] = factory()
            return self._shared[key]


def _feature_subset_size(n_features: int) -> int:
    return math.ceil(n_features / 3)


def _tree_weights(regressor: Estimator) -> list[float]:
    if isinstance(regressor, GBTRegressor):
        return [1.0, *[regressor.getStepSize()] * (regressor.getMaxIter() - 1)]
    return [1.0] * (
        regressor.getNumTrees() if isinstance(regressor, RandomForestRegressor) else 1
    )


def _finished(
    trees: Sequence[Tree], depth: int, weights: Sequence[float]
) -> tuple[TreeLevel, np.ndarray]:
    """Return the splits and weighted node predictions that tasks need to score ``trees`` truncated at ``depth``."""
    split_features, split_bins, *_ = zip(*trees, strict=True)
    contributions = [
        tree.predictions() * weight for tree, weight in zip(trees, weights, strict=True)
    ]
    splits = (
        np.array(values)[:, : 1 << depth] for values in (split_features, split_bins)
    )
    return TreeLevel(depth, *splits, {}, {}), np.array(contributions)[:, : 2 << depth]


def _coalesce_blocks(blocks: RDD, core_fraction: float = 1) -> RDD:
    """Coalesce ``blocks`` into as few task waves as possible, each using ``core_fraction`` of the cores."""
    n_cores = math.ceil(blocks.context.defaultParallelism * core_fraction)
    n_waves = math.ceil(blocks.getNumPartitions() / (n_cores * _BLOCKS_PER_TASK))
    return blocks.mapPartitionsWithIndex(histograms.with_partition).coalesce(
        n_cores * n_waves
    )


def _persist_blocks(stack: ExitStack, blocks: RDD) -> RDD:
    stack.callback(blocks.unpersist)
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def _fit_boosted_trees(
    stack: ExitStack,
    blocks: RDD,
    rules: SplitRules,
    depth: int,
    weights: Sequence[float],
) -> list[Tree]:
    """Fit one tree per weight, each on the residuals of the weighted sum of the previous trees."""
    trees, previous_blocks = [], None
    for weight in weights:
        (tree,) = _grow(_persist_blocks(stack, blocks), rules, depth)
        trees.append(tree)
        if previous_blocks is not None:
            previous_blocks.unpersist()
        final_level, (contributions,) = _finished([tree], depth, [weight])
        add_tree = partial(histograms.with_tree_added, final_level, contributions)
        previous_blocks = blocks
        blocks = blocks.map(add_tree)
    return trees


def _grow(
    blocks: RDD,
    rules: SplitRules,
    max_depth: int,
    n_trees: int = 1,
    subsets: FeatureSubsets | None = None,
) -> list[Tree]:
    """Grow ``n_trees`` together, level by level. Nodes use all features, or consume ``subsets`` in queue order."""
    shape = (n_trees, 2 << max_depth)
    n_features = len(rules.widths)
    split_features = np.zeros(shape, np.min_scalar_type(n_features))
    split_bins = np.full(shape, LAST_BIN, np.uint8)
    trees = list(
        map(
            Tree,
            split_features,
            split_bins,
            np.zeros(shape),
            np.zeros((n_trees, 3, shape[1])),
        )
    )
    queue, offset = {
        tree_id: np.array([1], np.int32) for tree_id in reversed(range(n_trees))
    }, 0
    for depth in range(max_depth):
        *starts, n_nodes = np.cumsum([len(nodes) for nodes in queue.values()]).tolist()
        candidates = (
            subsets.between(offset, offset + n_nodes)
            if subsets
            else np.tile(range(n_features), (n_nodes, 1))
        )
        candidates_by_tree = dict(
            zip(
                queue,
                np.split(candidates.astype(split_features.dtype), starts),
                strict=True,
            )
        )
        level = TreeLevel(
            depth,
            split_features[:, : 1 << depth],
            split_bins[:, : 1 << depth],
            queue,
            candidates_by_tree,
        )
        offset += n_nodes

        variances = (
            {
                tree_id: variance(trees[tree_id].sums[:, nodes])
                for tree_id, nodes in queue.items()
            }
            if depth
            else None
        )
        for (tree_id, start), gains, *split in _choose_splits(
            blocks, level, variances, rules
        ):
            _record_splits(
                trees[tree_id],
                queue[tree_id][start : start + len(gains)],
                gains,
                *split,
            )

        # Nodes are processed in LIFO order.
        tree_order = reversed(subsets.turns(list(queue)) if subsets else list(queue))
        queue = {
            tree_id: nodes
            for tree_id in tree_order
            if len(nodes := _splittable_children(trees[tree_id], queue[tree_id])[::-1])
        }
        if not queue:
            break
    return trees


def _choose_splits(
    blocks: RDD,
    level: TreeLevel,
    variances: dict[int, np.ndarray] | None,
    rules: SplitRules,
) -> list[tuple]:
    """Compute ``best_splits`` for all active nodes in a single pass over the data."""
    bin_offsets = np.append(
        0, rules.widths[np.vstack(list(level.tried.values()))].max(axis=0).cumsum()
    )
    cells_per_node = rules.partitions * int(bin_offsets[-1])
    batch_size = min(max(_CELLS_PER_MERGE // cells_per_node, 1), MAX_BATCH_SIZE)
    partial_histograms = blocks.flatMap(
        partial(histograms.sum_labels, level, bin_offsets, batch_size)
    )
    find_best_splits = partial(
        histograms.best_splits, level.tried, variances, rules, bin_offsets, batch_size
    )

    n_batches = math.ceil(sum(map(len, level.nodes.values())) / batch_size)
    if n_batches == 1 and cells_per_node <= _CELLS_PER_MERGE:
        histograms_by_key = defaultdict(list)
        for key, histogram in partial_histograms.collect():
            histograms_by_key[key].append(histogram)
        return list(map(find_best_splits, histograms_by_key.items()))
    splits_rdd = partial_histograms.groupByKey(min(n_batches, rules.partitions)).map(
        find_best_splits
    )
    splits = splits_rdd.collect()
    splits_rdd.cleanShuffleDependencies()
    return splits


def _record_splits(
    tree: Tree,
    nodes: np.ndarray,
    gains: np.ndarray,
    split_features: np.ndarray,
    split_bins: np.ndarray,
    parent_sums: np.ndarray,
    left_sums: np.ndarray,
    right_sums: np.ndarray,
) -> None:
    if nodes[0] == 1:
        tree.sums[:, nodes] = parent_sums
    tree.gain[nodes], is_split = gains, gains > 0
    split_nodes = nodes[is_split]
    tree.feature[split_nodes], tree.cut[split_nodes] = (
        split_features[is_split],
        split_bins[is_split],
    )
    tree.sums[:, 2 * split_nodes], tree.sums[:, 2 * split_nodes + 1] = (
        left_sums[:, is_split],
        right_sums[:, is_split],
    )


def _splittable_children(tree: Tree, nodes: np.ndarray) -> np.ndarray:
    """Return the children of ``nodes`` that have non-zero label variance."""
    split_nodes = nodes[tree.gain[nodes] > 0]
    children = np.column_stack([2 * split_nodes, 2 * split_nodes + 1]).ravel()
    return children[np.abs(variance(tree.sums[:, children])) >= np.finfo(float).eps]

"""Fit regressors concurrently from a single cached copy of the training data.

MLlib samples thresholds and bootstraps per partition, so a tree depends on the partitioning and order of its rows.
Here both are determined by the data alone, regardless of input files, core count or concurrent fits.
"""

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placecast.concurrency import run_concurrently
from placecast.functions.numeric import quoted
from placecast.models.linear import LinearModel, LinearRegressor, solve
from placecast.models.packed_trees import PackedTrees, can_pack
from placecast.models.regressors import (
    TARGET_COLUMN,
    VECTOR_COLUMN,
    FittedModel,
    assemble_features,
)
from placecast.models.store import AnyModel
from placecast.operators.layout import (
    count_rows_and_find_skewed_buckets,
    repartition_deterministically,
)
from placecast.operators.moments import compute_moments
from placecast.operators.splitting import FOLD
from placecast.schema import FEATURES, LABEL

T = TypeVar("T")
Regressor = Estimator | LinearRegressor

# Every partition emits its own histograms for every tree node, so prefer fewer, larger partitions.
_PARTITION_ROWS = 500_000
_MIN_PARTITIONS = 4

# At this many rows per core, a single fit saturates the cores and running fits concurrently gives no speedup.
_ROWS_PER_CORE = 500_000

# Packing produces identical trees. It needs enough rows to amortise its setup, and a partition must fit in task memory.
_MIN_PACKED_ROWS = 1_000_000
_MAX_PACKED_PARTITION_ROWS = 2_000_000

# Packed copies are small, so a few fits can run concurrently to use the idle time between tree levels.
_MAX_CONCURRENT_PACKED_FITS = 3

# Cached DataFrames of the active training sets, keyed by object id.
_active_caches: dict[int, DataFrame] = {}
_active_caches_lock = threading.Lock()


@dataclass(frozen=True)
class TrainingSet:
    """Training data that is ``cached`` for repeated fits and exposed as ``vectors`` for MLlib.

    For large datasets, trees are trained on ``packed`` copies and the cache has one column per feature instead.
    """

    cached: DataFrame
    features: Sequence[str]
    fold_sizes: Counter[int]
    packed: PackedTrees | None
    unpacked_fits: threading.Semaphore

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the cached DataFrame."""
        return self.cached.sparkSession

    @property
    def vectors(self) -> DataFrame:
        """The training data as ``VECTOR_COLUMN``, ``TARGET_COLUMN`` and ``FOLD``."""
        return (
            self.cached
            if self.packed is None
            else _to_vectors(self.cached, self.features)
        )

    def packs(self, regressor: Regressor) -> bool:
        """Return whether ``regressor`` is fitted on packed data."""
        return self.packed is not None and can_pack(regressor, len(self.features))

    def fit(self, regressor: Regressor, without_fold: int | None = None) -> AnyModel:
        """Fit a linear or MLlib regressor, optionally excluding one fold."""
        if isinstance(regressor, LinearRegressor):
            return regressor.fit(
                self._by_name(_exclude_fold(self.cached, without_fold)),
                self.features,
                TARGET_COLUMN,
            )
        has_rows = self.fold_sizes.total() > self.fold_sizes[without_fold]
        if has_rows and self.packs(regressor):
            return self.packed.fit(regressor, without_fold)
        with self.unpacked_fits:
            return FittedModel(
                self.features,
                (
                    regressor.fit(_exclude_fold(self.vectors, without_fold))
                    if has_rows
                    else None
                ),
            )

    def fit_each(self, regressors: Mapping[str, Regressor]) -> dict[str, AnyModel]:
        """Fit each regressor on all rows and return the models by name."""
        models = self.share(
            [
                partial(TrainingSet.fit, regressor=regressor)
                for regressor in regressors.values()
            ]
        )
        return dict(zip(regressors, models, strict=True))

    def fit_linear(
        self, regressors: Sequence[LinearRegressor], without_fold: int
    ) -> list[LinearModel]:
        """Fit several linear regressors in a single scan, excluding one fold."""
        moments = compute_moments(
            self._by_name(_exclude_fold(self.cached, without_fold)),
            [*self.features, TARGET_COLUMN],
        )
        return [
            solve(moments, self.features, TARGET_COLUMN, reg.penalty, reg.l1_share)
            for reg in regressors
        ]

    def fold_rows(self, fold: int) -> DataFrame:
        """Return the rows of one fold, with ``TARGET_COLUMN`` and one column per feature."""
        return self._by_name(self.cached.filter(col(FOLD) == fold))

    def predict_fold(self, model: AnyModel, fold: int) -> DataFrame:
        """Return the rows of one fold, with ``TARGET_COLUMN`` and the model's prediction."""
        if isinstance(model, FittedModel):
            return model.predict(self.vectors.filter(col(FOLD) == fold))
        return model.score(self.fold_rows(fold))

    def share(self, jobs: Sequence[Callable[["TrainingSet"], T]]) -> list[T]:
        """Run ``jobs`` on this training set, concurrently if there are idle cores. Results are the same either way.

        Each unpacked fit caches its own large copy of the data, so they run sequentially when one saturates the cores.
        """
        parallelism = max(
            _fit_parallelism(self.spark, self.fold_sizes.total()),
            1 if self.packed is None else _MAX_CONCURRENT_PACKED_FITS,
        )
        return run_concurrently(
            self.spark,
            [partial(job, self) for job in jobs],
            max(1, min(len(jobs), parallelism)),
        )

    def _by_name(self, rows: DataFrame) -> DataFrame:
        if self.packed is not None:
            return rows.drop(FOLD)
        feature_exprs = (
            f"{VECTOR_COLUMN}[{index}] AS {quoted(name)}"
            for index, name in enumerate(self.features)
        )
        return rows.withColumn(
            VECTOR_COLUMN, vector_to_array(VECTOR_COLUMN)
        ).selectExpr(TARGET_COLUMN, *feature_exprs)


def _to_vectors(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return assemble_features(rows, features).select(VECTOR_COLUMN, TARGET_COLUMN, FOLD)


def _exclude_fold(rows: DataFrame, fold: int | None) -> DataFrame:
    return rows if fold is None else rows.filter(col(FOLD) != fold)


def _fit_parallelism(spark: SparkSession, n_rows: int) -> int:
    """Return the number of concurrent unpacked fits on ``n_rows`` rows needed to saturate the cores."""
    return max(
        1, spark.sparkContext.defaultParallelism * _ROWS_PER_CORE // max(n_rows, 1)
    )


def default_partitions(n_rows: int) -> int:
    """Return the partition count for ``n_rows`` training rows, targeting about 80 MB per cached partition."""
    return max(_MIN_PARTITIONS, math.ceil(n_rows / _PARTITION_ROWS))


@contextmanager
def training_set(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    partitions: int | None = None,
) -> Iterator[TrainingSet]:
    """Build a ``TrainingSet`` from rows with finite features and label, and cache it until the context exits.

    Like the seed, ``partitions`` affects the fitted trees. Every fit uses all partitions, and the count defaults to
    ``default_partitions``. If there is no ``FOLD`` column, all rows are assigned to fold 0.
    """
    fold_expr = FOLD if FOLD in rows.columns else f"0 AS {FOLD}"
    feature_exprs = (f"double({quoted(name)}) AS {quoted(name)}" for name in features)
    projected_df = rows.selectExpr(
        f"double({quoted(label)}) AS {TARGET_COLUMN}", *feature_exprs, fold_expr
    )
    n_rows, skewed_buckets = count_rows_and_find_skewed_buckets(projected_df)
    partitions = partitions or default_partitions(n_rows)
    partitioned_df = repartition_deterministically(
        projected_df, [TARGET_COLUMN, *features], partitions, skewed_buckets
    )
    should_pack = _MIN_PACKED_ROWS <= n_rows <= partitions * _MAX_PACKED_PARTITION_ROWS
    with _shared_cache(
        partitioned_df if should_pack else _to_vectors(partitioned_df, features)
    ) as cached_df:
        fold_sizes = Counter(dict(cached_df.groupBy(FOLD).count().collect()))
        unpacked_fit_semaphore = threading.Semaphore(
            _fit_parallelism(rows.sparkSession, n_rows)
        )
        with (
            PackedTrees(cached_df, features, fold_sizes)
            if should_pack
            else nullcontext()
        ) as packed:
            yield TrainingSet(
                cached_df, features, fold_sizes, packed, unpacked_fit_semaphore
            )


@contextmanager
def _shared_cache(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Equivalent plans share a cache entry, so only the last user unpersists it."""
    with _active_caches_lock:
        _active_caches[id(rows)] = rows.cache()
    try:
        yield rows
    finally:
        with _active_caches_lock:
            del _active_caches[id(rows)]
            if not any(map(rows.sameSemantics, _active_caches.values())):
                rows.unpersist()


def fit_regressor(
    regressor: Regressor,
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    partitions: int | None = None,
) -> AnyModel:
    """Fit one regressor on ``rows``, whose features and label must be finite."""
    with training_set(rows, features, label, partitions) as training:
        return training.fit(regressor)

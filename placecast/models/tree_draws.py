"""Random sampling for tree models: split thresholds, bootstrap samples and per-node feature subsets.

Sampling runs in Spark with the seeds MLlib would use, so a given seed produces the same model here and in MLlib.
PySpark does not wrap these JVM calls; ``tests/test_packed_trees.py`` fails if a new Spark version changes them.
"""

import json
import threading
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, monotonically_increasing_id, sequence

from placecast.models.histograms import count_draws, sampled_features

# The lower bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_INDEX_BITS = 33

_SUBSET_BATCH_SIZE = 128

# Thresholds are computed from a sample of about this many rows, or the bin count squared if that is larger.
_SAMPLE_ROWS = 10_000


def sampled_thresholds(
    regressor: Estimator,
    columns: RDD,
    longest: int,
    without_fold: int | None,
    n_rows: int,
) -> list[np.ndarray]:
    """Return the candidate split thresholds that ``regressor`` would use for each feature, in ascending order.

    ``columns`` holds ``n_rows`` training rows, with at most ``longest`` per partition. Spark samples row indices, so
    only the sampled rows are decoded.
    """
    sc = columns.context
    n_partitions = columns.getNumPartitions()
    n_bins = min(regressor.getMaxBins(), n_rows)
    fraction = min(max(n_bins * n_bins, _SAMPLE_ROWS) / n_rows, 1.0)
    seed = sc._jvm.org.apache.spark.util.random.XORShiftRandom(
        regressor.getSeed()
    ).nextInt()
    index_rdd = (
        sc._jsc.sc()
        .range(0, n_partitions * longest, 1, n_partitions)
        .sample(False, fraction, seed)
    )
    row_indices = np.array(
        json.loads(sc._jvm.java.util.Arrays.toString(index_rdd.collect())), int
    )
    sample = columns.mapPartitionsWithIndex(
        partial(sampled_features, row_indices, longest, without_fold)
    ).collect()
    return [
        _quantile_thresholds(values, fraction * n_rows, n_bins)
        for values in np.hstack(sample)
    ]


def _quantile_thresholds(
    sample: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that split a sample into at most ``n_bins`` bins of roughly equal frequency.

    The number of zeros is inferred as ``expected_size`` minus the number of nonzero values.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    n_zeros = expected_size - counts.sum()
    if n_zeros > np.finfo(float).eps * counts.sum() * 100:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    split_indices = []
    target_count = expected_size / n_bins
    for index, (cumulative_count, next_cumulative_count) in enumerate(
        pairwise(counts.cumsum().tolist())
    ):
        if abs(cumulative_count - target_count) < abs(
            next_cumulative_count - target_count
        ):
            split_indices.append(index)
            target_count += expected_size / n_bins
    return midpoints[split_indices]


def bootstrap_counts(df: DataFrame, trees: int, seed: int) -> RDD:
    """Count how often each row is sampled for each tree, returning one ``count_draws`` result per partition."""
    spark = df.sparkSession
    jvm = spark._jvm
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    class_tag = spark._jvm.scala.reflect.ClassTag
    index_df = df.select(
        (monotonically_increasing_id() % 2**_ROW_INDEX_BITS).alias("row")
    )
    per_tree_df = index_df.withColumn("tree", explode(sequence(lit(0), lit(trees - 1))))
    low_byte_df = per_tree_df.selectExpr(
        "0 AS _1", f"tinyint(((row * {trees} + tree + 128) & 255) - 128) AS _2"
    )
    pair_rdd = getattr(low_byte_df._jdf, "as")(
        encoders.tuple(encoders.INT(), encoders.BYTE())
    ).rdd()
    pair_ops = jvm.org.apache.spark.rdd.PairRDDFunctions
    fractions = jvm.PythonUtils.toScalaMap({0: 1.0})
    sampled_rdd = pair_ops(
        pair_rdd, class_tag.Int(), class_tag.Byte(), None
    ).sampleByKey(True, fractions, seed + 1)
    per_partition_rdd = (
        pair_ops(sampled_rdd, class_tag.Int(), class_tag.Byte(), None).values().glom()
    )
    samples_df = DataFrame(
        spark._jsparkSession.createDataset(per_partition_rdd, encoders.BINARY()).toDF(),
        spark,
    )
    return samples_df.rdd.map(count_draws)


class FeatureSubsets:
    """A seeded sequence of subsets of ``size`` features out of ``n_features``, sampled once and shared across fits."""

    def __init__(
        self, spark: SparkSession, n_features: int, size: int, seed: int
    ) -> None:
        self._jvm, self._size = spark._jvm, size
        self._features = getattr(
            self._jvm, "scala.collection.immutable.Range$Exclusive"
        )(0, n_features, 1)
        self._seeds = self._jvm.java.util.Random(seed)
        self._drawn: list[list[int]] = []
        self._lock = threading.Lock()

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the ``[start:stop]`` slice of the sequence, one subset per row."""
        sample = (
            self._jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
        )
        to_string = self._jvm.java.util.Arrays.toString
        int_tag = self._jvm.scala.reflect.ClassTag.Int()
        while len(self._drawn) < stop:
            # Another thread may be sampling far ahead; the timeout lets us stop waiting once it reaches ``stop``.
            if self._lock.acquire(timeout=0.01):
                try:
                    seeds = json.loads(
                        to_string(self._seeds.longs(_SUBSET_BATCH_SIZE).toArray())
                    )
                    subsets = (
                        sample(
                            self._features.iterator(), self._size, seed, int_tag
                        )._1()
                        for seed in seeds
                    )
                    self._drawn += [json.loads(to_string(subset)) for subset in subsets]
                finally:
                    self._lock.release()
        return np.array(self._drawn[start:stop])

    def turns(self, trees: Sequence[int]) -> list[int]:
        """Return ``trees`` in Scala map iteration order, the order in which their child nodes are queued for subsets."""
        tree_map = self._jvm.scala.collection.mutable.HashMap()
        for tree_id in trees:
            tree_map.update(tree_id, tree_id)
        key_iterator = getattr(self._jvm.scala.collection.immutable.Map, "from")(
            tree_map
        ).keysIterator()
        return json.loads(key_iterator.mkString("[", ",", "]"))

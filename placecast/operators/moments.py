"""Single-pass means and covariances of many columns.

These are sufficient statistics for least squares, and the moments of two sets of rows can be merged into those
of their union. One scan therefore covers every fold, penalty and feature subset, and a stream can update them
incrementally with each batch.
"""

import sys
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from placecast.functions.numeric import quoted
from placecast.operators.layout import aggregation_salt

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOMENTS_DDL = "n bigint, mean array<double>, low array<double>, high array<double>, scatter array<double>"

# Products of values up to 2**_SAFE_EXPONENT can be summed over any table without overflow.
_SAFE_EXPONENT = 400


def _compute_scale_factors(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the power of two that scales each column into the safe range; 1 unless its values are extreme."""
    return np.ldexp(
        1.0, np.maximum(np.frexp(np.maximum(-low, high))[1] - _SAFE_EXPONENT, 0)
    )


@dataclass(frozen=True, eq=False)
class Moments:
    """Mergeable summary statistics for ``n`` rows.

    ``scatter`` holds the sums of products of deviations from ``mean``, scaled by factors derived from ``low`` and
    ``high``.
    """

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> Self:
        """Return the moments of an empty dataset."""
        zeros = np.zeros(len(columns))
        return cls(tuple(columns), 0, zeros, zeros, zeros, np.outer(zeros, zeros))

    @classmethod
    def of(cls, columns: Sequence[str], values: np.ndarray) -> Self:
        """Compute the moments of a non-empty array in which ``values[i]`` is column ``i``."""
        low, high = values.min(axis=1), values.max(axis=1)
        scales = _compute_scale_factors(low, high)
        centred = values / scales[:, None]
        mean = centred.mean(axis=1)
        centred -= mean[:, None]
        return cls(
            tuple(columns),
            values.shape[1],
            mean * scales,
            low,
            high,
            centred @ centred.T,
        )

    @classmethod
    def from_record(cls, columns: Sequence[str], record: Any) -> Self:
        """Deserialise a dict or Row in the format produced by ``to_record``."""
        mean, low, high, scatter = (
            np.array(record[name]) for name in ("mean", "low", "high", "scatter")
        )
        return cls(
            tuple(columns),
            record["n"],
            mean,
            low,
            high,
            scatter.reshape(len(columns), -1),
        )

    def to_record(self) -> dict[str, Any]:
        """Serialise to a dict matching the ``MOMENTS_DDL`` schema."""
        arrays = {
            name: getattr(self, name).ravel().tolist()
            for name in ("mean", "low", "high", "scatter")
        }
        return {"n": self.n, **arrays}

    def __add__(self, other: Self) -> Self:
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        scales = _compute_scale_factors(low, high)
        delta = other.mean / scales - self.mean / scales
        scatter = (
            self._scatter_in(scales)
            + other._scatter_in(scales)
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        return type(self)(
            self.columns,
            n,
            (self.mean / scales + delta * (other.n / n)) * scales,
            low,
            high,
            scatter,
        )

    def means(self, names: Sequence[str]) -> np.ndarray:
        """Return the means of the columns in ``names``; a constant column's mean is exactly its value."""
        return np.clip(self.mean, self.low, self.high)[self._positions(names)]

    def deviations(self, names: Sequence[str]) -> np.ndarray:
        """Return the population standard deviations of ``names``; exactly 0 for a constant column."""
        stddevs = np.sqrt(
            self.scatter.diagonal() / max(self.n, 1)
        ) * _compute_scale_factors(self.low, self.high)
        return (stddevs * (self.low < self.high))[self._positions(names)]

    def correlations(self, names: Sequence[str]) -> np.ndarray:
        """Return the correlation matrix of ``names``; entries involving a constant column are exactly 0."""
        positions = self._positions(names)
        norms = np.where(
            self.deviations(names) > 0,
            np.sqrt(self.scatter.diagonal()[positions]),
            np.inf,
        )
        return self.scatter[np.ix_(positions, positions)] / np.outer(norms, norms)

    def covariance(self, names: Sequence[str]) -> np.ndarray:
        """Return the population covariance matrix. Unlike ``correlations`` and ``deviations``, it can overflow."""
        return self.correlations(names) * np.outer(
            self.deviations(names), self.deviations(names)
        )

    def _scatter_in(self, scales: np.ndarray) -> np.ndarray:
        ratios = _compute_scale_factors(self.low, self.high) / scales
        return self.scatter * np.outer(ratios, ratios)

    def _positions(self, names: Sequence[str]) -> list[int]:
        return [self.columns.index(name) for name in names]


def compute_moments(rows: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns``, which must be finite, over all rows."""
    return moments_by(rows, columns, lit(0))[0]


def moments_by(
    rows: DataFrame, columns: Sequence[str], group: Column
) -> defaultdict[Hashable, Moments]:
    """Compute the moments of ``columns``, which must be finite, for each value of ``group``.

    ``group`` must be low-cardinality and non-null, like a fold or a game mode; looking up a missing key
    returns empty moments. Each task pre-aggregates its partition to one summary per group before the
    shuffle, so skew between groups does not matter.
    """
    columns = tuple(columns)
    cast_exprs = [
        f"double({quoted(name)}) AS value_{position}"
        for position, name in enumerate(columns)
    ]
    keyed_df = rows.withColumn("moments_group", group).selectExpr(
        "moments_group AS key", *cast_exprs
    )
    output_schema = (
        f"key {keyed_df.schema['key'].dataType.simpleString()}, {MOMENTS_DDL}"
    )

    partition_moments_df = keyed_df.mapInArrow(
        partial(_summarise_partition, columns), output_schema
    ).select("*", aggregation_salt())
    salted_moments_df = partition_moments_df.groupBy("key", "lane").applyInArrow(
        lambda summaries: _merge_salted_summaries(columns, summaries),
        partition_moments_df.schema,
    )

    moments_by_key = defaultdict(partial(Moments.empty, columns))
    for record in sorted(salted_moments_df.collect(), key=lambda record: record.lane):
        moments_by_key[record.key] += Moments.from_record(columns, record)
    return moments_by_key


def _summarise_partition(
    columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # One matrix product per batch is several times faster than a covar_pop aggregate per pair of columns.
    moments_by_key = defaultdict(partial(Moments.empty, columns))
    for batch in batches:
        keys = batch.column(0).dictionary_encode()
        codes = keys.indices.to_numpy()
        values = np.array([column.to_numpy() for column in batch.columns[1:]])
        for code, key in enumerate(keys.dictionary.to_pylist()):
            moments_by_key[key] += Moments.of(
                columns, values.compress(codes == code, axis=1)
            )
    if moments_by_key:
        records = pa.RecordBatch.from_pylist(
            [moments.to_record() for moments in moments_by_key.values()]
        )
        yield records.add_column(
            0, "key", pa.array(moments_by_key, keys.dictionary.type)
        )


def _merge_salted_summaries(columns: Sequence[str], summaries: pa.Table) -> pa.Table:
    records = summaries.to_pylist()
    merged = sum(
        (Moments.from_record(columns, record) for record in records),
        Moments.empty(columns),
    )
    return pa.Table.from_pylist([records[0] | merged.to_record()], summaries.schema)

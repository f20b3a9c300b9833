"""Column-level data profiling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    stddev_samp,
    when,
    xxhash64,
    zeroifnull,
)

from placecast.functions.numeric import is_finite, quoted
from placecast.operators.layout import (
    COLUMN_INDEX,
    VALUE,
    melt,
    aggregation_salt,
    complete_column_summary,
    with_total_group,
)
from placecast.operators.ordering import get_top_rows
from placecast.sources.tables import create_local_df

_PROFILE_DDL = (
    "position int, column_name string, data_type string, n_rows bigint, n_null bigint, n_nan bigint, "
    "n_infinite bigint"
)

# Bounds the quantile rank error to about 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# 2^14 registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and counts of null, NaN and infinite values."""
    # Rename columns by position to support files with duplicate column names.
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    count_exprs = []
    for name, data_type in renamed_df.dtypes:
        float_expr = name if data_type in ("float", "double") else "0D"
        conditions = (
            f"{name} IS NULL",
            f"isnan({float_expr})",
            f"abs({float_expr}) = double('Infinity')",
        )
        count_exprs.append(
            "array("
            + ", ".join(f"count_if({condition})" for condition in conditions)
            + ")"
        )
    n_rows, *counts = renamed_df.selectExpr("count(*)", *count_exprs).first()
    profile_rows = (
        (index + 1, *column, n_rows, *counts[index])
        for index, column in enumerate(df.dtypes)
    )
    return create_local_df(df.sparkSession, profile_rows, _PROFILE_DDL)


def compute_column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each column's finite values."""
    summary_df = (
        melt(df, columns)
        .filter(is_finite(VALUE))
        .groupBy(COLUMN_INDEX)
        .agg(
            count("*").alias("n"),
            avg(VALUE).alias("mean"),
            stddev_samp(VALUE).alias("stddev"),
            F.min(VALUE).alias("minimum"),
            F.max(VALUE).alias("maximum"),
        )
    )
    return complete_column_summary(summary_df, columns, "column_name", counts=["n"])


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the count of finite values and the approximate quantile for each column and probability ``p``."""
    sketches_df = (
        melt(df, columns, keep=[aggregation_salt()])
        .filter(is_finite(VALUE))
        .groupBy(COLUMN_INDEX, "lane")
        .agg(kll_sketch_agg_double(VALUE, _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy(COLUMN_INDEX)
        .agg(kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    ranks = lit([float(p) for p in probabilities])
    estimates_df = sketches_df.select(
        COLUMN_INDEX,
        kll_sketch_get_n_double("sketch").alias("n"),
        kll_sketch_get_quantile_double("sketch", ranks).alias("quantiles"),
    )
    return (
        complete_column_summary(estimates_df, columns, "column_name", counts=["n"])
        .select("*", posexplode(ranks).alias("position", "p"))
        .selectExpr("column_name", "p", "n", "quantiles[position] AS value")
    )


def approx_distinct_counts(
    df: DataFrame, group: str, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the exact ``n_rows`` and approximate distinct counts for each value of ``group``, and for 'all'.

    ``keys`` maps each output column to its key columns; keys containing a null are not counted.
    """

    def build_hll_sketch(columns: Sequence[str]) -> Column:
        # Hashing combines a composite key into one value and keeps empty strings, which the sketch would skip.
        is_complete_key = expr(
            " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
        )
        return hll_sketch_agg(
            when(is_complete_key, xxhash64(*columns)), _DISTINCT_SKETCH_BITS
        )

    sketches_df = df.groupBy(group, aggregation_salt()).agg(
        count("*").alias("n_rows"),
        *(build_hll_sketch(columns).alias(name) for name, columns in keys.items()),
    )
    return (
        with_total_group(sketches_df, group)
        .groupBy(group)
        .agg(
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
                for name in keys
            ),
        )
    )


def preview(df: DataFrame, size: int) -> DataFrame:
    """Return the first ``size`` rows sorted by all columns, nulls last, regardless of the storage layout.

    An upper bound is computed from the first column alone. Pushing it down as a filter lets the scan of the
    other columns skip nearly every row group of a large table.
    """
    first_column = col(quoted(df.columns[0]))
    sort_order = [asc_nulls_last(quoted(name)) for name in df.columns]
    n_non_null, upper_bound = (
        get_top_rows(df.select(first_column), sort_order[:1], size)
        .agg(count(first_column), F.max(first_column))
        .first()
    )
    return get_top_rows(
        df.filter(first_column <= upper_bound) if n_non_null == size else df,
        sort_order,
        size,
    )

"""Detect data drift between the training data and new scoring data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, try_divide

from placecast.functions.numeric import finite_or_null, is_finite
from placecast.operators.layout import (
    COLUMN_INDEX,
    VALUE,
    column_name,
    melt,
    complete_column_summary,
)
from placecast.operators.ordering import with_running_totals
from placecast.operators.profiling import compute_column_statistics

Ranges = Mapping[str, tuple[float, float] | tuple[None, None]]


def compute_distribution_drift(
    train_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare the distribution of each column's finite values between the training and scoring data.

    ``max_gap`` is the exact Kolmogorov-Smirnov statistic: the maximum absolute difference between the two empirical
    CDFs. The difference can only change at a distinct value, so only distinct values are sorted.
    """
    values_df = melt(train_df, columns, keep=[lit(True).alias("in_training")]).union(
        melt(scoring_df, columns, keep=[lit(False).alias("in_training")])
    )
    counts_df = (
        values_df.filter(is_finite(VALUE))
        .groupBy(COLUMN_INDEX, VALUE)
        .agg(
            expr("count_if(in_training) AS training"),
            expr("count_if(NOT in_training) AS scoring"),
        )
    )
    cdf_diff = try_divide("running_training", "total_training") - try_divide(
        "running_scoring", "total_scoring"
    )
    datasets = ("training", "scoring")
    summary_df = (
        with_running_totals(counts_df, [COLUMN_INDEX], col(VALUE), datasets)
        .groupBy(COLUMN_INDEX)
        .agg(
            *(expr(f"sum({name}) AS n_{name}") for name in datasets),
            *(
                expr(f"try_divide(sum({name} * {VALUE}), sum({name})) AS mean_{name}")
                for name in datasets
            ),
            F.max(F.abs(cdf_diff)).alias("max_gap"),
        )
    )
    return complete_column_summary(
        summary_df, columns, "feature", counts=["n_training", "n_scoring"]
    )


def compute_column_ranges(train_df: DataFrame, columns: Sequence[str]) -> Ranges:
    """Return each column's minimum and maximum finite value, or ``(None, None)`` if it has no finite values."""
    return {
        row.column_name: (row.minimum, row.maximum)
        for row in compute_column_statistics(train_df, columns).collect()
    }


def count_range_violations(df: DataFrame, ranges: Ranges, by: str) -> DataFrame:
    """Count null or non-finite values and out-of-range values per ``by`` group and column. Supports streaming."""
    columns = list(ranges)
    low, high = (
        lit(list(bounds)).cast("array<double>")[col(COLUMN_INDEX)]
        for bounds in zip(*ranges.values())
    )
    finite_value = finite_or_null(VALUE)
    return (
        melt(df, columns, keep=[by])
        .groupBy(by, COLUMN_INDEX)
        .agg(
            count("*").alias("n"),
            count_if(finite_value.isNull()).alias("n_unusable"),
            count_if(~finite_value.between(low, high)).alias("n_outside"),
            avg(finite_value).alias("mean"),
        )
        .select(
            by,
            column_name(columns).alias("feature"),
            "n",
            "n_unusable",
            "n_outside",
            "mean",
        )
    )

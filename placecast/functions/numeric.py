"""Numeric expressions that handle nulls, NaN, infinities and constant columns.

Expressions over many columns are built as a single SQL string, because every Column API operation is
a separate call into the JVM.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    expr,
    floor,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def finite_sql(*names: str) -> str:
    """Build the SQL expression for ``is_finite``."""
    condition = " AND ".join(
        f"abs(double({quoted(name)})) < double('Infinity')" for name in names
    )
    return f"coalesce({condition}, false)"


def is_finite(*names: str) -> Column:
    """Check that none of the columns is null, NaN or infinite. The result is never null, so it is safe to negate."""
    return expr(finite_sql(*names))


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(name), col(quoted(name)))


def is_missing(*names: str) -> Column:
    """Check whether any of the columns is null or NaN. Infinite values do not count as missing."""
    return expr(
        " OR ".join(f"{name} IS NULL OR isnan({name})" for name in map(quoted, names))
    )


def to_double_array(names: Iterable[str]) -> Column:
    """Combine the columns into an array of doubles, in the given order."""
    return expr("array(" + ", ".join(f"double({quoted(name)})" for name in names) + ")")


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the zero-based bin of ``value``. The last bin includes ``high``; an empty range maps to bin 0."""
    bin_index = floor(num_bins * (value - low) / (high - low))
    return (
        when(high > low, least(bin_index, lit(num_bins - 1))).otherwise(0).cast("int")
    )


def is_non_constant(name: str) -> Column:
    """Return an aggregate that checks whether the column has at least two distinct values.

    Variance is not a reliable check, because rounding can give a constant column a tiny positive variance.
    """
    return F.min(name) < F.max(name)


def correlation(x_column: str, y_column: str) -> Column:
    """Return an aggregate for the Pearson correlation of two columns, which must be null in the same rows.

    The result is null if either column is constant, where the built-in ``corr`` would divide by zero.
    """
    stddev_product = stddev_pop(x_column) * stddev_pop(y_column)
    return when(
        is_non_constant(x_column) & is_non_constant(y_column),
        try_divide(covar_pop(x_column, y_column), stddev_product),
    )

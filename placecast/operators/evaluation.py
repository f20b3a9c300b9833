"""Regression evaluation metrics. ``predictions_df`` is any DataFrame with a finite label and a ``PREDICTION`` column."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from placecast.functions.numeric import is_non_constant
from placecast.operators.layout import DUPLICATE_INDEX, repartition_with_duplicate_index
from placecast.operators.ordering import get_top_rows
from placecast.operators.profiling import approx_quantiles
from placecast.schema import LABEL, PREDICTION
from placecast.settings import SEED

METRICS = ("rmse", "mae", "r2")

# Cap on Poisson draws per row; the probability of a higher count is lost to double-precision rounding.
_MAX_DRAWS = 17


def _residual(label: str) -> Column:
    return col(label) - col(PREDICTION)


def _mean_squared_error(label: str) -> Column:
    residual = _residual(label)
    return avg(residual * residual)


def compute_metrics(
    predictions_df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    metrics: Sequence[str] = ("rmse", "r2"),
) -> DataFrame:
    """Compute ``n`` and the requested ``METRICS`` per group, null where undefined. Supports streaming DataFrames."""
    mse = _mean_squared_error(label)
    metric_exprs = {
        "rmse": sqrt(mse),
        "mae": avg(F.abs(_residual(label))),
        "r2": when(is_non_constant(label), 1 - try_divide(mse, var_pop(label))),
    }
    return predictions_df.groupBy(*by).agg(
        count(label).alias("n"), *(metric_exprs[name].alias(name) for name in metrics)
    )


def format_metrics(n: int, rmse: float | None, r2: float | None) -> str:
    """Format a model's holdout metrics for display, to two decimal places."""
    rmse_text, r2_text = (
        "undefined" if metric is None else f"{metric:.2f}" for metric in (rmse, r2)
    )
    return f"RMSE {rmse_text}, r2 {r2_text} on {n} held-out rows"


def with_residuals(
    predictions_df: DataFrame, rmse: float | None, label: str = LABEL
) -> DataFrame:
    """Add ``residual`` (label minus prediction) and ``rmse_multiple`` (the residual divided by ``rmse``)."""
    residual = _residual(label)
    rmse_multiple = lit(0.0) if rmse == 0 else residual / lit(rmse).cast("double")
    return predictions_df.withColumns(
        {"residual": residual, "rmse_multiple": rmse_multiple}
    )


def compute_error_bands(
    predictions_df: DataFrame,
    overall_metrics: Row,
    label: str = LABEL,
    edges: Sequence[float] = (1, 2),
) -> DataFrame:
    """Count the predictions within one RMSE of the label (band 1), within two (band 2) and beyond (band 3).

    ``edges`` sets the band boundaries as RMSE multiples. ``overall_metrics`` is the ``compute_metrics`` result for
    all of ``predictions_df``, and its values are repeated on every output row.
    """
    n_test = lit(overall_metrics.n)
    rmse = lit(overall_metrics.rmse).cast("double")
    r2 = lit(overall_metrics.r2).cast("double")
    abs_error = F.abs(_residual(label))
    band = 1 + sum(when(abs_error <= edge * rmse, 0).otherwise(1) for edge in edges)
    return predictions_df.groupBy(band.alias("band")).agg(
        n_test.cast("bigint").alias("n_test"),
        count("*").alias("n"),
        (count("*") / n_test).alias("share"),
        rmse.alias("rmse"),
        r2.alias("r2"),
    )


def compute_calibration(
    predictions_df: DataFrame, bins: int = 10, label: str = LABEL
) -> DataFrame:
    """Compare predictions with labels in equal-width bins from 0 to 1. Bins -1 and ``bins`` hold the overflow."""
    bin_index = greatest(lit(-1), least(floor(col(PREDICTION) * bins), lit(bins)))
    return (
        predictions_df.groupBy(bin_index.cast("int").alias("bin"))
        .agg(
            count("*").alias("n"),
            avg(PREDICTION).alias("mean_prediction"),
            avg(label).alias("mean_label"),
            sqrt(_mean_squared_error(label)).alias("rmse"),
        )
        .filter("mean_prediction IS NOT NULL")
    )


def get_worst_predictions(
    predictions_df: DataFrame, size: int, keys: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return the ``size`` rows with the largest absolute errors, ranked. ``keys`` identify a row and break ties."""
    sort_order = [
        F.abs("residual").desc(),
        *map(asc_nulls_last, (*keys, label, PREDICTION)),
    ]
    residuals_df = predictions_df.select(
        *keys, label, PREDICTION, _residual(label).alias("residual")
    )
    return get_top_rows(residuals_df, sort_order, size).select(
        row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*"
    )


def estimate_error_quantiles(
    predictions_df: DataFrame, coverage: Sequence[float], label: str = LABEL
) -> DataFrame:
    """Estimate the absolute error quantile (``margin``) for each probability ``p`` in ``coverage``."""
    errors_df = predictions_df.select(F.abs(_residual(label)).alias("error"))
    return approx_quantiles(errors_df, ["error"], coverage).selectExpr(
        "p", "n", "value AS margin"
    )


def rmse_interval(
    predictions_df: DataFrame,
    num_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = SEED,
    label: str = LABEL,
) -> DataFrame:
    """Compute the RMSE with its bootstrap standard error and percentile confidence interval.

    Uses a Poisson bootstrap: each row gets a Poisson(1) weight in each resample. No row count is needed, so one
    scan produces all resamples. Weights are derived from hashes of the errors, which makes them deterministic
    across clusters. Resample 0 gives every row a weight of 1 and yields the point estimate.
    """
    poisson_cdf = accumulate(
        math.exp(-1) / math.factorial(draws) for draws in range(_MAX_DRAWS)
    )
    poisson_cases = " ".join(
        f"WHEN luck < {cum_prob!r}D THEN {draws}"
        for draws, cum_prob in enumerate(poisson_cdf)
    )
    uniform_draw = (
        shiftrightunsigned(
            xxhash64(lit(seed), "squared_error", DUPLICATE_INDEX, "resample"), 11
        )
        / 2**53
    )
    resamples_df = (
        repartition_with_duplicate_index(
            predictions_df.select(F.pow(_residual(label), 2).alias("squared_error")),
            ["squared_error"],
        )
        .withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn("luck", uniform_draw)
        .withColumn(
            "draws",
            expr(
                f"CASE WHEN resample = 0 THEN 1 {poisson_cases} ELSE {_MAX_DRAWS} END"
            ),
        )
        .groupBy("resample")
        .agg(
            expr("sum(draws) AS n"),
            expr("sqrt(try_divide(sum(draws * squared_error), sum(draws))) AS rmse"),
        )
    )
    is_original = col("resample") == 0
    bootstrap_rmse = when(~is_original, col("rmse"))
    tail_prob = (1 - confidence) / 2
    return resamples_df.agg(
        zeroifnull(F.max(when(is_original, col("n")))).alias("n"),
        F.max(when(is_original, col("rmse"))).alias("rmse"),
        stddev_samp(bootstrap_rmse).alias("std_error"),
        percentile(bootstrap_rmse, tail_prob).alias("low"),
        percentile(bootstrap_rmse, 1 - tail_prob).alias("high"),
    )

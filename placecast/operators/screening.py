"""Feature screening: how candidate features relate to the label and to each other.

Unless stated otherwise, each feature is evaluated independently over the rows where both it and the label are
finite (pairwise deletion), so missing values in one feature never affect another.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from placecast.functions.game import clean_ratings
from placecast.functions.numeric import (
    correlation,
    equal_width_bin,
    finite_or_null,
    is_finite,
    is_non_constant,
)
from placecast.operators.layout import (
    COLUMN_INDEX,
    VALUE,
    column_name,
    melt,
    complete_column_summary,
    repartition_if_small,
)
from placecast.operators.moments import compute_moments
from placecast.operators.ordering import with_running_totals
from placecast.schema import LABEL, RATINGS
from placecast.sources.scratch import materialize
from placecast.sources.tables import create_local_df


def melt_with_label(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Unpivot ``columns`` to long format, pairing each raw value with its row's label."""
    return df.unpivot(label, list(columns), "feature", "value").select(
        "feature", "value", label
    )


def _melt_finite_pairs(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    return melt(df, columns, keep=[label]).filter(is_finite(VALUE, label))


def screen_by_correlation(
    df: DataFrame, columns: Sequence[str], label: str = LABEL, threshold: float = 0.05
) -> DataFrame:
    """Compute each column's Pearson correlation with the label; set ``keep`` if its magnitude reaches ``threshold``."""
    summary_df = (
        _melt_finite_pairs(df, columns, label)
        .groupBy(COLUMN_INDEX)
        .agg(count("*").alias("n"), correlation(VALUE, label).alias("corr"))
    )
    meets_threshold = coalesce(F.abs("corr") >= threshold, lit(False))
    return complete_column_summary(
        summary_df, columns, "feature", counts=["n"]
    ).withColumn("keep", meets_threshold)


def compute_rank_correlations(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute each column's exact Spearman correlation with the label, using average ranks for ties.

    Rows are first counted per distinct (value, label) pair, so only distinct values are sorted.
    """
    pairs_df = _melt_finite_pairs(
        repartition_if_small(df.select(*columns, label)), columns, label
    )
    joint_counts_df = materialize(
        pairs_df.groupBy(
            COLUMN_INDEX, col(VALUE).alias("x"), col(label).alias("y")
        ).agg(count("*").alias("n"))
    )
    marginal_counts_df = (
        joint_counts_df.select(
            COLUMN_INDEX, "n", posexplode(array("x", "y")).alias("axis", VALUE)
        )
        .groupBy(COLUMN_INDEX, "axis", VALUE)
        .agg(F.sum("n").alias("n"))
    )
    # Centre the ranks on zero so that the correlation reduces to sums of products.
    ranks_df = with_running_totals(
        marginal_counts_df, [COLUMN_INDEX, "axis"], col(VALUE), ["n"]
    ).withColumn("rank", expr("running_n - (n + total_n) / 2"))
    x_ranks_df = ranks_df.filter("axis = 0").selectExpr(
        COLUMN_INDEX, f"{VALUE} AS x", "rank AS x_rank"
    )
    y_ranks_df = ranks_df.filter("axis = 1").selectExpr(
        COLUMN_INDEX, f"{VALUE} AS y", "rank AS y_rank"
    )
    rank_corr = expr(
        "try_divide(sum(n * x_rank * y_rank), sqrt(sum(n * x_rank * x_rank) * sum(n * y_rank * y_rank)))"
    )
    # A frequent value has at most one row per distinct label; adaptive query execution handles the remaining skew.
    summary_df = (
        joint_counts_df.join(x_ranks_df, [COLUMN_INDEX, "x"])
        .join(y_ranks_df, [COLUMN_INDEX, "y"])
        .groupBy(COLUMN_INDEX)
        .agg(F.sum("n").alias("n"), rank_corr.alias("rank_corr"))
    )
    return complete_column_summary(summary_df, columns, "feature", counts=["n"])


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the pairwise Pearson correlations of ``columns``, which must be finite."""
    moments = compute_moments(df, columns)
    correlations = moments.correlations(columns)
    stddevs = moments.deviations(columns)
    entries = (
        (
            a,
            b,
            moments.n,
            np.clip(correlations[i, j], -1, 1) if stddevs[i] and stddevs[j] else None,
        )
        for (i, a), (j, b) in combinations(enumerate(columns), 2)
    )
    return create_local_df(
        df.sparkSession,
        entries,
        "column_a string, column_b string, n bigint, corr double",
    )


def _bin_pairs(
    df: DataFrame, columns: Sequence[str], label: str, bins: int
) -> DataFrame:
    """Return the finite (value, label) pairs with ``bin``, the value's equal-width bin in its column's range."""
    pairs_df = _melt_finite_pairs(df, columns, label)
    ranges_df = pairs_df.groupBy(COLUMN_INDEX).agg(
        F.min(VALUE).alias("low"), F.max(VALUE).alias("high")
    )
    value_bin = equal_width_bin(col(VALUE), col("low"), col("high"), bins)
    return pairs_df.join(broadcast(ranges_df), COLUMN_INDEX).withColumn(
        "bin", value_bin
    )


def compute_response_curves(
    df: DataFrame, columns: Sequence[str], label: str = LABEL, bins: int = 20
) -> DataFrame:
    """Compute the mean label per bin of each column, revealing nonlinear effects that a correlation misses."""
    return (
        _bin_pairs(df, columns, label, bins)
        .groupBy(COLUMN_INDEX, "bin")
        .agg(
            count("*").alias("n"),
            avg(VALUE).alias("mean_value"),
            avg(label).alias("mean_label"),
        )
        .select(
            column_name(columns).alias("feature"),
            "bin",
            "n",
            "mean_value",
            "mean_label",
        )
    )


def compute_label_density(
    df: DataFrame,
    columns: Sequence[str],
    label: str = LABEL,
    value_bins: int = 50,
    label_bins: int = 20,
) -> DataFrame:
    """Compute a 2D histogram of each column against labels in [0, 1]; ``share`` sums to 1 within a value bin."""
    label_bin = equal_width_bin(col(label), lit(0.0), lit(1.0), label_bins)
    histogram_df = (
        _bin_pairs(df.filter(col(label).between(0, 1)), columns, label, value_bins)
        .groupBy(
            COLUMN_INDEX, col("bin").alias("value_bin"), label_bin.alias("label_bin")
        )
        .agg(count("*").alias("n"))
    )
    share = col("n") / F.sum("n").over(Window.partitionBy(COLUMN_INDEX, "value_bin"))
    feature = column_name(columns).alias("feature")
    return histogram_df.select(
        feature, "value_bin", "label_bin", "n", share.alias("share")
    )


def rating_screen(df: DataFrame) -> DataFrame:
    """For each rating column, compute the number of rated players, the mean and the correlation with placement."""
    summary_df = (
        melt(
            df.withColumns(clean_ratings()),
            RATINGS,
            keep=[finite_or_null(LABEL).alias(LABEL)],
        )
        .filter(is_finite(VALUE))
        .withColumn("paired", when(col(LABEL).isNotNull(), col(VALUE)))
        .groupBy(COLUMN_INDEX)
        .agg(
            count("*").alias("n_rated"),
            avg(VALUE).alias("mean_rating"),
            count("paired").alias("n_pairs"),
            correlation("paired", LABEL).alias("corr"),
        )
    )
    return complete_column_summary(
        summary_df, RATINGS, "rating", counts=["n_rated", "n_pairs"]
    )


def profile_winners(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compare winners with all other players on ``columns``, which must be finite.

    ``effect`` is the standardised mean difference, so it is independent of the column's unit.
    """
    is_winner = col(label) == 1
    winner_value = when(is_winner, col(VALUE))
    other_value = when(~is_winner, col(VALUE))
    effect_size = try_divide(avg(winner_value) - avg(other_value), stddev_pop(VALUE))
    summary_df = (
        melt(df, columns, keep=[label])
        .groupBy(COLUMN_INDEX)
        .agg(
            count(winner_value).alias("n_winners"),
            count(other_value).alias("n_others"),
            avg(winner_value).alias("mean_winners"),
            avg(other_value).alias("mean_others"),
            when(is_non_constant(VALUE), effect_size).alias("effect"),
        )
    )
    return complete_column_summary(
        summary_df, columns, "feature", counts=["n_winners", "n_others"]
    )

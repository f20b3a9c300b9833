import numpy as np
import pandas as pd
import pytest

from placecast.operators import profiling
from placecast.queries import exploration
from placecast.schema import MODEL_COLUMNS, STANDARD_MODES
from tests.helpers import collect_sorted_rows


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    stats_pdf = pd.read_parquet(f"{data_dir}/match_stats.parquet")
    estimates = collect_sorted_rows(
        exploration.approx_column_quantiles(spark, data_dir)
    )
    assert len(estimates) == 5 * len(MODEL_COLUMNS)
    for column, p, n, value in estimates:
        values = stats_pdf[column][np.isfinite(stats_pdf[column])]
        assert n == len(values)
        assert (values == value).any()
        assert (values < value).sum() <= (p + 0.001) * n + 1
        assert (values <= value).sum() >= (p - 0.001) * n - 1


def test_quantiles_stay_accurate_when_many_full_sketches_are_merged(spark):
    n_rows = 2_000_000
    permuted_df = spark.range(n_rows, numPartitions=40).selectExpr(
        f"id * 7919 % {n_rows} AS rank"
    )
    for _, p, n, value in collect_sorted_rows(
        profiling.approx_quantiles(permuted_df, ["rank"], [0.01, 0.5, 0.99])
    ):
        assert n == n_rows
        assert value / n_rows == pytest.approx(p, abs=0.001)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    stats_pdf = pd.read_parquet(f"{data_dir}/match_stats.parquet")
    modes = stats_pdf["matchtype"].where(
        stats_pdf["matchtype"].isin(STANDARD_MODES), "other"
    )
    groups = {"all": stats_pdf, **dict(list(stats_pdf.groupby(modes)))}

    estimates = {
        mode: counts
        for mode, *counts in exploration.approx_distinct_counts(
            spark, data_dir
        ).collect()
    }
    assert estimates.keys() == groups.keys()
    for mode, group_pdf in groups.items():
        keys = (["id"], ["matchid", "groupid"], ["matchid"])
        exact_counts = [len(group_pdf[key].dropna().drop_duplicates()) for key in keys]
        assert estimates[mode][0] == len(group_pdf)
        assert estimates[mode][1:] == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_empty_table_returns_rows_with_zero_counts(spark, empty_dir):
    assert collect_sorted_rows(
        exploration.approx_distinct_counts(spark, empty_dir)
    ) == [("all", 0, 0, 0, 0)]
    quantiles_df = exploration.approx_column_quantiles(spark, empty_dir)
    assert collect_sorted_rows(quantiles_df.groupBy("n", "value").count()) == [
        (0, None, 5 * len(MODEL_COLUMNS))
    ]

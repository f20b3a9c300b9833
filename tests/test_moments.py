import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col

from placecast.models.linear import solve
from placecast.operators.moments import Moments, compute_moments, moments_by
from tests.helpers import to_spark

COLUMNS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    a = rng.normal(size=500)
    return pd.DataFrame(
        {
            "a": a,
            "b": a + rng.normal(size=500),
            "c": rng.integers(9, size=500),
            "same": 0.1,
        }
    )


def test_grouped_moments_aggregate_across_batches_and_partitions(
    spark, rows, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    moments_by_key = moments_by(
        to_spark(spark, rows).repartition(5), COLUMNS, col("c") > 6
    )
    for key, group in rows.groupby(rows["c"] > 6):
        assert moments_by_key[key].n == len(group)
        np.testing.assert_allclose(
            moments_by_key[key].means(COLUMNS), group[COLUMNS].mean()
        )
        np.testing.assert_allclose(
            moments_by_key[key].covariance(COLUMNS), group[COLUMNS].cov(ddof=0)
        )
    assert moments_by_key["absent"].n == 0


def test_covariance_is_numerically_stable_with_large_offset(spark, rows):
    shifted_moments = compute_moments(
        to_spark(spark, rows + 1e9).repartition(3), COLUMNS
    )
    np.testing.assert_allclose(
        shifted_moments.covariance(COLUMNS), rows[COLUMNS].cov(ddof=0), atol=1e-6
    )


def test_constant_column_has_exactly_zero_variance(spark, rows):
    moments = compute_moments(to_spark(spark, rows).repartition(3), ["a", "same"])
    assert moments.covariance(["same", "a"])[0].tolist() == [0, 0]
    assert moments.means(["same"]).tolist() == [0.1]


@pytest.mark.parametrize("huge", [1e200, -1.7e308])
def test_fit_with_extreme_value_matches_fit_on_rescaled_column(spark, rows, huge):
    outlier_pdf = rows.assign(a=[huge, *rows["a"][1:]])
    moments = compute_moments(to_spark(spark, outlier_pdf).repartition(3), COLUMNS)
    scaled_moments = Moments.of(
        COLUMNS, outlier_pdf.assign(a=outlier_pdf["a"] / huge)[COLUMNS].to_numpy().T
    )
    model = solve(moments, ["a", "b"], "c")
    expected = solve(scaled_moments, ["a", "b"], "c")
    assert model.n == len(rows)
    assert [model.weights[0] * huge, model.weights[1]] == pytest.approx(
        expected.weights
    )
    assert model.rmse(moments, "c") == pytest.approx(expected.rmse(scaled_moments, "c"))


def test_moments_merge_after_serialisation_round_trip(rows):
    values = rows[COLUMNS].to_numpy().T
    restored = Moments.from_record(
        COLUMNS, Moments.of(COLUMNS, values[:, :1]).to_record()
    )
    merged = (
        Moments.empty(COLUMNS)
        + restored
        + Moments.of(COLUMNS, values[:, 1:])
        + Moments.empty(COLUMNS)
    )
    assert merged.n == len(rows)
    np.testing.assert_allclose(
        merged.covariance(["c", "a"]), rows[["c", "a"]].cov(ddof=0)
    )


def test_pickled_executor_code_runs_without_package_installed(tmp_path):
    pickled_func = cloudpickle.dumps(Moments.of)
    script = (
        "import pickle, sys, numpy; sys.modules['placecast'] = None; "
        "print(pickle.load(sys.stdin.buffer)(['a'], numpy.ones((1, 4))).n)"
    )
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=pickled_func, cwd=tmp_path
        ).strip()
        == b"4"
    )

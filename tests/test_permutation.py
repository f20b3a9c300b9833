"""Test that permutation importance rescores only the rows whose feature value changed."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import udf

from placecast.models.permutation import permutation_importance, with_permuted_values


def test_rescores_only_changed_rows_and_computes_rmse_over_all_rows(spark):
    features = ["constant", "rare", "many"]
    call_counter = spark.sparkContext.accumulator(0)
    df = spark.range(300).selectExpr(
        "1D AS constant", "double(id % 20 = 0) AS rare", "sqrt(id) AS many", "id AS y"
    )

    @udf("double")
    def sum_and_count_calls(*values):
        call_counter.add(1)
        return sum(values)

    model = SimpleNamespace(
        score=lambda input_df, output: input_df.withColumn(
            output, sum_and_count_calls(*features)
        )
    )
    report = {
        row.feature: row
        for row in permutation_importance({"sum": model}, df, features, "y").collect()
    }

    paired_pdf = with_permuted_values(df, features).toPandas()
    original = paired_pdf[features].to_numpy()
    permuted = np.stack(paired_pdf["donated"])
    assert call_counter.value == len(paired_pdf) + (original != permuted).sum()
    errors = paired_pdf["y"].to_numpy() - original.sum(axis=1)
    for feature, delta in zip(features, (permuted - original).T, strict=True):
        expected = (
            300,
            np.sqrt(np.mean(errors**2)),
            np.sqrt(np.mean((errors - delta) ** 2)),
        )
        assert report[feature][2:5] == pytest.approx(expected, rel=1e-12)

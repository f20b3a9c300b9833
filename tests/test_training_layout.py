"""Training data is repartitioned in a single shuffle, regardless of the number of duplicate rows."""

import pytest

from placecast.models.training import training_set
from placecast.operators.layout import (
    DUPLICATE_INDEX,
    count_rows_and_find_skewed_buckets,
    repartition_with_duplicate_index,
    repartition_deterministically,
)
from tests.helpers import get_physical_plan


def collect_with_partition_ids(df):
    return df.selectExpr("*", "spark_partition_id() AS part").collect()


@pytest.mark.parametrize(("copies", "n_crowds"), [(3, 0), (10_001, 1), (25_000, 1)])
def test_deterministic_repartition_matches_duplicate_index_partitioning(
    spark, copies, n_crowds
):
    df = spark.range(-copies, 2_000).selectExpr(
        "if(id < 0, double(if(id % 2 = 0, '0', '-0')), double(id % 700)) AS `odd.name`",
        "if(id < 0, 7, nullif(id % 3, 2)) AS fold",
    )
    n_rows, skewed_buckets = count_rows_and_find_skewed_buckets(df)
    assert (n_rows, len(skewed_buckets)) == (copies + 2_000, n_crowds)
    expected_df = repartition_with_duplicate_index(df, ["odd.name"], 5).drop(
        DUPLICATE_INDEX
    )
    assert collect_with_partition_ids(
        repartition_deterministically(df, ["odd.name"], 5, skewed_buckets)
    ) == collect_with_partition_ids(expected_df)


def test_empty_input_has_no_skewed_buckets(spark):
    assert count_rows_and_find_skewed_buckets(spark.range(0)) == (0, [])


def test_training_set_skips_aggregation_with_few_duplicates(spark, capsys):
    with training_set(
        spark.range(100).selectExpr("id % 40 AS x", "x * 2 AS y"), ["x"], "y"
    ) as training:
        plan = get_physical_plan(training.cached.select("fold"), capsys)
        assert "Exchange" in plan and "Aggregate" not in plan
        assert training.fold_sizes == {0: 100}

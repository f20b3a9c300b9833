import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from placecast.operators import ordering
from placecast.operators.ordering import GROUP_SIZE, with_running_totals, with_ranks
from tests.helpers import to_pandas, to_spark

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data where about half the rows share a hot key and about half tie on ``coarse``."""
    rng = np.random.default_rng(1)
    n_rows = 3_000
    return pd.DataFrame(
        {
            "row": np.arange(n_rows),
            "key": np.where(
                rng.random(n_rows) < 0.5,
                "hot",
                rng.integers(60, size=n_rows).astype(str),
            ),
            "fine": rng.normal(size=n_rows),
            "coarse": np.where(
                rng.random(n_rows) < 0.5, 0.0, rng.normal(size=n_rows).round(1)
            ),
            "amount": rng.integers(-5, 50, size=n_rows),
        }
    )


def test_running_totals_match_pandas_cumsum(spark, skewed):
    totals_pdf = to_pandas(
        with_running_totals(to_spark(spark, skewed), ["key"], desc("fine"), ["amount"])
    )
    groups = skewed.sort_values("fine", ascending=False).groupby("key")["amount"]
    totals_pdf = totals_pdf.sort_values("row")
    assert list(totals_pdf["running_amount"]) == list(groups.cumsum().sort_index())
    assert list(totals_pdf["total_amount"]) == list(
        groups.transform("sum").sort_index()
    )


def test_hot_key_is_spread_across_partitions(spark, skewed):
    totals_df = with_running_totals(
        to_spark(spark, skewed), ["key"], col("fine"), ["amount"]
    )
    hot_key_pdf = to_pandas(
        totals_df.select("key", spark_partition_id().alias("task"))
    ).query("key == 'hot'")
    assert hot_key_pdf["task"].nunique() > 2


@pytest.mark.parametrize(
    ("window_rows", "listed_groups"),
    [(10_000, 1_000), (100, 1_000), (5, 3)],
    ids=["all by window", "hot group sliced", "too many large groups to list"],
)
def test_ranks_match_pandas_for_every_strategy(
    spark, skewed, monkeypatch, window_rows, listed_groups
):
    monkeypatch.setattr(ordering, "_MAX_LISTED_GROUPS", listed_groups)
    rank_columns = {"by_fine": "fine", "by_coarse": "coarse"}
    ranked_pdf = to_pandas(
        with_ranks(to_spark(spark, skewed), "key", rank_columns, window_rows)
    ).sort_values("row")

    groups = skewed.groupby("key")
    assert list(ranked_pdf[GROUP_SIZE]) == list(groups["row"].transform("size"))
    for name, column in rank_columns.items():
        assert list(ranked_pdf[name]) == list(
            groups[column].rank(method="min", ascending=False)
        )


def test_ranking_partition_size_stays_bounded_as_input_grows(spark):
    def get_max_partition_size(n_rows):
        df = spark.range(n_rows).selectExpr(
            "id DIV 5 AS key", "id AS rising", "-id AS falling"
        )
        ranked_df = with_ranks(
            df, "key", {"up": "rising", "down": "falling"}, window_rows=100
        )
        return (
            to_pandas(ranked_df.withColumn("task", spark_partition_id()))["task"]
            .value_counts()
            .max()
        )

    n_rows = 2_000 * spark.sparkContext.defaultParallelism
    assert get_max_partition_size(5 * n_rows) < 1.5 * get_max_partition_size(n_rows)

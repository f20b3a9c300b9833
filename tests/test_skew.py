"""Joins on skewed keys must remain eligible for adaptive query execution (AQE) skew join optimization."""

import pytest

from placecast.operators.ordering import with_ranks
from placecast.operators.profiling import preview
from placecast.operators.screening import compute_rank_correlations
from placecast.operators.upserts import upsert_by_key
from placecast.sources.scratch import materialize
from tests.helpers import get_physical_plan, collect_sorted_rows


@pytest.fixture
def rows(spark, configure, as_on_a_cluster):
    """Return a DataFrame where half the rows have key 0, and lower the AQE skew threshold to 4 KB."""
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    return spark.range(40_000, numPartitions=8).selectExpr(
        "id", "'lobby' AS match", "id % 2 * id AS frequent"
    )


def test_upsert_uses_skew_join_for_hot_key(rows, capsys):
    merged_df = upsert_by_key(rows, materialize(rows.where("id < 2")), ["frequent"])
    assert len(merged_df.collect()) == 20_001
    assert "skew=true" in get_physical_plan(merged_df, capsys)


def test_ranking_uses_skew_join_for_tied_rows(rows, capsys):
    ranked_df = with_ranks(rows, "match", {"rank": "frequent"}, window_rows=100)
    assert {row.rank for row in ranked_df.collect() if row.frequent == 0} == {20_001}
    assert "skew=true" in get_physical_plan(ranked_df, capsys)


def test_rank_correlation_uses_skew_join_for_frequent_value(rows, capsys):
    result_df = compute_rank_correlations(rows, ["frequent"], label="id")
    pdf = rows.toArrow().to_pandas()
    assert result_df.collect()[0].rank_corr == pytest.approx(
        pdf["frequent"].rank().corr(pdf["id"].rank())
    )
    assert "skew=true" in get_physical_plan(result_df, capsys)


@pytest.mark.parametrize("size", [3, 5, 7, 20])
def test_preview_handles_duplicate_or_null_keys_at_limit(spark, size):
    df = spark.range(10).selectExpr(
        "if(id % 2 = 0, 'same', NULL) AS key", "-id AS value"
    )
    assert collect_sorted_rows(preview(df, size)) == collect_sorted_rows(df)[:size]

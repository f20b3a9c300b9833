"""Tests for the physical plan properties the library relies on to scale to large datasets."""

import re

import pytest

from placecast.queries import exploration, linear, loading, matches, preparation
from tests.helpers import get_physical_plan

NARROW_QUERIES = (
    loading.incomplete_rows_report,
    exploration.feature_label_pairs,
    preparation.assemble_features,
    preparation.keyed_split_folds,
    linear.holdout_residuals,
    linear.prediction_contributions,
)
SINGLE_SCAN_QUERIES = (
    exploration.column_statistics,
    exploration.approx_column_quantiles,
    exploration.approx_distinct_counts,
    exploration.rating_screen,
    exploration.winner_profile,
    matches.team_placements,
    linear.holdout_metrics_by_mode,
    linear.calibration_bins,
    linear.bootstrap_rmse_interval,
)


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(NARROW_QUERIES)
def test_narrow_queries_avoid_shuffles_and_python_udfs(spark, odd_dir, capsys, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(query(spark, odd_dir), capsys)
    )


def test_csv_lines_are_never_shuffled_or_sent_to_python(spark, odd_dir, capsys):
    plan = get_physical_plan(loading.csv_scan_typed(spark, odd_dir), capsys)
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    (header_node,) = re.findall(".*(?:Python|Arrow).*", plan)
    assert "ArrowEvalPython" in header_node and not re.search(
        r"\b(line|value|fields)#", header_node
    )


@parametrize_queries(SINGLE_SCAN_QUERIES)
def test_reports_use_single_scan_and_partial_aggregation(spark, odd_dir, capsys, query):
    plan = get_physical_plan(query(spark, odd_dir), capsys)
    assert plan.count("FileScan") == 1
    assert "partial_" in plan
    assert not re.search("Window|NestedLoop|Cartesian|Python|Arrow", plan)


@parametrize_queries([loading.preview_rows, linear.worst_predictions])
def test_top_n_queries_avoid_global_sort(spark, odd_dir, capsys, query):
    plan = get_physical_plan(query(spark, odd_dir), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_match_overlap_check_uses_column_pruning_and_predicate_pushdown(
    spark, odd_dir, capsys
):
    plan = get_physical_plan(matches.match_overlap_check(spark, odd_dir), capsys)
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<matchid:string>"] * 2
    assert plan.count("PushedFilters: [IsNotNull(matchid)]") == 2

import numpy as np
import pytest

from placecast.operators.cleaning import drop_incomplete_rows
from placecast.operators.splitting import (
    FOLD,
    cached_split,
    assign_splits_by_key,
    split_by_key,
    random_assignments,
)
from placecast.queries import preparation
from placecast.queries.inputs import match_stats
from placecast.schema import MODEL_COLUMNS
from tests.helpers import assert_same_table, get_physical_plan, collect_sorted_rows


def test_random_split_preserves_rows_and_is_reproducible(spark, data_dir):
    split = preparation.random_split(spark, data_dir).toArrow()
    expected = (
        drop_incomplete_rows(match_stats(spark, data_dir))
        .select("id", *MODEL_COLUMNS)
        .toArrow()
    )
    assert_same_table(split.drop_columns("split"), expected)
    assert_same_table(split, preparation.random_split(spark, data_dir).toArrow())
    assert split["split"].to_pylist().count("test") == pytest.approx(
        0.15 * len(expected), abs=np.sqrt(len(expected))
    )


def test_random_split_logs_split_sizes_and_plans_single_scan(
    spark, odd_dir, caplog, capsys
):
    with caplog.at_level("INFO", "placecast"):
        split_df = preparation.random_split(spark, odd_dir)
    sizes = dict(collect_sorted_rows(split_df.groupBy("split").count()))
    assert f"{sizes['train']} training and {sizes['test']} test rows" in caplog.text
    assert get_physical_plan(split_df, capsys).count("FileScan") == 1


def test_random_assignments_are_balanced_and_stable_after_unpersist(spark):
    with cached_split(random_assignments(spark.range(30_000).repartition(5))) as split:
        holdout_rows = collect_sorted_rows(split.test)
        fold_sizes = [
            n for _, n in collect_sorted_rows(split.train.groupBy(FOLD).count())
        ]
    assert fold_sizes == pytest.approx([8_500] * 3, rel=0.04)
    assert collect_sorted_rows(split.test) == holdout_rows
    assert split.train.join(split.test, "id").isEmpty()


def test_cached_split_unpersists_on_exception(spark, capsys):
    with pytest.raises(KeyError), cached_split(
        random_assignments(spark.range(9))
    ) as split:
        split.test.select("id").explain()
        assert "InMemoryRelation" in capsys.readouterr().out
        raise KeyError
    split.test.select("id").explain()
    assert "InMemoryRelation" not in capsys.readouterr().out


def test_key_based_assignments_are_independent_of_other_rows(spark):
    subset_df = assign_splits_by_key(spark.range(300))
    train_df, test_df = split_by_key(spark.range(900).repartition(7))
    assert collect_sorted_rows(test_df.filter("id < 300")) == collect_sorted_rows(
        subset_df.filter("split = 'test'").select("id")
    )
    assert collect_sorted_rows(train_df.filter("id < 300")) == collect_sorted_rows(
        subset_df.filter("split = 'train'").select("id", FOLD)
    )

"""Training is deterministic for a given dataset and seed, even when MLlib samples rows to find split thresholds."""

from functools import partial

import pytest

from placecast.models import regressors
from placecast.models.training import fit_regressor, training_set
from placecast.models.tree_nodes import read_nodes
from placecast.models.tuning import GridSearch
from placecast.operators.evaluation import rmse_interval
from placecast.operators.layout import DUPLICATE_INDEX, repartition_with_duplicate_index
from placecast.operators.splitting import split_by_key
from placecast.plans.resumable_search import resume_searches
from placecast.queries.inputs import read_valid_stats
from placecast.schema import LABEL, PREDICTION
from placecast.sources.scratch import materialize
from tests.helpers import assert_same_table

SMALL_FOREST = partial(regressors.forest, trees=3, max_depth=5)


@pytest.fixture(scope="module")
def train(spark, data_root):
    train_df = materialize(
        split_by_key(read_valid_stats(spark, str(data_root / "sf0.1"))).train
    )
    assert train_df.count() > 100_000
    return train_df


def test_model_is_independent_of_batch_fitting_and_input_partitioning(spark, train):
    estimators = {"tree": regressors.tree(10), "forest": SMALL_FOREST()}
    with training_set(train) as training:
        batch_models = training.fit_each(estimators)
    for name, regressor in estimators.items():
        standalone_model = fit_regressor(regressor, train.drop("fold").repartition(11))
        assert read_nodes(spark, standalone_model) == read_nodes(
            spark, batch_models[name]
        )


def test_resumed_search_keeps_partition_count_and_matches_uninterrupted_run(
    train, tmp_path
):
    searches = [
        GridSearch("tree", regressors.tree, {"max_depth": (7, 8)}),
        GridSearch("forest", SMALL_FOREST, {"max_bins": (50,)}),
    ]
    uninterrupted_df = resume_searches(
        searches, train, f"{tmp_path}/straight", partitions=2
    )
    resume_searches(searches, train, f"{tmp_path}/resumed", max_fits=1, partitions=2)
    resumed_df = resume_searches(searches, train, f"{tmp_path}/resumed", partitions=5)
    assert_same_table(
        resumed_df.drop("run").toArrow(), uninterrupted_df.drop("run").toArrow()
    )


def test_duplicate_rows_are_indexed_and_spread_across_partitions(spark):
    df = spark.range(300_000).selectExpr("if(id % 2 = 0, 0, id) AS value")
    assignments = (
        repartition_with_duplicate_index(df, ["value"], 6)
        .selectExpr(DUPLICATE_INDEX, "spark_partition_id() AS part")
        .toArrow()
    )
    assert sorted(assignments[DUPLICATE_INDEX].to_pylist()) == [0] * 150_000 + list(
        range(150_000)
    )
    assert max(assignments["part"].value_counts().field("counts").to_pylist()) < 100_000


def test_bootstrap_interval_is_independent_of_partitioning(spark):
    scored_df = spark.range(400).selectExpr(
        f"id % 7 / 7 AS {LABEL}", f"0.5D AS {PREDICTION}"
    )
    assert_same_table(
        *(
            rmse_interval(scored_df.repartition(n_partitions)).toArrow()
            for n_partitions in (1, 13)
        )
    )

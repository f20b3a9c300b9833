import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from placecast.llm import queries
from placecast.llm.curriculum import plan_curriculum, training_order
from placecast.llm.text import word_count
from placecast.sources.tables import create_local_df
from tests.helpers import to_pandas, get_physical_plan, collect_sorted_rows
from tests.llm.made_up_corpus import make_edge_case_documents, words_of, write_corpus

SCHEDULES = {"early": [4.0, 0.0, 0.0], "late": [0.0, 0.0, 1.0, 4.0], "level": [1.0]}


def create_schedules_df(spark, schedules):
    return create_local_df(
        spark, schedules.items(), "source string, schedule array<double>"
    )


@pytest.fixture(scope="module")
def sized(spark):
    source_expr = (
        "array('early', 'late', 'level', 'level', 'unlisted')[int(id % 5)] AS source"
    )
    return spark.range(5_000).selectExpr(
        "id AS doc_id", source_expr, "1 + id % 13 AS size"
    )


def allocate_capped_budget(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, capping sources and redistributing the excess until none exceeds its limit."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        rate = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            name: max_epochs * sizes[name]
            for name in uncapped
            if rate * weights[name] > max_epochs * sizes[name]
        }
        if not over_cap:
            return capped | {source: rate * weights[source] for source in uncapped}
        capped |= over_cap
    return capped


def test_cumulative_tokens_follow_schedule_integral(spark, sized, capsys):
    plan_df = plan_curriculum(sized, create_schedules_df(spark, SCHEDULES), budget=1.2)
    order_pdf = to_pandas(training_order(plan_df))
    assert (
        order_pdf["position"].is_monotonic_increasing
        and order_pdf["position"].between(0, 1).all()
    )
    assert set(order_pdf["source"]) == set(SCHEDULES)
    assert "rangepartitioning(position" in get_physical_plan(
        training_order(plan_df), capsys
    )

    grid = np.linspace(0, 1, 600_001)
    for source, source_pdf in order_pdf.groupby("source"):
        weights = np.interp(
            grid, np.linspace(0, 1, len(SCHEDULES[source])), SCHEDULES[source]
        )
        expected = (
            np.interp(source_pdf["position"], grid, weights.cumsum() / weights.sum())
            * source_pdf["target"]
        )
        np.testing.assert_allclose(
            source_pdf["size"].cumsum() - source_pdf["size"] / 2, expected, atol=0.1
        )
        assert source_pdf["epoch"].is_monotonic_increasing


@pytest.mark.usefixtures("as_on_a_cluster")
def test_plan_depends_on_seed_but_not_partitioning(spark, sized, configure):
    schedules_df = create_schedules_df(spark, SCHEDULES)
    baseline = collect_sorted_rows(plan_curriculum(sized, schedules_df))
    configure("spark.sql.shuffle.partitions", "3")
    assert (
        collect_sorted_rows(plan_curriculum(sized.repartition(7), schedules_df))
        == baseline
    )
    assert collect_sorted_rows(plan_curriculum(sized, schedules_df, seed=1)) != baseline


def test_oversized_budget_caps_sources_at_max_epochs(spark, sized):
    plan_df = plan_curriculum(
        sized,
        create_schedules_df(spark, SCHEDULES | {"unlisted": [0.0]}),
        budget=50,
        max_epochs=3,
    )
    expected = [("early", 3), ("late", 3), ("level", 3), ("unlisted", 0)]
    assert (
        collect_sorted_rows(plan_df.selectExpr("source", "size(positions)").distinct())
        == expected
    )


@pytest.mark.parametrize("schedule", [[1.0, -1.0], [1.0, None], [float("nan")]])
def test_rejects_invalid_schedule_weights(spark, sized, schedule):
    with pytest.raises(PySparkException, match="schedule"):
        plan_curriculum(sized, create_schedules_df(spark, {"early": schedule}))


def test_plan_includes_edge_case_rows_and_preserves_other_columns(odd):
    plan_df = plan_curriculum(
        odd.withColumn("size", word_count("text")),
        queries.assign_source_schedules(odd),
        9,
        max_epochs=1,
    )
    assert sorted(plan_df.columns) == sorted([*odd.columns, "source_size"])
    assert collect_sorted_rows(
        plan_df.where("size(positions) = 0").select("doc_id", "weight")
    ) == [(n, "mine") for n in (1, 2, 3)]
    assert training_order(plan_df).count() == odd.count() - 3


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_sources_meet_their_capped_targets(spark, sample_dir, tmp_path, corpus):
    data_dir = (
        sample_dir
        if corpus == "sample"
        else write_corpus(tmp_path, make_edge_case_documents())
    )
    documents_pdf = pd.read_parquet(f"{data_dir}/documents.parquet").fillna(
        {"source": "\U0010ffff"}
    )
    sizes = dict(
        documents_pdf["text"]
        .map(words_of)
        .map(len)
        .groupby(documents_pdf["source"])
        .sum()
    )
    targets = allocate_capped_budget(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))}, 1.5, 2
    )

    mix_pdf = to_pandas(queries.curriculum_mix(spark, data_dir)).fillna(
        {"source": "\U0010ffff"}
    )
    assert (
        len(mix_pdf) == len(documents_pdf)
        and (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()
    )
    for source, source_pdf in mix_pdf.groupby("source"):
        assert (
            set(source_pdf["source_size"])
            == {sizes[source]}
            == {source_pdf["size"].sum()}
        )
        assert list(source_pdf["target"]) == pytest.approx(
            [targets[source]] * len(source_pdf)
        )
        assert (
            abs(source_pdf["taken"].sum() - targets[source])
            <= source_pdf["size"].max() / 2
        )

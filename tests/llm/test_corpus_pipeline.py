import pytest

import corpus_pipeline
from placecast.sources.scratch import materialize
from placecast.sources.tables import read_table
from tests.helpers import to_pandas, collect_sorted_rows
from tests.llm.made_up_corpus import generate_text, write_corpus

BENCHMARK_TEXT = generate_text(999, 25)


def run_stages(spark, df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        df = results[name] = materialize(stage(spark, df, data_dir))
    return results


def collect_doc_ids(df):
    return [doc_id for (doc_id,) in collect_sorted_rows(df.select("doc_id"))]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    languages = ["aa", "bb"] * 60
    clean = [
        (doc_id, generate_text(doc_id, 80, lang), lang, f"s{doc_id % 3}")
        for doc_id, lang in enumerate(languages)
    ]
    rejected = [(200, "1 2 3", "aa", "s0"), (201, "霧の朝", None, "s0")]
    duplicates = [
        (300, clean[0][1], "aa", "s1"),
        (301, clean[1][1] + " und", None, "s2"),
    ]
    contaminated = [(400, f"{generate_text(400, 50)} {BENCHMARK_TEXT}", "aa", "s0")]
    data_dir = write_corpus(
        tmp_path, clean + rejected + duplicates + contaminated, [(0, BENCHMARK_TEXT)]
    )
    documents_df = read_table(spark, data_dir, "documents")

    results = run_stages(spark, documents_df, data_dir)
    assert collect_doc_ids(results["language_id"]) == [*range(120), 300, 301, 400]
    assert collect_doc_ids(results["near_duplicates"]) == [*range(120), 400]
    assert collect_sorted_rows(results["decontamination"]) == clean
    assert collect_sorted_rows(results["source_mixing"].groupBy("source").count()) == [
        ("s0", 80),
        ("s1", 67),
        ("s2", 33),
    ]
    assert all(df.dtypes == documents_df.dtypes for df in list(results.values())[:-1])

    files = sorted(results["source_mixing"].inputFiles())
    training_order = [
        row.doc_id for file in files for row in spark.read.parquet(file).collect()
    ]
    for _, shard_doc_ids in (
        to_pandas(results["sharding"]).sort_values("slot").groupby("shard")["doc_id"]
    ):
        assert list(shard_doc_ids) == [
            doc_id for doc_id in training_order if doc_id in set(shard_doc_ids)
        ]
    assert collect_sorted_rows(
        results["sharding"].drop("shard", "slot")
    ) == collect_sorted_rows(results["source_mixing"])

    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", data_dir, f"{tmp_path}/shards"]
    )
    corpus_pipeline.main()
    output_df = spark.read.parquet(f"{tmp_path}/shards").select(
        results["sharding"].columns
    )
    assert collect_sorted_rows(output_df) == collect_sorted_rows(results["sharding"])


EXPECTED_EDGE_CASE_IDS = {
    "language_id": [-9, 5, 6, 7, 8, 8, 2**63 - 2, None],
    "near_duplicates": [-9, 1, 2, 3, 4, 5, 6, 7, 2**63 - 2, None],
    "decontamination": [1, 2, 3, 4, 5, 6, 7, 2**63 - 2, None],
    "sharding": [-9, 1, 2, 3, 4, 5, 6, 7, 8, 8, 2**63 - 2, None],
}


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_cases_and_preserves_columns(
    spark, odd, tmp_path, name, stage
):
    result_df = materialize(
        stage(spark, odd, write_corpus(tmp_path, [], [(0, generate_text(8, 20))]))
    )
    assert sorted(result_df.columns) == sorted(odd.columns)
    assert set(collect_sorted_rows(result_df.drop("shard", "slot"))) <= set(
        collect_sorted_rows(odd.drop("shard", "slot"))
    )
    if name == "source_mixing":
        assert (
            set(collect_doc_ids(result_df)) == set(collect_doc_ids(odd)) - {1, 2, 3}
            and collect_doc_ids(result_df).count(8) == 4
        )
    else:
        assert collect_doc_ids(result_df) == EXPECTED_EDGE_CASE_IDS[name]


def test_language_filter_keeps_all_documents_when_none_are_labelled(spark, odd):
    assert (
        corpus_pipeline.keep_known_languages(
            spark, odd.where("lang IS NULL"), ""
        ).count()
        == 2
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []

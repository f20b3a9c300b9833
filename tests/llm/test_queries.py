"""What holds for the corpus queries alike."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from placecast.llm import queries
from placecast.llm.__main__ import main
from placecast.llm.shingles import Shingles
from placecast.llm.token_counts import count_tokens
from placecast.llm.vocabulary import Vocabulary
from tests.helpers import get_physical_plan
from tests.llm.made_up_corpus import make_edge_case_documents, write_corpus

JVM_ONLY_QUERIES = (
    queries.curriculum_mix,
    queries.document_shards,
    queries.document_licenses,
)
PYTHON_UDF_QUERIES = (
    queries.word_piece_counts,
    queries.benchmark_contamination,
    queries.document_languages,
    queries.repeated_passages,
    queries.near_duplicate_classes,
    queries.nearest_embeddings,
    queries.language_model_scores,
)


@pytest.mark.parametrize(
    "query", JVM_ONLY_QUERIES + PYTHON_UDF_QUERIES, ids=lambda query: query.__name__
)
def test_empty_tables_give_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_no_step_runs_python_or_pairs_all_rows(
    spark, tmp_path, capsys, monkeypatch, query
):
    plans, write = [], DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_physical_plan(writer._df, capsys))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    query(spark, write_corpus(tmp_path, make_edge_case_documents())).write.parquet(
        f"{tmp_path}/result"
    )
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_the_command_line_stores_a_querys_whole_result(spark, sample_dir, tmp_path):
    main(["document_shards", sample_dir, str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/document_shards").count() == 1_000


def test_a_text_with_broken_utf8_is_read_with_replacement_characters(spark):
    # The bytes FF and C3 are made-up damage.
    broken = spark.sql("SELECT string(x'61FF20C3') AS text")
    assert count_tokens(broken, Vocabulary.from_word_pieces(["a", "##�"])).drop(
        "text"
    ).first() == (2, 3, 1)


def test_the_code_that_tasks_run_needs_no_copy_of_the_package(tmp_path):
    script = (
        "import pickle, sys, pyarrow; sys.modules['placecast'] = None; "
        "print(len(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b c']), 2).hashes))"
    )
    task = cloudpickle.dumps(Shingles.of)
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=task, cwd=tmp_path
        ).strip()
        == b"2"
    )

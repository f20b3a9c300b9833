import math

import numpy as np
import pandas as pd
import pytest

from placecast.llm import queries
from placecast.llm.nearest_neighbours import build_index, candidates_for_recall, search
from placecast.llm.quantiser import Quantiser
from placecast.sources.tables import create_local_df
from tests.helpers import collect_sorted_rows
from tests.llm.made_up_corpus import with_conflicting_columns


def create_embeddings_df(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_knn(vectors, k):
    results = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, start=1)
        ]
    return results


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_traverse_yields_all_cells_ordered_by_summed_distance():
    sample = np.random.default_rng(0).normal(size=(300, 7))
    quantiser = Quantiser.fit(sample, centroids=9, seed=0)
    distances = -np.add.outer(
        quantiser.first @ sample[0, :4], quantiser.second @ sample[0, 4:]
    )
    assert list(quantiser.traverse(sample[0])) == list(np.argsort(distances.ravel()))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_exhaustive_search_is_exact_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).integers(1, 9, size=(900, 6)) - 4.5
    vectors[::3] = vectors[0]
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = search(
        build_index(df, shard_rows=64), df.where("vec_id % 20 = 0"), 5, candidates=900
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(vectors, 5)


def test_clustered_vectors_reach_target_recall_with_few_candidates(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 24))[rng.integers(60, size=6_000)] + rng.normal(
        0, 0.3, (6_000, 24)
    )
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(df, centroids=64, sample_rows=2_000, shard_rows=500)
    num_candidates = candidates_for_recall(index, 10)
    assert num_candidates < 600
    actual = collect_sorted_rows(
        search(index, df.where("vec_id % 20 = 0"), 10, num_candidates)
    )
    assert recall(actual, brute_force_knn(vectors, 10)) > 0.9


def test_invalid_rows_are_excluded_from_index_and_queries(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (10, [1.0, 2.0]),
        (11, [3.0]),
        (11, [3.0]),
        (12, [-1.0, 2.0]),
    ]
    df = with_conflicting_columns(create_embeddings_df(spark, rows))
    index = build_index(df)
    assert collect_sorted_rows(
        search(
            index, df.where("NOT vec_id <=> 12"), 20, candidates_for_recall(index, 20)
        )
    ) == [
        (10, 1, 11, 3),
        (10, 2, 11, 3),
        (10, 3, 12, 3),
        (11, 1, 10, 3),
        (11, 2, 12, -3),
    ]


@pytest.mark.parametrize("entries", [0, 1])
def test_search_returns_no_rows_when_index_has_no_other_vectors(spark, entries):
    df = create_embeddings_df(spark, [(0, [1.0])])
    index = build_index(df.limit(entries))
    assert search(index, df, 3, candidates_for_recall(index, 3)).count() == 0


def test_sample_embeddings_reach_target_recall_with_exact_scores(spark, sample_dir):
    embeddings_pdf = pd.read_parquet(f"{sample_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    vectors = np.stack(embeddings_pdf["embedding"]).astype(float)
    actual = collect_sorted_rows(queries.nearest_embeddings(spark, sample_dir))
    expected = brute_force_knn(vectors, 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], abs=1e-14
    )

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from placecast.llm import queries, queries_sql
from placecast.llm.count_min import StripedCountMinSketch
from placecast.llm.substring_dedup import remove_repeated_passages
from placecast.sources.tables import create_local_df
from tests.helpers import assert_same_table, get_physical_plan, run_sql
from tests.llm.made_up_corpus import make_edge_case_documents, create_texts_df, words_of


def brute_force_dedup(documents, window, tiebreakers=None):
    seen, results = set(), []
    for doc_id, text in sorted(
        documents,
        key=lambda row: (row[0] is None, row[0], tiebreakers and tiebreakers[row]),
    ):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                deduplicated_text,
                tuple(sorted(removed_positions)),
            )
        )
    return Counter(results)


def collect_results(df):
    return Counter(
        (*row[:4], tuple(pos for span in row.removed for pos in range(*span)))
        for row in df.collect()
    )


@pytest.mark.parametrize("width", [50, 60_000, 30_000_000])
def test_merged_sketch_has_no_false_negatives_and_bounded_false_positives(width):
    rng = np.random.default_rng(0)
    sketch = StripedCountMinSketch(2, width, width // 3 + 1)
    items = rng.integers(2**63, size=30_000, dtype=np.uint64)[
        rng.integers(30_000, size=(5, 2_000))
    ]
    partial_sketches = pa.concat_tables(
        [sketch.pieces(block, hashes) for block, hashes in enumerate(items)]
    )
    stripes = set(partial_sketches["stripe"].to_pylist())
    merged = pa.concat_tables(
        [
            sketch.merge(partial_sketches.filter(pc.field("stripe") == stripe))
            for stripe in stripes
        ]
    )
    flagged = [
        sketch.may_repeat(hashes, merged.filter(pc.field("block") == block))
        for block, hashes in enumerate(items)
    ]

    _, inverse, counts = np.unique(
        items.ravel(), return_inverse=True, return_counts=True
    )
    assert np.concatenate(flagged)[counts[inverse] > 1].all()
    assert (
        np.concatenate(flagged)[counts[inverse] == 1].mean()
        <= 1.2 * (items.size / width) ** 2
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("window", "counters_per_byte"), [(1, 1), (6, 0.001), (6, 4)])
def test_dedup_is_exact_despite_sketch_collisions(spark, window, counters_per_byte):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "A", "b", "é", "a,"], k=rng.randrange(40)))
        for _ in range(200)
    ]
    texts += ["x " * 50, *texts[:1] * 100]
    result_df = remove_repeated_passages(
        create_texts_df(spark, texts), window, counters_per_byte, block_bytes=1_000
    )
    assert collect_results(result_df) == brute_force_dedup(enumerate(texts), window)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("block_bytes", [300, 700])
def test_duplicate_and_null_ids_are_ordered_consistently_without_partition_skew(
    spark, block_bytes
):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=20)))
        for doc_id in [None, 2**63 - 1] * 200
    ]
    documents_df = create_local_df(spark, rows, "doc_id bigint, text string")
    tiebreakers = {
        row[:2]: row.draw % 2**64
        for row in documents_df.selectExpr("*", "xxhash64(*) AS draw").collect()
    }
    result_df = remove_repeated_passages(documents_df, 6, block_bytes=block_bytes)
    assert collect_results(result_df) == brute_force_dedup(rows, 6, tiebreakers)
    assert (
        max(Counter(result_df.selectExpr("spark_partition_id()").collect()).values())
        < 150
    )


def test_edge_case_rows_match_brute_force(odd):
    assert collect_results(remove_repeated_passages(odd)) == brute_force_dedup(
        [row[:2] for row in make_edge_case_documents()], 20
    )


def test_sample_corpus_matches_sql_and_is_shuffled_once(spark, sample_dir, capsys):
    result_df = queries.repeated_passages(spark, sample_dir)
    assert_same_table(
        result_df.toArrow(),
        run_sql(queries_sql.REPEATED_PASSAGES, sample_dir, ["documents"]),
    )
    final_plan = get_physical_plan(result_df, capsys).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and final_plan.count("merge_stripe") == 1

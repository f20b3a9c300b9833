import random

import numpy as np
import pyarrow as pa
import pytest

from placecast.llm import jaccard_join, queries, queries_sql
from placecast.llm.banding import Banding
from placecast.llm.components import connected_components
from placecast.llm.jaccard_join import jaccard_classes, deduplicate_by_class
from placecast.llm.shingles import Shingles
from placecast.sources.tables import create_local_df
from tests.helpers import assert_same_table, collect_sorted_rows, run_sql
from tests.llm.made_up_corpus import generate_text, create_texts_df, words_of


def brute_force_jaccard_join(texts, threshold=0.8):
    word_lists = [words_of(text.lower()) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    shingle_bits = {
        shingle: 1 << i for i, shingle in enumerate(set().union(*shingle_sets))
    }
    masks = [sum(map(shingle_bits.get, shingles)) for shingles in shingle_sets]
    adjacency = [
        [
            i
            for i, right in enumerate(masks)
            if (left & right).bit_count() / (left | right).bit_count() >= threshold
        ]
        for left in masks
    ]
    class_ids = list(range(len(texts)))
    while class_ids != (
        updated_ids := [
            min(class_ids[i] for i in neighbours) for neighbours in adjacency
        ]
    ):
        class_ids = updated_ids
    return [
        (doc_id, class_ids[doc_id], len(neighbours) - 1)
        for doc_id, neighbours in enumerate(adjacency)
    ]


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of texts shuffled to tiles in each verification pass."""
    original_tile_links = jaccard_join._tile_links
    counts = []

    def spy_tile_links(candidates_df, *args):
        counts.append(
            candidates_df.selectExpr("zeroifnull(sum(size(partners)))").first()[0]
        )
        return original_tile_links(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_tile_links", spy_tile_links)
    return counts


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, max_hashes=128)
    assert banding == Banding(bands=24, rows=5)
    assert (
        Banding(23, 5).collision_chance(0.8) < 0.9999 <= banding.collision_chance(0.8)
    )
    with pytest.raises(ValueError, match="can't reach"):
        Banding.for_recall(0.01, 0.9999, max_hashes=128)


def test_band_collision_rate_matches_theoretical_probability():
    pairs = [[f"{pair}-{word}" for word in range(104)] for pair in range(600)]
    texts = pa.array(
        [" ".join(words[start : start + 94]) for words in pairs for start in (0, 10)]
    )
    bands = Shingles.of(texts, 5).band_hashes(Banding(24, 5))
    collision_counts = (bands[::2] == bands[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(24 * 0.8**5, rel=0.04)
    assert collision_counts.var() == pytest.approx(24 * 0.8**5 * (1 - 0.8**5), rel=0.2)


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *map(sorted, zip(chain, chain[1:])),
        *((leaf, 999) for leaf in range(500, 560)),
        (7, 7),
    ]
    roots = dict(
        connected_components(
            create_local_df(spark, edges, "root bigint, node bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 560), 999], 500
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("block_texts", [7, 512])
def test_classes_and_link_counts_match_brute_force_for_any_block_size(
    spark, block_texts
):
    rng = random.Random(1)
    base_words = generate_text(1, 90).split()
    chain_words = generate_text(2, 400).split()
    near_duplicates = [
        " ".join(f"x{i}" if rng.random() < 0.015 else word for word in base_words)
        for i in range(90)
    ]
    chain = [" ".join(chain_words[start : start + 94]) for start in (0, 10, 20, 30, 41)]
    shared_prefix = [
        f"{generate_text(3, 40)} {generate_text(seed, 12)}" for seed in range(10, 40)
    ]
    texts = [
        *near_duplicates,
        *near_duplicates[:3] * 20,
        *chain,
        chain[0].upper(),
        *shared_prefix,
        "one two",
        "One  two",
        "one two three",
    ]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        jaccard_classes(create_texts_df(spark, texts), block_texts=block_texts)
    ) == brute_force_jaccard_join(texts)


def test_counts_links_in_large_clique_without_pairwise_tiles(spark, shipped):
    base_words = generate_text(1, 150).split()
    texts = [
        " ".join([*base_words[: i % 150], f"x{i}", *base_words[i % 150 + 1 :]])
        for i in range(3_000)
    ]
    classes_df = jaccard_classes(create_texts_df(spark, texts), block_texts=30)
    assert collect_sorted_rows(classes_df) == [(i, 0, 2_999) for i in range(3_000)]
    # With one tile per pair of the 100 blocks, each text would be shuffled 100 times.
    assert shipped[0] < 5 * 3_000


@pytest.mark.usefixtures("as_on_a_cluster")
def test_clusters_large_non_clique_without_pairwise_tiles_in_its_core(spark, shipped):
    rng = random.Random(2)
    base_words = generate_text(1, 190).split()
    # Two edits leave a text linked to many others but too far from the consensus for a clique. Six edits isolate it.
    edit_positions = [
        rng.sample(range(190), 2 if doc_id % 100 else 6) for doc_id in range(1_200)
    ]
    texts = [
        " ".join(
            "changed" if i in positions else word for i, word in enumerate(base_words)
        )
        + f" x{doc_id}"
        for doc_id, positions in enumerate(edit_positions)
    ]
    classes_df = jaccard_classes(
        create_texts_df(spark, texts), block_texts=40, count_links=False
    )
    assert collect_sorted_rows(classes_df) == [
        row[:2] for row in brute_force_jaccard_join(texts)
    ]
    # With one tile per pair of the 30 blocks, each text would be shuffled 30 times.
    assert sum(shipped) < 8 * 1_200


def test_deduplicates_edge_case_rows_to_one_per_class(odd):
    classes_df = jaccard_classes(odd)
    singletons = [(doc_id, doc_id, 0) for doc_id in (1, 2, 3, 4, 5, 6, 7, 2**63 - 2)]
    assert collect_sorted_rows(classes_df) == [
        *sorted([(-9, -9, 2), (8, -9, 2), (8, -9, 2), *singletons]),
        (None, None, 0),
    ]
    assert collect_sorted_rows(
        deduplicate_by_class(odd, classes_df)
    ) == collect_sorted_rows(odd.filter("NOT doc_id <=> 8"))


def test_removes_duplicate_rows_but_keeps_all_null_id_rows(spark):
    df = create_local_df(
        spark, [(1, "a"), (1, "a"), (None, "b"), (None, "b")], "doc_id int, text string"
    )
    assert collect_sorted_rows(deduplicate_by_class(df, jaccard_classes(df))) == [
        (1, "a"),
        (None, "b"),
        (None, "b"),
    ]


def test_sample_corpus_classes_match_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_CLASSES, sample_dir, ["documents"])
    assert_same_table(
        queries.near_duplicate_classes(spark, sample_dir).toArrow(), expected
    )

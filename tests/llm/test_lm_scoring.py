import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from placecast.llm import queries
from placecast.llm.lm_scoring import score_texts
from placecast.llm.lm_training import train_language_model
from placecast.llm.maxent import history_features, tokens_of
from placecast.llm.text import Words
from tests.helpers import to_pandas
from tests.llm.made_up_corpus import make_edge_case_documents, create_texts_df, words_of


def tokenize(text):
    return [*(word.encode().lower() for word in words_of(text)), None]


def expected_unigram_stats(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    frequencies = [[counts[token] for token in tokenize(text)] for text in texts]
    return [
        (
            len(row),
            np.count_nonzero(row),
            sum(math.log10((n + 0.5) / smoothed_total) for n in row),
        )
        for row in frequencies
    ]


def generate_sentence(rng):
    """Generate a synthetic sentence in which each word is random or determined by the word two positions back."""
    return " ".join(
        f"open{(pair_id := rng.randrange(8))} any{rng.randrange(60)} close{pair_id}"
        for _ in range(20)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    return create_texts_df(spark, [generate_sentence(rng) for _ in range(2_000)])


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus, classes=6, hash_bits=14, shard_tokens=20_000)


def test_next_token_probabilities_sum_to_one(model):
    counts = model.counts.toArrow()
    mass = model.weights.unit_mass.ravel()
    vocabulary = Words(
        counts["token"].combine_chunks(),
        np.arange(len(counts)),
        np.array([0, len(counts)]),
    )
    units = np.concatenate(
        [model.units.of(vocabulary), model.units.numbers[len(model.units.frequent) :]]
    )
    smoothed_counts = (
        np.pad(counts["n"].to_numpy(), (0, len(units) - len(counts))) + 0.5
    )
    for history in history_features(tokens_of(pa.array(["open1 any2 unseen"]))).T:
        log_probs = model.weights.log10_probabilities(
            np.tile(history[:, None], len(units)), units
        )
        assert (10**log_probs * smoothed_counts / mass[units]).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_skip_features_learn_non_adjacent_dependencies(spark, model):
    sentence = generate_sentence(random.Random(1))
    corrupted_words = sentence.translate(str.maketrans("01234567", "12345670")).split()
    mismatched = " ".join(
        corrupted_words[i] if i % 3 == 2 else word
        for i, word in enumerate(sentence.split())
    )
    valid_row, mismatched_row = sorted(
        score_texts(create_texts_df(spark, [sentence, mismatched]), model).collect()
    )
    assert (
        valid_row.score > valid_row.base_score + 30
        and valid_row.score > mismatched_row.score + 20
    )
    assert valid_row.perplexity == pytest.approx(10 ** (-valid_row.score / 61))


def test_training_is_independent_of_partitioning(corpus, model):
    retrained_model = train_language_model(
        corpus.repartition(5), classes=6, hash_bits=14, shard_tokens=20_000
    )
    np.testing.assert_array_equal(retrained_model.weights.table, model.weights.table)


def test_sharded_training_uses_each_token_once(corpus):
    sharded_model = train_language_model(
        corpus, classes=2, hash_bits=8, updates=1, shard_tokens=1_000
    )
    assert (
        sharded_model.weights.uses.sum()
        == 8 * sharded_model.total_tokens
        == 8 * 2_000 * 61
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("learned", ["doc_id != 5", "false"])
def test_join_returns_exact_counts_for_edge_case_rows(odd, learned):
    trained_model = train_language_model(
        odd.where(learned), classes=4, hash_bits=10, listed_tokens=40
    )
    scored = to_pandas(score_texts(odd, trained_model)).sort_values(
        ["n_tokens", "n_known", "base_score"]
    )
    texts = [text for _, text, *_ in make_edge_case_documents()]
    expected = sorted(
        expected_unigram_stats(
            [row.text for row in odd.where(learned).collect()], texts
        )
    )
    np.testing.assert_allclose(
        scored[["n_tokens", "n_known", "base_score"]], expected, atol=1e-7
    )
    assert np.isfinite(scored["score"]).all() and (scored["score"] < 0).all()


def test_model_beats_unigram_baseline_on_holdout_documents(spark, sample_dir):
    documents = pd.read_parquet(f"{sample_dir}/documents.parquet")
    scored = documents.merge(
        to_pandas(queries.language_model_scores(spark, sample_dir))
    )
    assert list(scored["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in documents["doc_id"]
    ]
    training = scored.query("not held_out")
    holdout = scored.query("held_out")
    expected = expected_unigram_stats(training["text"], scored["text"])
    np.testing.assert_allclose(
        scored[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-10
    )
    assert set(scored["train_tokens"]) == {training["n_tokens"].sum()}
    assert (holdout["score"] - holdout["base_score"]).sum() > 0.05 * holdout[
        "n_tokens"
    ].sum()

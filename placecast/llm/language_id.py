"""Language identification for whole texts and for spans within mixed-language texts.

A word's script rules out the languages that do not use it. The remaining languages are scored by naive Bayes
over the word's character n-grams, and Viterbi decoding finds the highest-scoring label sequence, with a penalty
for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from placecast.llm import ragged
from placecast.llm.columns import with_struct_fields
from placecast.llm.scripts import NGRAM_ORDERS, SCRIPT_COUNT, ScriptWords, script_table
from placecast.llm.text import CHUNK_BYTES, iter_chunks, map_texts, sanitize_text
from placecast.llm.viterbi import decode_spans
from placecast.settings import SEED

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_HASH_BITS = 17
_BUCKETS = 1 << _HASH_BITS
# Scores are fixed-point integers, so ties and sums do not depend on how the texts are batched.
_SCORE_UNITS_PER_NAT = 256
# Cap on one word's evidence against a language, in nats, so an isolated name never starts a new span.
_MAX_WORD_EVIDENCE = 10
# Weight of the cross-language mean used to smooth each language's n-gram frequencies.
_SMOOTHING = 0.01
# Minimum fraction of a language's letters that must be in a script for the language to count as using it.
_MIN_SCRIPT_SHARE = 0.02

_RESULT_DDL = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained model parameters for each of the ``languages``.

    ``gram_scores`` has one row per n-gram bucket and ``written_in`` one per script. Both have one column per language.
    """

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    written_in: np.ndarray
    script_table: np.ndarray


def train_language_profiles(
    labelled: DataFrame,
    sample_bytes: int = 16 << 20,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageProfiles:
    """Train a profile for each language on about ``sample_bytes`` of its text, or all of it if there is less.

    Whole texts are sampled by hash, so the same rows always produce the same profiles. Rows with a null language
    or no letters are ignored, and duplicate texts count once. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages, since the profiles are sent to every executor.
    """
    rows = labelled.select(
        sanitize_text(text_column).alias("text"),
        col(language_column).cast("string").alias("lang"),
    )
    language_sizes = sorted(
        rows.dropna()
        .groupBy("lang")
        .agg(F.sum(octet_length("text")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_sizes) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    languages = [name for name, _ in language_sizes]
    sample_fractions = lit(
        [sample_bytes / max(size, 1) for _, size in language_sizes]
    ).cast("array<double>")

    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    ).cast("int")
    sample_hash = pmod(xxhash64(lit(SEED), "text"), lit(2**53)) / 2**53
    sample = rows.select("text", language_index.alias("language")).filter(
        sample_hash < get(sample_fractions, "language")
    )
    table = script_table()
    partial_counts = sample.distinct().mapInArrow(
        partial(_count_features, table), "language int, feature int, n bigint"
    )
    totals = (
        partial_counts.groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )

    counts = np.zeros((_BUCKETS + SCRIPT_COUNT, len(languages)), np.float32)
    counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    trained_indices = np.flatnonzero(counts[_BUCKETS:].any(axis=0))
    ngram_counts = counts[:_BUCKETS, trained_indices]
    letter_counts = counts[_BUCKETS:, trained_indices]
    written_in = letter_counts >= _MIN_SCRIPT_SHARE * letter_counts.sum(axis=0)
    return LanguageProfiles(
        tuple(languages[index] for index in trained_indices),
        _ngram_scores(ngram_counts),
        written_in,
        table,
    )


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    switch_penalty: float = 15.0,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, computed from the text alone and without a shuffle.

    Each span has a ``lang`` and zero-based character offsets ``start`` (inclusive) and ``end`` (exclusive). The
    predicted language is the one whose spans contain the most letters, with ties going to the first by name. The
    score, from 0 to 1, is its fraction of the letters times its probability over those spans. Letters in a script
    that no language uses count towards none, so a text with only those scores 0. ``switch_penalty`` is in nats.

    A text that is null or has no letters is labelled ``und`` with score 0 and no spans, as is every text if
    ``profiles`` has no languages. Long texts are not truncated. All rows are kept, including duplicates, and empty
    input returns no rows. Input columns with the same names as the output columns are overwritten.
    """
    if not profiles.languages:
        return with_struct_fields(
            documents,
            struct(lit(UNDETERMINED), lit(0.0), array()).cast(f"struct<{_RESULT_DDL}>"),
        )
    predict = partial(
        _label_texts, profiles, round(switch_penalty * _SCORE_UNITS_PER_NAT)
    )
    # Scale down the chunk size, since the intermediate arrays have one column per language.
    return with_struct_fields(
        documents,
        map_texts(
            text_column, predict, _RESULT_DDL, CHUNK_BYTES // len(profiles.languages)
        ),
    )


def _count_features(
    table: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield feature counts per language: n-gram bucket counts, followed by letter counts per script."""
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            ngram_counts = np.zeros(_BUCKETS, np.int64)
            letter_counts = np.zeros(SCRIPT_COUNT, np.int64)
            for texts in iter_chunks(batch["text"].filter(languages == language)):
                words = ScriptWords(texts, table)
                np.add.at(letter_counts, words.scripts, words.ends - words.starts)
                for buckets in words.gram_buckets(_HASH_BITS):
                    ngram_counts[1:] += np.bincount(buckets, minlength=_BUCKETS)[1:]
            counts = np.concatenate([ngram_counts, letter_counts])
            features = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "language": np.full(len(features), language),
                    "feature": features,
                    "n": counts[features],
                }
            )


def _ngram_scores(counts: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log frequency per language, relative to its maximum. Unseen n-grams score 0 for all."""
    scores = np.zeros(counts.shape, np.int16)
    is_seen = counts.any(axis=1)
    if is_seen.any():
        frequencies = counts[is_seen] / np.maximum(counts.sum(axis=0), 1)
        log_freqs = np.log(
            frequencies + _SMOOTHING * frequencies.mean(axis=1, keepdims=True)
        )
        scores[is_seen] = np.round(
            (log_freqs - log_freqs.max(axis=1, keepdims=True))
            * _SCORE_UNITS_PER_NAT
            / NGRAM_ORDERS
        )
    return scores


def _word_scores(
    profiles: LanguageProfiles, words: ScriptWords, penalty: int
) -> np.ndarray:
    """Score each word for each language. A script mismatch costs more than two language switches."""
    char_scores = sum(
        profiles.gram_scores.take(buckets, axis=0)
        for buckets in words.gram_buckets(_HASH_BITS)
    )
    scores = np.stack(
        [
            np.add.reduceat(column, words.starts, dtype=np.int64)
            for column in char_scores.T
        ]
    )
    scores = np.maximum(
        scores - scores.max(axis=0), -_MAX_WORD_EVIDENCE * _SCORE_UNITS_PER_NAT
    ).astype(np.int32)

    mismatch_score = np.int32(
        -2 * penalty - _MAX_WORD_EVIDENCE * _SCORE_UNITS_PER_NAT - 1
    )
    is_known_script = profiles.written_in.any(axis=1)[words.scripts]
    return np.where(
        profiles.written_in.T.take(words.scripts, axis=1),
        scores,
        mismatch_score * is_known_script,
    ).T


def _label_texts(profiles: LanguageProfiles, penalty: int, texts: pa.Array) -> pa.Array:
    words = ScriptWords(texts, profiles.script_table)
    scores = _word_scores(profiles, words, penalty)
    span_bounds, labels = decode_spans(scores, words.bounds, penalty)
    text_span_bounds = np.searchsorted(span_bounds, words.bounds)
    span_text_ids = ragged.segment_ids(text_span_bounds)

    word_lengths = words.ends - words.starts
    letter_counts = np.zeros((len(texts), len(profiles.languages)))
    known_script_lengths = word_lengths * profiles.written_in.any(axis=1)[words.scripts]
    np.add.at(
        letter_counts,
        (span_text_ids, labels),
        ragged.sums(known_script_lengths, span_bounds),
    )
    predictions = letter_counts.argmax(axis=1)
    total_letters = ragged.sums(word_lengths, words.bounds)

    is_predicted = labels == predictions[span_text_ids]
    logits = np.zeros_like(letter_counts)
    np.add.at(
        logits,
        span_text_ids[is_predicted],
        ragged.sums(scores, span_bounds)[is_predicted] / _SCORE_UNITS_PER_NAT,
    )
    likelihoods = np.exp(logits - logits.max(axis=1, keepdims=True))
    probabilities = likelihoods[np.arange(len(texts)), predictions] / likelihoods.sum(
        axis=1
    )

    languages = pa.array([*profiles.languages, UNDETERMINED])
    text_offsets = words.text_starts[span_text_ids]
    spans = ragged.to_struct_array(
        start=words.starts[span_bounds[:-1]] - text_offsets,
        end=words.ends[span_bounds[1:] - 1] - text_offsets,
        lang=languages.take(labels),
    )
    return ragged.to_struct_array(
        lang_pred=languages.take(
            np.where(total_letters > 0, predictions, len(profiles.languages))
        ),
        score=probabilities * letter_counts.max(axis=1) / np.maximum(total_letters, 1),
        spans=ragged.to_list_array(spans, text_span_bounds),
    )

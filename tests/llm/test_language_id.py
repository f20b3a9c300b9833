from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from placecast.llm import queries, ragged
from placecast.llm.language_id import identify_languages, train_language_profiles
from placecast.llm.viterbi import decode_spans
from tests.helpers import to_pandas, collect_sorted_rows
from tests.llm.made_up_corpus import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    create_texts_df,
)


@pytest.fixture(scope="module")
def profiles(spark):
    return train_language_profiles(
        create_documents_df(
            spark,
            [(0, generate_text(0, 3_000, lang), lang, None) for lang in SYLLABLES],
        )
    )


def predict_languages(spark, profiles, *texts, **kwargs):
    return identify_languages(
        create_texts_df(spark, texts), profiles, **kwargs
    ).collect()


def best_path_score(scores, penalty):
    path_scores = np.zeros(scores.shape[1], np.int64)
    for step_scores in scores:
        path_scores = np.maximum(path_scores, path_scores.max() - penalty) + step_scores
    return path_scores.max()


@pytest.mark.parametrize("penalty", [0, 7, 60, 10_000])
@pytest.mark.parametrize("labels", [1, 5])
def test_blockwise_viterbi_finds_optimal_path_score(penalty, labels):
    bounds = ragged.lengths_to_bounds([0, 1, 127, 128, 129, 0, 1_500, 40, 0])
    scores = np.random.default_rng(penalty).integers(
        -9, 1, (bounds[-1], labels), np.int32
    )
    span_bounds, span_labels = decode_spans(scores, bounds, penalty)
    path = np.repeat(span_labels, np.diff(span_bounds))
    assert set(bounds) <= set(span_bounds)
    for start, end in pairwise(bounds):
        num_switches = np.count_nonzero(np.diff(path[start:end]))
        path_score = (
            scores[np.arange(start, end), path[start:end]].sum()
            - penalty * num_switches
        )
        assert path_score == best_path_score(scores[start:end], penalty)


def test_segments_multilingual_text_and_predicts_dominant_language(spark, profiles):
    parts = [
        (generate_text(1, 150), "aa"),
        (generate_text(2, 12, "bb"), "bb"),
        (generate_text(3, 1, "cc"), "cc"),
        (generate_text(4, 20, "bb"), "bb"),
    ]
    parts.append((generate_text(5, 9, "dd").upper(), "dd"))
    text = "🦊 " + ". 42 ".join(part for part, _ in parts)
    (row,) = predict_languages(spark, profiles, text)
    assert [(text[span.start : span.end], span.lang) for span in row.spans] == parts
    letter_counts = [sum(map(str.isalpha, part)) for part, _ in parts]
    assert (row.lang_pred, row.score) == (
        "aa",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )


def test_switch_penalty_suppresses_span_for_single_foreign_word(spark, profiles):
    text = f"{generate_text(1, 10)} {generate_text(2, 1, 'bb')} {generate_text(3, 10)}"
    assert [
        span.lang for span in predict_languages(spark, profiles, text)[0].spans
    ] == ["aa"]
    assert [
        span.lang
        for span in predict_languages(spark, profiles, text, switch_penalty=1)[0].spans
    ] == ["aa", "bb", "aa"]


def test_falls_back_to_unicode_script_for_unseen_letters(spark, profiles):
    unseen_letters, unknown_script, marks_only = predict_languages(
        spark, profiles, "ЪЭЫ", "霧の朝", "́ ́"
    )
    assert unseen_letters.lang_pred in ("cc", "dd") and unseen_letters.score >= 0.5
    assert (unknown_script.lang_pred, unknown_script.score) == ("aa", 0)
    assert marks_only.lang_pred == "und"


def test_very_long_word_does_not_overflow_scores(spark, profiles):
    assert (
        predict_languages(
            spark, profiles, generate_text(1, 1_000, "bb").replace(" ", "") * 400
        )[0].lang_pred
        == "bb"
    )


def test_trains_and_predicts_on_edge_case_rows(odd):
    predictions_df = identify_languages(odd, train_language_profiles(odd))
    rows = predictions_df.collect()
    assert [row.lang_pred for row in rows] == [
        *["und"] * 4,
        "bb",
        *["aa"] * 5,
        "cc",
        "aa",
    ]
    assert all((row.score, row.spans) == (0, []) for row in rows[:4])
    assert all(0.5 < row.score <= 1 for row in rows[4:])
    assert sorted(predictions_df.columns) == sorted(odd.columns)


def test_predicts_undetermined_without_training_labels(odd):
    predictions_df = identify_languages(
        odd, train_language_profiles(odd.where("lang IS NULL OR text IS NULL"))
    )
    assert collect_sorted_rows(
        predictions_df.select("lang_pred", "score").distinct()
    ) == [("und", 0)]


def test_classifies_holdout_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    documents_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    result_df = queries.document_languages(spark, sample_dir).drop("spans")
    joined_pdf = documents_pdf.merge(to_pandas(result_df))
    assert joined_pdf.query("held_out").eval("lang == lang_pred").mean() > 0.98
    assert len(joined_pdf) == len(documents_pdf) and joined_pdf[
        "held_out"
    ].mean() == pytest.approx(0.25, abs=0.05)

    documents_pdf.assign(
        lang=joined_pdf["lang"].mask(joined_pdf["held_out"], "xx")
    ).to_parquet(tmp_path / "documents.parquet")
    assert collect_sorted_rows(
        queries.document_languages(spark, str(tmp_path)).drop("spans")
    ) == collect_sorted_rows(result_df)

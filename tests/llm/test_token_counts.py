import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from placecast.llm import queries
from placecast.llm.token_counts import PieceCounter, count_tokens
from placecast.llm.vocabulary import Vocabulary, load_vocabulary
from placecast.sources.tables import read_table
from tests.helpers import collect_sorted_rows
from tests.llm.made_up_corpus import make_edge_case_documents, create_texts_df, words_of


def greedy_count(word, vocabulary):
    """Count pieces by brute-force longest match, returning 0 if the word cannot be tokenized."""
    count, start = 0, 0
    while start < len(word):
        pieces = vocabulary.continuing if start else vocabulary.initial
        match_ends = [
            end
            for end in range(start + 1, min(start + 70, len(word)) + 1)
            if word[start:end] in pieces
        ]
        if not match_ends:
            return 0
        count, start = count + 1, match_ends[-1]
    return count


def expected_counts(text, vocabulary):
    counts = [greedy_count(word.encode(), vocabulary) for word in words_of(text)]
    return len(counts), sum(counts) + counts.count(0), counts.count(0)


VOCABULARY_STRATEGY = st.sets(st.text("abé", min_size=1, max_size=5), max_size=14)


@settings(max_examples=400, deadline=None, database=None)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abé", min_size=1, max_size=12), max_size=20),
)
def test_piece_counter_matches_wordpiece_tokenizer(initial, continuing, words):
    pieces = ["?", *initial, *(f"##{piece}" for piece in continuing)]
    tokenizer = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)}, unk_token="?"
    )
    counter = PieceCounter(Vocabulary.from_word_pieces(pieces))
    for word in [*words, *(prefix + "".join(sorted(continuing)) for prefix in initial)]:
        assert counter.count(word.encode()) == sum(
            token.value != "?" for token in tokenizer.tokenize(word)
        )


def test_failure_transition_emits_multiple_pieces_and_unknown_word_is_one_token(
    spark, tmp_path
):
    (tmp_path / "pieces.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    counts_df = count_tokens(
        create_texts_df(spark, ["abcdz", "abcz a"]),
        load_vocabulary("pieces.txt", str(tmp_path)),
    )
    assert collect_sorted_rows(counts_df.drop("text")) == [(0, 1, 4, 0), (1, 2, 2, 1)]


@pytest.mark.parametrize("file_name", [queries.VOCABULARY_FILE, "piece_bpe_32k.model"])
def test_counts_tokens_in_edge_case_rows_and_preserves_other_columns(odd, file_name):
    vocabulary = load_vocabulary(file_name)
    counts_df = count_tokens(odd, vocabulary)
    expected = [
        (doc_id, *expected_counts(text, vocabulary))
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    assert (
        counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown").collect()
        == expected
    )
    assert sorted(counts_df.columns) == sorted([*odd.columns, "n_unknown"])


def test_sample_corpus_counts_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    vocabulary = load_vocabulary(queries.VOCABULARY_FILE)
    texts = collect_sorted_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [(doc_id, *expected_counts(text, vocabulary)) for doc_id, text in texts]
    assert collect_sorted_rows(queries.word_piece_counts(spark, data_dir)) == expected

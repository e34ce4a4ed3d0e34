from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyfit.llm import jobs
from tallyfit.llm.token_counts import (
    WordPieceAutomaton,
    with_token_counts,
    load_wordpiece_vocabulary,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns

VOCAB_STRATEGY = st.sets(st.text("abc", min_size=1, max_size=4), max_size=14)


def reference_token_count(word, initial_pieces, continuation_pieces):
    n_pieces = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if n_pieces else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return 0
        word, n_pieces = word[max(map(len, matches)) :], n_pieces + 1
    return n_pieces


@settings(max_examples=500)
@given(
    VOCAB_STRATEGY,
    VOCAB_STRATEGY,
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=5),
)
def test_automaton_agrees_with_greedy_longest_match(
    initial_pieces, continuation_pieces, words
):
    for extra in (set(), set("ab")):
        automaton = WordPieceAutomaton(
            [
                *initial_pieces,
                *extra,
                *(f"##{piece}" for piece in continuation_pieces | extra),
            ]
        )
        for word in words:
            assert automaton.count(word) == reference_token_count(
                word, initial_pieces | extra, continuation_pieces | extra
            )


def test_job_matches_reference_wordpiece_tokenizer(
    spark, corpus_dir, documents, tokenizer_dir
):
    vocabulary = ["[UNK]", *load_wordpiece_vocabulary(tokenizer_dir / jobs.PIECE_MODEL)]
    token_ids = {piece: token_id for token_id, piece in enumerate(vocabulary)}
    tokenizer = Tokenizer(models.WordPiece(token_ids, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encodings = ((doc_id, tokenizer.encode(text)) for doc_id, text in documents)
    expected = [
        (doc_id, len(enc), len(set(enc.word_ids)), enc.ids.count(0))
        for doc_id, enc in encodings
    ]
    assert_same_rows(jobs.token_counts(spark, corpus_dir), expected)


def test_token_counts_match_known_values(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["abcdz, abcz", None, " ", "a" + "b" * 300_000])
    )
    counts_df = with_token_counts(
        docs_df, ["a", "abcdx", "##b", "##c", "##cdy", "##dz", ","]
    )
    expected = [(0, 6, 3, 1), (1, 0, 0, 0), (2, 0, 0, 0), (3, 300_001, 1, 0)]
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens", "n_words", "n_unknown"), expected
    )

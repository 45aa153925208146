from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rentloom.llm import jobs
from rentloom.llm.tokenization import tokenizer_file
from rentloom.llm.word_pieces import COUNT_COLUMNS, PieceAutomaton, count_word_pieces
from tests.helpers import read_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    collect_tuples,
)


def count_by_backtracking(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int | None:
    start = n_pieces = 0
    while start < len(word):
        pieces = continuation_pieces if start else initial_pieces
        ends = range(min(len(word), start + 20), start, -1)
        start = next((end for end in ends if word[start:end] in pieces), None)
        if start is None:
            return None
        n_pieces += 1
    return n_pieces


def reference_token_counts(
    text: str | None, initial_pieces: set[str], continuation_pieces: set[str]
) -> tuple[int, int, int]:
    words = re.findall(r"[^\W_]+|\S", text or "")
    piece_counts = [
        count_by_backtracking(word, initial_pieces, continuation_pieces)
        for word in words
    ]
    return (
        len(words),
        sum(count or 1 for count in piece_counts),
        piece_counts.count(None),
    )


@settings(deadline=None, max_examples=300)
@given(
    *[st.sets(st.text("ab", max_size=5))] * 2, st.text("ab", min_size=1, max_size=14)
)
def test_automaton_count_matches_greedy_longest_match(
    initial_pieces, continuation_pieces, word
):
    automaton = PieceAutomaton.of(initial_pieces, continuation_pieces)
    assert automaton.count(word) == count_by_backtracking(
        word, initial_pieces, continuation_pieces
    )


def test_counts_match_reference_on_edge_case_documents(spark):
    initial_pieces = {*"abcdefghij😀", "ab", "abcd"}
    continuation_pieces = {*"abcdefghijklmné", "aaa", "cde"}
    rows = [*make_edge_case_documents(), (900, "a" * 50_000), (901, "ab,ab_1")]
    counts_df = count_word_pieces(
        documents(spark, rows), PieceAutomaton.of(initial_pieces, continuation_pieces)
    )
    expected = (
        (doc_id, *reference_token_counts(text, initial_pieces, continuation_pieces))
        for doc_id, text in rows
    )
    assert collect_tuples(counts_df, "doc_id", *COUNT_COLUMNS) == sort_rows(expected)


def test_empty_input(spark):
    assert (
        count_word_pieces(documents(spark, []), PieceAutomaton.of([], [])).collect()
        == []
    )


def test_token_counts_job_matches_reference_with_pretrained_vocabulary(
    spark, market_dir
):
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    pieces = set(map(model.id_to_piece, range(len(model))))
    initial_pieces = {
        piece.removeprefix("▁")
        for piece in pieces
        if piece[0] == "▁" or len(piece) == 1
    }
    expected = (
        (row["doc_id"], *reference_token_counts(row["text"], initial_pieces, pieces))
        for row in read_rows(market_dir, "documents")
    )
    assert collect_tuples(
        jobs.token_counts(spark, market_dir), "doc_id", *COUNT_COLUMNS
    ) == sort_rows(expected)

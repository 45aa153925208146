"""Count greedy WordPiece tokens in linear time, without materializing them (Song et al., 2021).

Matching traverses a vocabulary trie. When the next character has no edge, a failure link gives
the number of completed tokens and the node at which to resume matching, so no character is read
twice.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rentloom.llm.arrays import segment_sums
from rentloom.llm.batches import text_udf
from rentloom.llm.word_memo import WordFunction, make_worker_cache
from rentloom.llm.words import Words

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# Trie roots for word-initial pieces and continuation pieces.
_OPENING, _CONTINUING = 0, 1
_NO_LINK = -1

# A word is a run of letters and digits, or any other single non-whitespace character.
_WORD = re.compile(r"[^\W_]+|\S")

_WORD_START_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceAutomaton:
    """A vocabulary trie storing each node's edges, failure link and failure pop count."""

    edges: list[dict[str, int]]
    links: list[int]
    pops: list[int]

    @classmethod
    def of(cls, initial: Iterable[str], continuation: Iterable[str]) -> PieceAutomaton:
        """Build the automaton from word-initial pieces and continuation pieces."""
        edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in ((_OPENING, initial), (_CONTINUING, continuation)):
            for piece in pieces:
                node = root
                for character in piece:
                    node = edges[node].setdefault(character, len(edges))
                    if node == len(edges):
                        edges.append({})
                terminal_nodes.add(node)

        links = [_NO_LINK] * len(edges)
        pops = [0] * len(edges)
        queue = deque((_OPENING, _CONTINUING))
        while queue:
            parent = queue.popleft()
            queue.extend(edges[parent].values())
            for character, node in edges[parent].items():
                if node in terminal_nodes:
                    links[node], pops[node] = _CONTINUING, 1
                    continue
                fallback, n_pops = links[parent], pops[parent]
                while fallback != _NO_LINK and character not in edges[fallback]:
                    fallback, n_pops = links[fallback], n_pops + pops[fallback]
                if fallback != _NO_LINK:
                    links[node], pops[node] = edges[fallback][character], n_pops
        return cls(edges, links, pops)

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceAutomaton:
        """Build from a SentencePiece vocabulary. Any single-character piece may start a word."""
        model = SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(i)
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        initial = [piece[1:] for piece in pieces if piece[0] == _WORD_START_MARK]
        continuation = [piece for piece in pieces if piece[0] != _WORD_START_MARK]
        return cls.of(
            [*initial, *(piece for piece in continuation if len(piece) == 1)],
            continuation,
        )

    def count(self, word: str) -> int | None:
        """Count a word's pieces by greedy longest match, or return None if matching fails."""
        edges = self.edges
        links = self.links
        pops = self.pops
        node, n_pieces = _OPENING, 0
        for character in word:
            while character not in edges[node]:
                node, n_pieces = links[node], n_pieces + pops[node]
                if node == _NO_LINK:
                    return None
            node = edges[node][character]
        while node not in (_CONTINUING, _NO_LINK):
            node, n_pieces = links[node], n_pieces + pops[node]
        return n_pieces if node == _CONTINUING else None


def count_word_pieces(docs_df: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add each text's ``n_words``, ``n_tokens`` and ``n_unknown``, without a shuffle.

    Each punctuation mark is a separate word. A word that cannot be tokenized with the vocabulary
    is unknown and counts as one token.

    Null and empty texts get zero counts, and neither texts nor words have a length limit. Rows are
    counted independently, including duplicate rows and ids. Existing columns with the same names
    are overwritten. Empty input returns an empty DataFrame.
    """
    get_cache = make_worker_cache(
        docs_df.sparkSession, _make_piece_counter, **vars(automaton)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        chunks = Words.of(texts)
        counts = get_cache().apply(chunks)[0].reshape(-1, len(COUNT_COLUMNS))
        totals = [segment_sums(column, chunks.bounds) for column in counts.T]
        return pa.StructArray.from_arrays(totals, COUNT_COLUMNS)

    counts = text_udf(count_batch, ", ".join(f"{name} long" for name in COUNT_COLUMNS))(
        "text"
    )
    return docs_df.withColumns({name: counts[name] for name in COUNT_COLUMNS})


def _make_piece_counter(**automaton: list) -> WordFunction:
    """Build a function that computes ``COUNT_COLUMNS`` for a whitespace-delimited chunk of text."""
    count_pieces = PieceAutomaton(**automaton).count

    def count_chunk(chunk: bytes) -> tuple[int, int, int]:
        piece_counts = list(
            map(count_pieces, _WORD.findall(chunk.decode(errors="replace")))
        )
        n_unknown = piece_counts.count(None)
        return len(piece_counts), sum(filter(None, piece_counts)) + n_unknown, n_unknown

    return count_chunk

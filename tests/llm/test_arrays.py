from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rentloom.llm import arrays
from rentloom.llm.words import Words
from tests.llm.corpora import split_words

TEXTS = st.lists(st.sampled_from([*"ab é\x00 \n\t\r", "seven77", "eight888"])).map(
    "".join
)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 14))
def test_sliding_windows_match_list_slices(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    array = np.array(values, dtype=np.int64)
    assert arrays.sliding_window_min(array, width).tolist() == [
        min(window) for window in windows
    ]

    hashes = arrays.window_hashes(array, width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )

    _, counts = arrays.sort_windows(array, np.arange(len(windows)), width)
    assert sorted(counts) == sorted(map(windows.count, set(windows)))


@settings(deadline=None)
@given(st.lists(st.none() | TEXTS, min_size=1, max_size=6))
def test_words_are_split_on_whitespace(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    word_ids, vocab_indices = words.numbered()
    assert words.spellings(vocab_indices[word_ids]) == expected
    assert len(vocab_indices) == len(set(expected)) == len(set(words.hashes()))
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]

    starts, _ = words.windows(2)
    bigrams = [
        bigram
        for batch in words.phrases(starts, np.full(len(starts), 2))
        for bigram in batch
    ]
    assert bigrams == [b" ".join(expected[start : start + 2]) for start in starts]


def test_word_ids_are_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        "rentloom.llm.words.hash_halves", lambda heads, _: np.zeros_like(heads)
    )
    word_ids, _ = Words.of(pa.array(["a b a c b"])).numbered()
    assert word_ids.tolist() == [0, 1, 0, 2, 1]


def test_window_counts_are_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(arrays, "window_hashes", lambda ids, width: np.zeros(len(ids)))
    order, counts = arrays.sort_windows(np.array([1, 2, 1, 2, 3]), np.arange(4), 2)
    assert (sorted(order[:2]), counts.tolist()) == ([0, 2], [2, 1, 1])

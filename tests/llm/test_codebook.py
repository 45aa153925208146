from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentloom.llm import codebook
from rentloom.llm.codebook import MAX_WORDS, SPELLED, Codebook, phrases_to_word_ids
from rentloom.llm.words import Words
from rentloom.sources.tables import create_small_df

# Synthetic words that differ only in a byte near the end, in trailing zero bytes or in length.
SHORT_WORDS = ["a", "a\0", "b", "é😀", "x" * 8, "x" * 9, "x" * 14 + "y", "x" * 15]
LONG_WORDS = ["x" * 16, "x" * 16 + "y", "a" + "\0" * 256]


def make_words(*texts: str | None) -> Words:
    return Words.of(pa.array(texts, pa.string()))


def make_codebook(vocabulary: list[str]) -> Codebook:
    return Codebook.of(*make_words(*vocabulary).halves()[:2])


@settings(deadline=None)
@given(
    known=st.lists(st.sampled_from(SHORT_WORDS), unique=True),
    said=st.lists(st.sampled_from(SHORT_WORDS + LONG_WORDS), min_size=3),
    gap=st.sampled_from([" ", "\n", "\t \r\n"]),
)
def test_packed_word_ids_map_one_to_one_to_words(known, said, gap):
    starts = np.arange(len(said) - 2)
    words = make_words(None, gap + gap.join(said), "")
    (phrases,) = make_codebook(known).pack(words, starts, np.full(len(starts), 3))
    word_ids, lengths = phrases_to_word_ids(phrases)

    expected = [word for start in starts for word in said[start : start + 3]]
    assert lengths.tolist() == [3] * len(starts) and len(word_ids) == len(expected)
    assert len(set(zip(word_ids, expected))) == len(set(word_ids)) == len(set(expected))


def test_distinguishes_words_on_hash_slot_collision(monkeypatch):
    monkeypatch.setattr(codebook, "_SLOTS", np.uint64(1))
    assert make_codebook(["b", "a"]).codes(make_words("a b c")).tolist() == [
        SPELLED,
        1,
        SPELLED,
    ]


def test_packs_long_text_in_batches_at_two_bytes_per_word():
    words = make_words("something common " * 50_000)
    starts = np.arange(0, 99_000, 5)
    batches = list(
        make_codebook(["common", "something"]).pack(
            words, starts, np.full(len(starts), 17)
        )
    )
    assert len(batches) > 1 and sum(map(len, batches)) == len(starts)
    assert sum(batch.nbytes for batch in batches) < len(starts) * (2 * 17 + 9)


@pytest.mark.parametrize("max_words", [0, 1, 2, 3, 5, MAX_WORDS])
def test_fit_assigns_codes_to_most_frequent_words_across_partitions(spark, max_words):
    texts = ["thin"] * 1000 + [
        "dense " * 320,
        "x y z " * 64,
        f"{'w' * 16} " * 5000,
        None,
        "",
    ]
    docs = create_small_df(spark, list(zip(texts)), "text string").repartition(8)
    fitted = Codebook.fit(docs, max_words)
    thin_code, dense_code, *tied_codes, long_code = fitted.codes(
        make_words("thin dense x y z", "w" * 16)
    ).tolist()
    assert [thin_code, dense_code, long_code] == [
        1 * (max_words > 0),
        2 * (max_words > 1),
        SPELLED,
    ]
    assert np.count_nonzero(tied_codes) == np.clip(max_words - 2, 0, 3)


def test_fit_on_empty_corpus_leaves_all_words_out_of_vocabulary(spark):
    fitted = Codebook.fit(create_small_df(spark, [], "text string"))
    assert fitted.codes(make_words("a \0")).tolist() == [SPELLED, SPELLED]


def test_rejects_vocabulary_larger_than_max_words():
    with pytest.raises(ValueError, match="at most"):
        make_codebook(list(map(str, range(MAX_WORDS + 1))))

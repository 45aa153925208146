"""Per-document counts used as text quality signals."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rentloom.llm import arrays
from rentloom.llm.batches import text_udf
from rentloom.llm.words import WHITESPACE, Words, text_bytes

_REPEAT_WINDOW = 5

# Byte values counted by each statistic. A UTF-8 character has exactly one byte outside 0x80-0xBF.
_BYTE_COUNTS = {
    "word_chars": bytes(set(range(256)) - set(range(0x80, 0xC0)) - set(WHITESPACE)),
    "n_symbols": b"#*$%&|<>",
    "n_digits": string.digits.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_stops": b".!?",
}

STATISTICS = (
    "n_words",
    *_BYTE_COUNTS,
    "n_lines",
    "n_dup_lines",
    "n_echo_words",
    "n_repeat_words",
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the counts in ``STATISTICS``, all zero for a null text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    equal to an earlier line, and ``n_echo_words`` counts words equal to the previous word.
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    """
    return text_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    lines = Words.of(texts, separators=b"\n")
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    n_lines = arrays.segment_sums(has_word, lines.bounds)
    word_keys = _per_text_word_keys(words)
    counts = {
        "n_words": words.counts,
        **_byte_counts(texts),
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - _count_distinct(_per_text_word_keys(lines)[has_word], len(texts)),
        "n_echo_words": arrays.segment_sums(
            ~arrays.key_change_mask(word_keys), words.bounds
        ),
        "n_repeat_words": arrays.segment_sums(
            _repeat_coverage_mask(words, word_keys), words.bounds
        ),
    }
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _byte_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = text_bytes(texts)
    bins = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    histogram = np.bincount(bins, minlength=256 * len(texts)).reshape(-1, 256)
    return {
        name: histogram[:, list(values)].sum(axis=1)
        for name, values in _BYTE_COUNTS.items()
    }


def _per_text_word_keys(words: Words) -> np.ndarray:
    """Return an integer key per word that uniquely identifies its (text, word) pair."""
    return words.text_numbers << 32 | words.numbered()[0]


def _count_distinct(keys: np.ndarray, n_texts: int) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return np.bincount(
        sorted_keys[arrays.key_change_mask(sorted_keys)] >> 32, minlength=n_texts
    )


def _repeat_coverage_mask(words: Words, keys: np.ndarray) -> np.ndarray:
    starts, _ = words.windows(_REPEAT_WINDOW)
    candidates = starts[
        arrays.is_duplicated(arrays.window_hashes(keys, _REPEAT_WINDOW)[starts])
    ]
    order, counts = arrays.sort_windows(keys, candidates, _REPEAT_WINDOW)
    repeated = candidates[order[np.repeat(counts > 1, counts)]]
    is_covered = np.zeros(len(keys), dtype=bool)
    is_covered[repeated[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_covered

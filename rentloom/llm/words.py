"""Split a batch of texts into words without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rentloom.llm.arrays import (
    key_change_mask,
    lengths_to_offsets,
    concat_ranges,
    runs,
    mix64,
)

WHITESPACE = b" \t\n\x0b\x0c\r"

_PHRASES_PER_BATCH = 1 << 13

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_LONG_WORD_MARKER = 0xFF << 56


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a UTF-8 buffer of newline-terminated texts and their offsets. Nulls become empty."""
    lines = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    offsets = lengths_to_offsets(pc.binary_length(lines).to_numpy())
    return np.frombuffer(lines.buffers()[2], np.uint8, offsets[-1]), offsets


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into a byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at word index ``bounds[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
        """Split texts into non-empty words on newlines and any byte in ``separators``."""
        data, offsets = text_bytes(texts)
        is_word_byte = bytes(byte not in separators + b"\n" for byte in range(256))
        in_word = np.frombuffer(data.tobytes().translate(is_word_byte), dtype=bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``width``-word window in a text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], n_windows), np.repeat(
            np.arange(len(n_windows)), n_windows
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        heads, tails, is_long = self.halves()
        tails[is_long] = [
            xxhash.xxh3_64_intdigest(word) for word in self.spellings(is_long)
        ]
        return hash_halves(heads, tails)

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning each word's id and one word index per id."""
        heads, tails, is_long = self.halves()
        long_word_ids: dict[bytes, int] = {}
        tails[is_long] = [
            long_word_ids.setdefault(word, _LONG_WORD_MARKER + len(long_word_ids))
            for word in self.spellings(is_long)
        ]
        hashes = hash_halves(heads, tails)
        order = np.argsort(hashes)
        is_group_start = key_change_mask(heads[order], tails[order])
        if is_group_start.sum() > key_change_mask(hashes[order]).sum():
            # After a hash collision, equal words may not be adjacent, so sort by the full key.
            order = np.lexsort((heads, tails))
            is_group_start = key_change_mask(heads[order], tails[order])
        word_ids = np.empty(len(order), dtype=np.int32)
        word_ids[order] = np.cumsum(is_group_start) - 1
        return word_ids, order[is_group_start]

    def spellings(self, indexer: np.ndarray | slice) -> list[bytes]:
        data = self.data.tobytes()
        offsets = (self.starts[indexer].tolist(), self.ends[indexer].tolist())
        return [data[start:end] for start, end in zip(*offsets)]

    def phrases(
        self, span_starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[list[bytes]]:
        """Yield word spans in batches of bounded size, joining the words with single spaces."""
        # Words never contain a newline, so that byte can mark the separators to delete.
        gap_starts = np.append(0, self.ends)
        buffer = self.data.copy()
        buffer[
            concat_ranges(gap_starts, np.append(self.starts, len(buffer)) - gap_starts)
        ] = ord("\n")
        buffer[self.ends] = ord(" ")
        joined = buffer.tobytes().replace(b"\n", b"")
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        for batch_start in range(0, len(span_starts), _PHRASES_PER_BATCH):
            batch = slice(batch_start, batch_start + _PHRASES_PER_BATCH)
            starts, ends = (
                offsets[span_starts[batch]],
                offsets[span_starts[batch] + lengths[batch]] - 1,
            )
            yield [
                joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]

    def halves(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pack each word's bytes and length into two uint64s, and flag words too long to fit."""
        uint64_view = np.ndarray(
            len(self.data) + 8, "<u8", self.data.tobytes() + bytes(16), strides=1
        )
        lengths = self.ends - self.starts
        heads = uint64_view[self.starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
        tails = uint64_view[self.starts + 8] & _PREFIX_BYTE_MASKS.take(
            lengths - 8, mode="clip"
        )
        return heads, tails | lengths.view(np.uint64) << np.uint64(56), lengths > 15


def hash_halves(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    return mix64(mix64(heads) ^ tails)


def remove_word_spans(
    texts: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the given spans of ``words`` from the texts, returning null for unchanged texts.

    Spans may overlap. Each span is removed with its trailing whitespace. At the end of a text, the
    preceding whitespace is removed too.
    """
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    data = texts.cast(pa.binary())
    cleaned_texts = [None] * len(texts)
    for first_span, n_spans in zip(*runs(rows)):
        row, row_spans = rows[first_span], slice(first_span, first_span + n_spans)
        text, word_starts = (
            data[row].as_py(),
            words.starts[words.bounds[row] : words.bounds[row + 1]],
        )
        indent = len(text) - len(text.lstrip(WHITESPACE))
        offsets = np.append(word_starts - word_starts[0] + indent, len(text))
        keep_starts, keep_ends = (
            offsets[indices[row_spans] - words.bounds[row]].tolist()
            for indices in (ends, starts)
        )
        cleaned = b"".join(
            text[start:end] for start, end in zip([0, *keep_starts], [*keep_ends, None])
        )
        cleaned_texts[row] = (
            cleaned.rstrip(WHITESPACE) if keep_starts[-1] == len(text) else cleaned
        )
    return pa.array(cleaned_texts, pa.binary()).view(pa.string())

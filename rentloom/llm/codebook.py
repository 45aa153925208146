"""Dictionary-encode phrases at two bytes per word, using the corpus's most frequent words.

Out-of-vocabulary words are stored as literals alongside the codes, so encoding is lossless and the
codebook only affects the encoded size. Equal words get equal codes, so phrases can be compared
without the codebook.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.llm import arrays
from rentloom.llm.batches import Batches, map_batches, slice_batches
from rentloom.llm.words import Words, hash_halves
from rentloom.sources.scratch import ScratchSpace, materialize

# The code reserved for out-of-vocabulary words, and the maximum vocabulary size.
SPELLED, MAX_WORDS = 0, (1 << 16) - 1

# Hash table slots, one word each. About one word in thirty loses its slot to a more frequent one.
_SLOTS = np.uint64(1 << 20)

# Counts are quantized to this step, which keeps most rare words out of the shuffle.
_COUNT_STEP = 32

_PHRASES_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class Codebook:
    """A mapping from each code to its word's :meth:`Words.halves`, at most 1 MiB in size."""

    heads: np.ndarray
    tails: np.ndarray

    @classmethod
    def of(cls, heads: np.ndarray, tails: np.ndarray) -> Codebook:
        """Assign codes to distinct words in the given order, starting at 1."""
        if len(heads) > MAX_WORDS:
            raise ValueError(f"a codebook holds at most {MAX_WORDS} words")
        return cls(
            *(np.insert(half.view(np.uint64), SPELLED, 0) for half in (heads, tails))
        )

    @classmethod
    def fit(cls, docs: DataFrame, max_words: int = MAX_WORDS) -> Codebook:
        """Build a codebook of the most frequent words of up to 15 bytes in the ``text`` column.

        Tasks count all their words and use stochastic rounding to keep the sums unbiased. The
        frequency cutoff comes from a histogram of the sums, so at most ``max_words`` words are
        collected to the driver. Null and empty texts have no words.
        """
        partial_counts = map_batches(
            docs.select("text"), _count_words, "head long, tail long, n long"
        )
        frequency_bin = F.floor(4 * F.log2(F.sum("n"))).alias("level")
        with ScratchSpace() as scratch:
            word_bins = materialize(
                partial_counts.groupBy("head", "tail").agg(frequency_bin),
                free_shuffles=True,
            )

        histogram = sorted(word_bins.groupBy("level").count().collect(), reverse=True)
        totals = accumulate(n_words for _, n_words in histogram)
        cutoff = next(
            (row["level"] for row, n in zip(histogram, totals) if n > max_words), -1
        )
        vocabulary = word_bins.filter(F.col("level") > cutoff).collect()
        vocabulary += word_bins.filter(F.col("level") == cutoff).take(
            max_words - len(vocabulary)
        )
        scratch.release()
        vocabulary.sort(key=lambda row: -row["level"])
        heads, tails, _ = np.array(vocabulary, dtype=np.int64).reshape(-1, 3).T
        return cls.of(heads, tails)

    def codes(self, words: Words) -> np.ndarray:
        """Look up each word's code by hash, comparing bytes to rule out collisions."""
        heads, tails, is_long = words.halves()
        codes = self._slots.take(_hash_slot(heads, tails))
        is_known = (
            (self.heads.take(codes) == heads)
            & (self.tails.take(codes) == tails)
            & ~is_long
        )
        return np.where(is_known, codes, SPELLED)

    def pack(
        self, words: Words, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[pa.Array]:
        """Encode word spans as ``codes`` and ``spelled`` literals, in batches of bounded size."""
        codes = self.codes(words)
        literals, offsets = _concat_words(words, codes == SPELLED)
        for i in range(0, len(starts), _PHRASES_PER_BATCH):
            batch_starts, batch_lengths = (
                values[i : i + _PHRASES_PER_BATCH] for values in (starts, lengths)
            )
            batch_codes = codes.take(arrays.concat_ranges(batch_starts, batch_lengths))
            byte_ranges = zip(
                offsets[batch_starts].tolist(),
                offsets[batch_starts + batch_lengths].tolist(),
            )
            fields = {
                "codes": pa.ListArray.from_arrays(
                    arrays.lengths_to_offsets(batch_lengths), batch_codes
                ),
                "spelled": pa.array(
                    [literals[start:end] for start, end in byte_ranges], pa.binary()
                ),
            }
            yield pa.StructArray.from_arrays(fields.values(), list(fields))

    @cached_property
    def _slots(self) -> np.ndarray:
        occupied, first_indices = np.unique(
            _hash_slot(self.heads[1:], self.tails[1:]), return_index=True
        )
        slots = np.full(_SLOTS, SPELLED, dtype=np.uint16)
        slots[occupied] = first_indices + 1
        return slots


def phrases_to_word_ids(phrases: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word IDs and lengths of encoded phrases, with one ID per distinct word."""
    word_ids = phrases.field("codes").flatten().to_numpy().astype(np.int32)
    word_ids[word_ids == SPELLED] = (
        MAX_WORDS + 1 + Words.of(phrases.field("spelled")).numbered()[0]
    )
    return word_ids, phrases.field("codes").value_lengths().to_numpy()


def _hash_slot(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    return (hash_halves(heads, tails) % _SLOTS).view(np.int64)


def _count_words(batches: Batches) -> Batches:
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for docs in slice_batches(batches):
        heads, tails, is_long = Words.of(docs["text"]).halves()
        heads, tails = heads[~is_long], tails[~is_long]
        order = np.argsort(hash_halves(heads, tails))
        heads, tails = (half[order].view(np.int64) for half in (heads, tails))
        starts, counts = arrays.runs(heads, tails)
        quantized = (
            counts + rng.integers(_COUNT_STEP, size=len(counts))
        ) // _COUNT_STEP
        partial_counts = pa.record_batch(
            {"head": heads[starts], "tail": tails[starts], "n": quantized}
        )
        yield partial_counts.filter(quantized > 0)


def _concat_words(words: Words, mask: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Concatenate the words selected by ``mask``, each with its trailing separator.

    Also return the byte offset into the result for every word, selected or not.
    """
    deltas = np.zeros(len(words.data) + 1, dtype=np.int8)
    deltas[words.starts[mask]] = 1
    deltas[words.ends[mask] + 1] -= 1
    byte_mask = np.cumsum(deltas[:-1], dtype=np.int8).view(bool)
    return words.data[byte_mask].tobytes(), arrays.lengths_to_offsets(
        (words.ends - words.starts + 1) * mask
    )

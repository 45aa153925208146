"""Bloom filtering against a key set of any size, without shuffling the filtered rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.limits import KEY_FILTER_WORDS
from rentloom.sources.scratch import checkpoint

# With four bits set per key, the false positive rate is about 1 in 200.
_KEYS_PER_WORD = 4

_HASH = "_filter_hash"
_WORD = "_filter_word"
_BITS = "_filter_bits"

# A shift uses only the low six bits of the shift amount, so each term takes the next six hash bits.
_MASK = " | ".join(f"shiftleft(1L, int({_HASH} >> {6 * n} & 63))" for n in range(4))


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter (Putze et al., 2007), stored as a broadcast table of 64-bit words.

    Its size is capped at ``KEY_FILTER_WORDS``; extra keys only raise the false positive rate.
    Key columns must have the same types wherever the filter is used.
    """

    columns: tuple[str, ...]
    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], n_keys: int) -> BloomFilter:
        n_words = min(
            n_keys // _KEYS_PER_WORD + 1, KEY_FILTER_WORDS.of(df.sparkSession)
        )
        bits = F.bit_or(F.expr(_MASK)).alias(_BITS)
        words_df = _with_key_hash(df, columns, n_words).groupBy(_WORD).agg(bits)
        return cls(tuple(columns), checkpoint(words_df), n_words)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the set, plus any false positives."""
        return self._where(df, _has_all_bits())

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely absent, the complement of :meth:`passing`."""
        return self._where(df, ~_has_all_bits())

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        hashed_df = _with_key_hash(df, self.columns, self.n_words)
        joined_df = hashed_df.join(F.broadcast(self.words), _WORD, "left")
        return joined_df.filter(condition).drop(_HASH, _WORD, _BITS)


def _with_key_hash(df: DataFrame, columns: Sequence[str], n_words: int) -> DataFrame:
    word_index = F.shiftrightunsigned(_HASH, 24) % n_words
    return df.withColumn(_HASH, F.xxhash64(*columns)).withColumn(_WORD, word_index)


def _has_all_bits() -> Column:
    return F.expr(f"({_MASK}) & ~coalesce({_BITS}, 0L) = 0")

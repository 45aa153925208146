"""Deterministic samples and splits based on a hash of the row ID and a seed.

Unlike ``sample`` and ``randomSplit``, the results are stable across repartitioning and retries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.operators.ordered import top_k

FIT, VALIDATION = "fit", "validation"

# Number of leading bits resolved by each pass of the radix selection for a split's cutoff.
_BITS_PER_PASS = 10


def sampling_hash(id_column: str, seed: int) -> Column:
    """Return a seeded 64-bit hash. It is bijective on a single 64-bit ID, so IDs never collide."""
    return F.xxhash64(F.lit(seed), F.col(id_column).cast("long"))


def sample_rows(df: DataFrame, id_column: str, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows without replacement and add a 1-based ``ordinal``."""
    return top_k(df, n, sampling_hash(id_column, seed))


@dataclass(frozen=True)
class Holdout:
    """A holdout split of known size. Rows with a hash up to ``cutoff`` form the validation set."""

    id_column: str
    seed: int
    cutoff: int | None
    n_fit: int
    n_validation: int

    @classmethod
    def draw(cls, df: DataFrame, id_column: str, fraction: float, seed: int) -> Holdout:
        """Hold out exactly ``fraction`` of the rows, rounded up, without a full sort or shuffle."""
        hashes_df = df.select(sampling_hash(id_column, seed).alias("number"))
        n_rows = hashes_df.count()
        n_validation = math.ceil(n_rows * Fraction(str(fraction)))
        cutoff = (
            _find_nth_smallest(hashes_df, n_validation, n_rows)
            if n_validation
            else None
        )
        return cls(id_column, seed, cutoff, n_rows - n_validation, n_validation)

    @property
    def is_validation(self) -> Column:
        is_held_out = sampling_hash(self.id_column, self.seed) <= F.lit(self.cutoff)
        return F.coalesce(is_held_out, F.lit(False))

    @property
    def subset(self) -> Column:
        return F.when(self.is_validation, VALIDATION).otherwise(FIT)


def _find_nth_smallest(
    hashes_df: DataFrame, n: int, n_rows: int, remaining_bits: int = 64
) -> int:
    """Find the n-th smallest hash by bucketing on leading bits and recursing into its bucket."""
    if n_rows <= 1 << _BITS_PER_PASS or remaining_bits < _BITS_PER_PASS:
        return hashes_df.orderBy("number").limit(n).agg(F.max("number")).first()[0]
    remaining_bits -= _BITS_PER_PASS
    prefix = F.shiftright("number", remaining_bits)
    for bucket, bucket_size in sorted(hashes_df.groupBy(prefix).count().collect()):
        if n <= bucket_size:
            return _find_nth_smallest(
                hashes_df.filter(prefix == bucket), n, bucket_size, remaining_bits
            )
        n -= bucket_size
    raise RuntimeError("the rows changed while they were being split")

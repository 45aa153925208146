"""Join per-key statistics to a large table, handling high key cardinality and skew."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.limits import BROADCAST_BYTES
from rentloom.operators.sizing import checkpoint_and_measure
from rentloom.sources.scratch import checkpoint

_HASH = "_key_hash"
_HOT = "_is_hot"
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values, including null, with more rows than an average shuffle partition.

    There are fewer hot keys than partitions, so their hashes can be broadcast.
    """

    columns: tuple[str, ...]
    hashes: DataFrame
    partitions: int

    @classmethod
    def of_counts(cls, counts_df: DataFrame, columns: Sequence[str]) -> HotKeys:
        """Detect hot keys from a materialized table with per-key row counts in ``n``."""
        n_partitions = int(
            counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_rows = counts_df.agg(F.sum("n")).first()[0] or 0
        hot_keys_df = counts_df.filter(F.col("n") > n_rows / n_partitions)
        hashes_df = hot_keys_df.select(
            F.xxhash64(*columns).alias(_HASH), F.lit(True).alias(_HOT)
        )
        return cls(tuple(columns), checkpoint(hashes_df.distinct()), n_partitions)

    def mark(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn(_HASH, F.xxhash64(*self.columns))
        return hashed_df.join(F.broadcast(self.hashes), _HASH, "left").drop(_HASH)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with its join keys and an upper bound on its size in bytes.

    ``hot_keys``, which may cover a subset of the join keys, lets a shuffle join skip key counting.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    n_bytes: int
    hot_keys: HotKeys | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Build a lookup by checkpointing ``df`` and measuring its size."""
        measured = checkpoint_and_measure(df)
        return cls(measured.rows, tuple(keys), measured.n_bytes)

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES.of(self.rows.sparkSession)

    def merge(self, other: Lookup) -> Lookup:
        """Full outer join two lookups with the same keys, so both can be attached in one join."""
        merged_df = self.rows.join(other.rows, list(self.keys), "full")
        return replace(self, rows=merged_df, n_bytes=self.n_bytes + other.n_bytes)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the lookup onto ``df``; rows with null or unmatched keys get nulls.

        A small lookup is broadcast to avoid shuffling ``df``. A large one uses a shuffle join
        with the hot keys salted.
        """
        if self.fits_broadcast:
            return df.join(F.broadcast(self.rows), list(self.keys), "left")
        return salted_left_join(df, self.rows, self.keys, self.hot_keys)

    def ensure_attached(self, df: DataFrame) -> DataFrame:
        return df if set(self.rows.columns) <= set(df.columns) else self.attach(df)


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join with salting to spread each hot key of ``df`` across all partitions.

    Only the lookup rows for hot keys are replicated.
    """
    if hot_keys is None:
        hot_keys = HotKeys.of_counts(
            checkpoint(df.groupBy(*keys).agg(F.count("*").alias("n"))), keys
        )
    # Salting by input partition ID also distributes exact duplicate rows.
    salt = F.when(F.col(_HOT), F.spark_partition_id() % hot_keys.partitions).otherwise(
        0
    )
    all_salts = F.sequence(
        F.lit(0), F.when(F.col(_HOT), hot_keys.partitions - 1).otherwise(0)
    )
    left_df = hot_keys.mark(df).withColumn(_SALT, salt).drop(_HOT)
    right_df = (
        hot_keys.mark(lookup_df).withColumn(_SALT, F.explode(all_salts)).drop(_HOT)
    )
    return left_df.join(right_df.hint("merge"), [*keys, _SALT], "left").drop(_SALT)


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a filter that allows predicate pushdown."""
    return df.filter(reduce(operator.and_, map(F.isnotnull, columns), F.lit(True)))

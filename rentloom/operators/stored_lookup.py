"""Persist a large lookup hash-bucketed by its first key, and read only what a batch needs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.limits import LOOKUP_BUCKET_BYTES
from rentloom.operators.key_filter import BloomFilter
from rentloom.operators.lookup import Lookup, drop_null_rows
from rentloom.operators.sizing import checkpoint_and_measure

# Caps the partition directories per lookup. Every bucket count is a divisor of this value.
_MAX_BUCKETS = 1 << 12

_BUCKET = "key_bucket"


@dataclass(frozen=True, kw_only=True)
class BucketedLookup(Lookup):
    """A lookup partitioned by bucket. ``in_buckets`` is ``rows`` plus the partition column."""

    in_buckets: DataFrame
    n_buckets: int


def write_lookup(lookup: Lookup, path: str) -> dict[str, Any]:
    """Write a lookup to a new directory and return the metadata that :func:`read_lookup` needs."""
    n_full_buckets = lookup.n_bytes // LOOKUP_BUCKET_BYTES.of(lookup.rows.sparkSession)
    n_buckets = min(1 << n_full_buckets.bit_length(), _MAX_BUCKETS)
    if n_buckets == 1:
        lookup.rows.write.parquet(path)
    else:
        bucketed_df = lookup.rows.withColumn(
            _BUCKET, _bucket_id(lookup.keys[0], n_buckets)
        )
        bucketed_df.repartitionById(n_buckets, _BUCKET).write.parquet(
            path, partitionBy=_BUCKET
        )
    metadata = {"schema": lookup.rows.schema.toDDL(), "keys": lookup.keys}
    return {**metadata, "n_bytes": lookup.n_bytes, "n_buckets": n_buckets}


def read_lookup(
    spark: SparkSession,
    path: str,
    schema: str,
    keys: list[str],
    n_bytes: int,
    n_buckets: int = 1,
) -> Lookup:
    if n_buckets == 1:
        return Lookup(spark.read.schema(schema).parquet(path), tuple(keys), n_bytes)
    bucketed_df = spark.read.schema(f"{schema}, {_BUCKET} int").parquet(path)
    lookup_df = bucketed_df.drop(_BUCKET)
    return BucketedLookup(
        lookup_df, tuple(keys), n_bytes, in_buckets=bucketed_df, n_buckets=n_buckets
    )


@dataclass(frozen=True)
class KeyPruningFilter:
    """A batch's key values as a Bloom filter and a set of bucket IDs, both bounded in size."""

    values: BloomFilter
    buckets: frozenset[int]

    @classmethod
    def of(cls, batch_df: DataFrame, column: str) -> KeyPruningFilter:
        distinct_keys = checkpoint_and_measure(
            drop_null_rows(batch_df.select(column), [column]).distinct()
        )
        bucket_ids = distinct_keys.rows.agg(
            F.collect_set(_bucket_id(column, _MAX_BUCKETS))
        ).first()[0]
        return cls(
            BloomFilter.of(distinct_keys.rows, [column], distinct_keys.n_rows),
            frozenset(bucket_ids),
        )

    def entries_of(self, lookup: Lookup) -> DataFrame:
        """Return the rows whose first key is in the batch, plus Bloom filter false positives.

        Requires no shuffle. For a bucketed lookup, partition pruning skips the other buckets.
        """
        lookup_df = lookup.rows
        if isinstance(lookup, BucketedLookup):
            bucket_ids = sorted({bucket % lookup.n_buckets for bucket in self.buckets})
            lookup_df = lookup.in_buckets.filter(
                F.col(_BUCKET).isin(bucket_ids)
            ).select(*lookup_df.columns)
        return self.values.passing(lookup_df).select(*lookup_df.columns)

    def prune(self, lookup: Lookup) -> Lookup:
        """Prune the lookup to roughly the batch's size without changing the batch's matches."""
        return Lookup.of(self.entries_of(lookup), lookup.keys)


def _bucket_id(key: str, n_buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(n_buckets))

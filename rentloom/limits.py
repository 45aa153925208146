"""Configurable limits that depend on data volume and cluster size.

Each limit is a Spark config setting, so an override applies to every job in the session.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a broadcast lookup table. Larger tables use a salted shuffle join.
BROADCAST_BYTES = Limit("spark.rentloom.broadcastBytes", 64 << 20)

# Approximate maximum bucket size for a saved lookup table, so a batch can skip unneeded buckets.
LOOKUP_BUCKET_BYTES = Limit("spark.rentloom.lookupBucketBytes", 16 << 20)

# Maximum Bloom filter size in 64-bit words. Each executor's copy uses about 40 bytes per word.
KEY_FILTER_WORDS = Limit("spark.rentloom.keyFilterWords", 1 << 21)

# Maximum rows one task sorts for a rank or running total. Larger inputs are range-partitioned.
ROWS_PER_SLICE = Limit("spark.rentloom.rowsPerSlice", 2_000_000)

# Minimum number of listings an amenity must appear in to become a feature. Increase it as the
# data grows, or misspellings will also become feature columns.
MIN_AMENITY_LISTINGS = Limit("spark.rentloom.minAmenityListings", 15)

# Maximum vocabulary size to inline in a query plan. Larger vocabularies are joined instead, and
# jobs that write one column per value emit a warning.
MAX_COLUMNS = Limit("spark.rentloom.maxColumns", 10_000)

# Maximum input size per streaming micro-batch, so a backlog is processed incrementally.
STREAM_BATCH_BYTES = Limit("spark.rentloom.streamBatchBytes", 256 << 30)

# Maximum training rows that MLlib re-bins for each block of trees. Larger inputs are binned once.
MAX_UNBINNED_ROWS = Limit("spark.rentloom.maxUnbinnedRows", 50_000)

# Maximum number of tree nodes per model; every executor holds a copy while scoring.
MAX_MODEL_NODES = Limit("spark.rentloom.maxModelNodes", 5_000_000)

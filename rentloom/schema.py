"""Schema definitions for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LISTING_ID = StructField("listing_id", LongType())
RENT = StructField("y", DoubleType())
WEIGHT = StructField("w", DoubleType())

# Listing attributes provided by the advertiser.
LISTING_SCHEMA = StructType(
    [
        StructField("square_meters", DoubleType()),
        StructField("contract_type", StringType()),
        StructField("availability", StringType()),
        StructField("description", StringType()),
        StructField("other_features", StringType()),
        StructField("conditions", StringType()),
        StructField("floor", StringType()),
        StructField("elevator", StringType()),
        StructField("energy_efficiency_class", StringType()),
        StructField("condominium_fees", DoubleType()),
        StructField("zone", StringType()),
    ]
)
LISTING_COLUMNS = tuple(LISTING_SCHEMA.names)
TEXT_COLUMNS = tuple(
    field.name for field in LISTING_SCHEMA if field.dataType == StringType()
)

# Training listings are labeled with a monthly rent in euros. Test listings are unlabeled.
TRAIN_SCHEMA = StructType([LISTING_ID, RENT, WEIGHT, *LISTING_SCHEMA])
TEST_SCHEMA = StructType([LISTING_ID, WEIGHT, *LISTING_SCHEMA])

# Feed of new and updated listings. Both timestamps are in UTC.
FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        LISTING_ID,
        StructField("posted_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *LISTING_SCHEMA,
    ]
)

# Raw lines of delivered CSV files, and the record parsed from a valid line.
DELIVERY_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)
DELIVERED_LISTING_SCHEMA = StructType([RENT, WEIGHT, *LISTING_SCHEMA])

# Place names with WGS-84 coordinates in degrees.
GAZETTEER_SCHEMA = StructType(
    [
        StructField("place", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)

# A boosted-tree model, one tree per row, with node 0 as the root. A split sends a value below its
# threshold to yes_node, any other value to no_node and null to missing_node. A leaf has no feature.
TREE_NODE_SCHEMA = StructType(
    [
        StructField("node", IntegerType()),
        StructField("feature", StringType()),
        StructField("threshold", DoubleType()),
        StructField("yes_node", IntegerType()),
        StructField("no_node", IntegerType()),
        StructField("missing_node", IntegerType()),
        StructField("gain", DoubleType()),
        StructField("cover", DoubleType()),
        StructField("leaf_value", DoubleType()),
    ]
)
TREES_SCHEMA = StructType(
    [
        StructField("tree_id", LongType()),
        StructField("nodes", ArrayType(TREE_NODE_SCHEMA)),
    ]
)

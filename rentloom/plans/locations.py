"""Zone geocoding and distances to the city centre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions.geodesy import geodesic_distance
from rentloom.operators.aggregates import roll_up_counts, value_counts
from rentloom.operators.geocoding import build_place_lookup, resolve_places
from rentloom.operators.lookup import Lookup, drop_null_rows
from rentloom.sources.scratch import checkpoint
from rentloom.sources.tables import LISTING_KEY, Source, open_tables

DISTANCE = "distance_to_duomo_km"

# Latitude and longitude of Piazza del Duomo.
CITY_CENTRE = (45.4642, 9.19)


def zone_distances(listings: DataFrame, places: Lookup) -> Lookup:
    """Build a lookup of each zone's distance to the city centre, null for unresolved zones."""
    zones = resolve_places(listings, "zone", places)
    return Lookup.of(zones.select("zone", _distance_to_centre()), ["zone"])


def geocode_zones(spark: SparkSession, data: Source) -> DataFrame:
    """Geocode each distinct zone by exact name, then normalized name, then hyphen-separated part."""
    tables = open_tables(spark, data)
    return resolve_places(
        tables.listings, "zone", build_place_lookup(tables["gazetteer"])
    )


def listing_distances(spark: SparkSession, data: Source) -> DataFrame:
    """Return the distance in kilometres from each listing's zone to the city centre."""
    tables = open_tables(spark, data)
    distances = zone_distances(tables.listings, build_place_lookup(tables["gazetteer"]))
    return distances.attach(tables.listings).select(*LISTING_KEY, "zone", DISTANCE)


def unresolved_zones(spark: SparkSession, data: Source) -> DataFrame:
    """Count listings per split for each zone without coordinates, including the null zone."""
    return (
        _count_listings_by_location(spark, data)
        .filter(F.isnull("lat"))
        .select("split", "zone", "n")
    )


def sparse_distances(
    spark: SparkSession, data: Source, min_listings: int = 5
) -> DataFrame:
    """Return each split's points with fewer than ``min_listings`` listings, and their distances."""
    points = roll_up_counts(
        drop_null_rows(_count_listings_by_location(spark, data), ["lat"]),
        "split",
        "lat",
        "lon",
    )
    return points.filter(F.col("n") < min_listings).select(
        "split", "lat", "lon", _distance_to_centre(), "n"
    )


def _count_listings_by_location(spark: SparkSession, data: Source) -> DataFrame:
    """Count listings per split and zone, then join coordinates to the aggregated rows only."""
    tables = open_tables(spark, data)
    counts = checkpoint(value_counts(tables.listings, "split", "zone"))
    geocoded = resolve_places(counts, "zone", build_place_lookup(tables["gazetteer"]))
    return counts.join(geocoded, "zone", "left")


def _distance_to_centre() -> Column:
    return geodesic_distance("lat", "lon", CITY_CENTRE).alias(DISTANCE)

"""Resolve place names against a gazetteer table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.geodesy import is_valid_coordinate
from rentloom.functions.text import fold_place_name, strip
from rentloom.operators.lookup import Lookup, drop_null_rows
from rentloom.operators.stored_lookup import KeyPruningFilter
from rentloom.sources.scratch import checkpoint


def build_place_lookup(gazetteer_df: DataFrame) -> Lookup:
    """Build a place lookup from the gazetteer, dropping rows with invalid coordinates."""
    places_df = gazetteer_df.select("place", "lat", "lon")
    return Lookup.of(
        places_df.filter(is_valid_coordinate(F.col("lat"), F.col("lon"))), ["place"]
    )


def resolve_places(df: DataFrame, column: str, places: Lookup) -> DataFrame:
    """Return one row per distinct non-null name, with its matched ``place``, ``lat`` and ``lon``.

    ``tier`` records which candidate matched first: 'exact' for the name as written, 'folded' for
    the name with case, accents and punctuation normalized, 'part' for one of its hyphenated parts
    from left to right, and 'none' if there was no match.
    """
    name = F.col(column)
    parts = F.when(
        name.contains("-"), F.transform(F.split(name, "-"), strip)
    ).otherwise(F.array())
    candidates_df = (
        drop_null_rows(df.select(column), [column])
        .distinct()
        .withColumn("_folded", fold_place_name(name))
        .select(
            name,
            F.posexplode(F.concat(F.array(name, "_folded"), parts)).alias(
                "try", "place"
            ),
        )
    )
    if not places.fits_broadcast:
        candidates_df = checkpoint(candidates_df)
        places = KeyPruningFilter.of(candidates_df, "place").prune(places)
    match = F.when(F.isnotnull("lat"), F.struct("try", "place", "lat", "lon"))
    best_matches_df = (
        places.attach(candidates_df).groupBy(column).agg(F.min(match).alias("hit"))
    )

    priority = F.col("hit.try")
    tier = (
        F.when(priority == 0, "exact")
        .when(priority == 1, "folded")
        .when(priority > 1, "part")
    )
    return best_matches_df.select(
        column, tier.otherwise("none").alias("tier"), "hit.place", "hit.lat", "hit.lon"
    )

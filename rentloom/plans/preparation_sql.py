"""DuckDB reference queries for :mod:`rentloom.plans.preparation`."""

from rentloom.plans.amenities_sql import KNOWN_AMENITIES, vocabulary
from rentloom.plans.availability_sql import IS_AVAILABLE
from rentloom.plans.imputation_sql import (
    MEDIAN_FEE,
    condition_code_sql,
    conditions,
    energy,
    floors_ctes,
)
from rentloom.plans.locations_sql import locations_ctes
from rentloom.plans.rooms_sql import KITCHEN_COLUMNS, rooms
from rentloom.plans.shared_sql import FILTERED_LISTINGS_CTES, ALL_LISTINGS_CTES
from rentloom.plans.zones_sql import zones


def features(source: str, keys: str, vocabulary_source: str) -> str:
    """Build the ``features`` CTE with the ``keys`` and features of ``source``; requires WITH RECURSIVE."""
    imputed_conditions = "coalesce(conditions, if(split = 'train', nearest, commonest), commonest_overall)"
    return f"""
{vocabulary(vocabulary_source)}, {locations_ctes(source)}, {energy("located")},
{conditions("with_energy")}, {floors_ctes("with_conditions")}, {zones("with_floor")},
{rooms("with_zones")},
features AS MATERIALIZED (
    SELECT {keys}, square_meters, coalesce(condominium_fees, {MEDIAN_FEE}) AS condominium_fees,
           {IS_AVAILABLE} AS is_available, energy_code AS energy_efficiency_class_encoded,
           {condition_code_sql(imputed_conditions)} AS conditions_encoded, floor_num, elevator_sign, floor_effect,
           num_bedrooms, num_other_rooms, num_bathrooms, {KITCHEN_COLUMNS}, suitable_disabled,
           {KNOWN_AMENITIES} AS amenities, zone_encoded, zone_rent_per_sqm,
           if(contract_type IN (SELECT contract_type FROM {vocabulary_source}), contract_type, NULL)
               AS contract_type,
           distance_to_duomo_km, num_bathrooms::BIGINT * num_bedrooms AS bathrooms_x_bedrooms,
           zone_encoded * square_meters AS zone_x_sqm
    FROM repaired)"""


# WITH clause that defines the ``features`` CTE for the train and test listings.
WITH_FEATURES = f"""
WITH RECURSIVE {FILTERED_LISTINGS_CTES}, {features("listings", "split, listing_id, y", "listings")}"""

PREPARED_LISTINGS = f"{WITH_FEATURES} SELECT * FROM features"

INTERACTIONS = f"""
WITH {ALL_LISTINGS_CTES}, {zones("listings")}, {rooms("with_zones")}
SELECT split, listing_id, num_bathrooms * square_meters AS bathrooms_x_sqm,
       num_bathrooms::BIGINT * num_bedrooms AS bathrooms_x_bedrooms,
       zone_encoded * square_meters AS zone_x_sqm, zone_encoded * num_bathrooms AS zone_x_bathrooms
FROM repaired"""

FEATURE_GAPS = WITH_FEATURES + " UNION ALL ".join(
    f"""
SELECT split, '{feature}' AS feature, '{source_col}' AS source_column, count(*) AS n_rows,
       count(*) - count(listings.{source_col}) AS missing_before,
       count(*) - count(features.{feature}) AS missing_after
FROM listings JOIN features USING (split, listing_id) GROUP BY split"""
    for feature, source_col in (
        ("is_available", "availability"),
        ("energy_efficiency_class_encoded", "energy_efficiency_class"),
        ("conditions_encoded", "conditions"),
        ("floor_num", "floor"),
        ("elevator_sign", "elevator"),
        ("num_bedrooms", "description"),
        ("condominium_fees", "condominium_fees"),
        ("square_meters", "square_meters"),
        ("zone_encoded", "zone"),
        ("distance_to_duomo_km", "zone"),
    )
)

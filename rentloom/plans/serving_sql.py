"""DuckDB reference queries for :mod:`rentloom.plans.serving`."""

from rentloom.plans.imputation_sql import MEDIAN_FEE, overall_mode_sql
from rentloom.plans.preparation_sql import features
from rentloom.plans.shared_sql import MESSAGES_CTES, FILTERED_LISTINGS_CTES


def with_message_features(source: str) -> str:
    """Build a ``WITH`` clause defining ``features`` for ``source`` (``messages`` or ``newest``)."""
    return f"""
WITH RECURSIVE {FILTERED_LISTINGS_CTES}, {MESSAGES_CTES},
arrivals AS (SELECT *, 'test' AS split, NULL::DOUBLE AS y FROM {source}),
{features("arrivals", "message_id, listing_id", "train")}"""


PREPARED_MESSAGES = f"{with_message_features('messages')} SELECT * FROM features"

STATE_ENTRIES = f"""
WITH RECURSIVE {FILTERED_LISTINGS_CTES}, {features("listings", "listing_id", "train")},
entries(lookup, key1, key2, number_value, text_value) AS (
    SELECT 'energy_by_conditions', conditions, '', score, NULL FROM energy_by_conditions
    UNION ALL SELECT 'energy_by_zone', zone, '', score, NULL FROM energy_by_zone
    UNION ALL SELECT 'zone_encoded', zone_group, '', zone_encoded, NULL FROM zone_means
    UNION ALL SELECT 'zone_rent_per_sqm', zone_group, '', zone_rent_per_sqm, NULL FROM zone_means
    UNION ALL SELECT 'amenity', token, '', n, NULL FROM vocabulary
    UNION ALL SELECT 'contract', contract_type, '', count(*), NULL FROM train GROUP BY contract_type
    UNION ALL SELECT 'fee_median', '', '', {MEDIAN_FEE}, NULL
    UNION ALL SELECT 'mean_rent', '', '', avg(y), NULL FROM train
    UNION ALL SELECT 'mean_area', '', '', avg(square_meters), NULL FROM train
    UNION ALL SELECT 'conditions_mode', zone, energy_code::TEXT, NULL, commonest
              FROM condition_modes
    UNION ALL SELECT 'conditions_overall', '', '', NULL, {overall_mode_sql("conditions")}
    UNION ALL SELECT 'floor_mode', zone, elevator, NULL, usual_floor FROM floor_modes
    UNION ALL SELECT 'floor_overall', '', '', NULL, {overall_mode_sql("floor")})
SELECT * FROM entries
WHERE key1 IS NOT NULL
  AND (number_value IS NOT NULL OR text_value IS NOT NULL OR lookup = 'floor_mode')"""

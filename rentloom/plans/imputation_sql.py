"""DuckDB reference queries for :mod:`rentloom.plans.imputation`.

Each CTE builder computes statistics on ``train`` and uses them to impute nulls in ``source``.
"""

from rentloom.plans.amenities_sql import CLEAN_ENTRIES
from rentloom.plans.shared_sql import ALL_LISTINGS_CTES

ENERGY_SCORE = "list_position(['g', 'f', 'e', 'd', 'c', 'b', 'a'], energy_efficiency_class)::DOUBLE"
ELEVATOR_SIGN = "CASE elevator WHEN 'yes' THEN 1 WHEN 'no' THEN -1 END"
BUILDING_FEATURES = f"""
    {ELEVATOR_SIGN} AS elevator_sign,
    list_contains({CLEAN_ENTRIES}, 'full day concierge')::INT AS concierge,
    list_contains({CLEAN_ENTRIES}, 'centralized tv system')::INT AS central_tv,
    list_contains({CLEAN_ENTRIES}, 'shared garden')::INT AS shared_garden"""
MEDIAN_FEE = "(SELECT median(condominium_fees) FROM train)"


def overall_mode_sql(column: str) -> str:
    return f"""(
        SELECT {column} FROM train WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


def condition_code_sql(conditions_expr: str) -> str:
    return f"""CASE {conditions_expr}
        WHEN 'good condition' THEN 0 WHEN 'excellent' THEN 1 WHEN 'new' THEN 2 END"""


def _with_energy_sql(source: str) -> str:
    return f"""(
    SELECT s.*, coalesce({ENERGY_SCORE}, c.score, z.score, 4) AS energy_class_num,
           round_even(energy_class_num, 0)::INT AS energy_code,
           CASE WHEN {ENERGY_SCORE} IS NOT NULL THEN 'own'
                WHEN c.score IS NOT NULL THEN 'conditions'
                WHEN z.score IS NOT NULL THEN 'zone' ELSE 'default' END AS energy_from
    FROM {source} s LEFT JOIN energy_by_conditions c USING (conditions)
         LEFT JOIN energy_by_zone z USING (zone))"""


def energy(source: str) -> str:
    """Build the CTEs for ``with_energy`` and its training set equivalent, ``coded_train``."""
    return f"""
energy_by_conditions AS (
    SELECT conditions, avg({ENERGY_SCORE}) AS score FROM train GROUP BY conditions),
energy_by_zone AS (SELECT zone, avg({ENERGY_SCORE}) AS score FROM train GROUP BY zone),
coded_train AS {_with_energy_sql("train")},
with_energy AS {_with_energy_sql(source)}"""


def conditions(source: str) -> str:
    """Build the CTEs for ``with_conditions``, which has both mode- and rent-based imputations."""
    return f"""
condition_groups AS (
    SELECT zone, energy_code, conditions, count(*) AS n, median(y) AS median_rent
    FROM coded_train WHERE zone IS NOT NULL AND conditions IS NOT NULL GROUP BY ALL),
condition_modes AS (
    SELECT zone, energy_code, first(conditions ORDER BY n DESC, conditions) AS commonest,
           list({{'rent': median_rent, 'name': conditions}}) FILTER (median_rent IS NOT NULL)
               AS medians
    FROM condition_groups GROUP BY ALL),
with_conditions AS (
    SELECT s.*, commonest, {overall_mode_sql("conditions")} AS commonest_overall,
           CASE WHEN y IS NOT NULL THEN list_sort(
               [{{'gap': abs(m.rent - y), 'name': m.name}} FOR m IN medians])[1].name END AS nearest
    FROM {source} s LEFT JOIN condition_modes USING (zone, energy_code))"""


def floors_ctes(source: str) -> str:
    """Build the CTEs for ``with_floor``."""
    return f"""
floor_modes AS (
    SELECT zone, elevator, true AS is_seen,
           first(floor ORDER BY n DESC, floor) FILTER (floor IS NOT NULL) AS usual_floor
    FROM (SELECT zone, elevator, floor, count(*) AS n FROM train GROUP BY ALL)
    WHERE zone IS NOT NULL AND elevator IS NOT NULL GROUP BY zone, elevator),
with_floor AS (
    SELECT *, {ELEVATOR_SIGN} AS elevator_sign,
           CASE WHEN filled_floor = 'Semi-basement' THEN -1
                WHEN filled_floor = 'Ground floor' THEN 0 WHEN filled_floor = 'Mezzanine' THEN 0.5
                WHEN regexp_full_match(filled_floor, '[1-9]') THEN filled_floor::DOUBLE
           END AS floor_num,
           floor_num * elevator_sign + 0.0 AS floor_effect
    FROM (
        SELECT s.*,
               coalesce(floor, if(is_seen, usual_floor, {overall_mode_sql("floor")})) AS filled_floor,
               CASE WHEN floor IS NOT NULL THEN 'own' WHEN is_seen THEN 'group' ELSE 'overall'
               END AS floor_from
        FROM {source} s LEFT JOIN floor_modes USING (zone, elevator)))"""


def _filled_conditions_sql(split: str, fill_column: str, source_label: str) -> str:
    imputed_expr = f"coalesce(conditions, {fill_column}, commonest_overall)"
    return f"""
WITH {ALL_LISTINGS_CTES}, {energy("listings")}, {conditions("with_energy")}
SELECT listing_id, {imputed_expr} AS conditions, {condition_code_sql(imputed_expr)} AS conditions_encoded,
       CASE WHEN conditions IS NOT NULL THEN 'own' WHEN {fill_column} IS NOT NULL THEN '{source_label}'
            ELSE 'overall' END AS filled_from
FROM with_conditions WHERE split = '{split}'"""


FILLED_ENERGY_CLASSES = f"""
WITH {ALL_LISTINGS_CTES}, {energy("listings")}
SELECT split, listing_id, energy_class_num, energy_code AS energy_efficiency_class_encoded,
       energy_from AS filled_from
FROM with_energy"""

CONDITIONS_FILLED_BY_RENT = _filled_conditions_sql("train", "nearest", "nearest")

CONDITIONS_FILLED_BY_MODE = _filled_conditions_sql("test", "commonest", "group")

FILLED_FLOORS = f"""
WITH {ALL_LISTINGS_CTES}, {floors_ctes("listings")}
SELECT split, listing_id, filled_floor AS floor, floor_from AS filled_from, floor_num,
       elevator_sign, floor_effect
FROM with_floor"""

FEES_FILLED_BY_MEDIAN = f"""
WITH {ALL_LISTINGS_CTES}
SELECT split, listing_id, coalesce(condominium_fees, {MEDIAN_FEE}) AS condominium_fees,
       listings.condominium_fees IS NULL AS was_missing
FROM listings"""

FEES_FILLED_BY_BUILDING = f"""
WITH {ALL_LISTINGS_CTES},
buildings AS (SELECT split, listing_id, condominium_fees AS own, {BUILDING_FEATURES} FROM listings),
medians AS (
    SELECT elevator_sign, concierge, shared_garden, median(own) AS usual
    FROM buildings WHERE split = 'train' GROUP BY ALL)
SELECT split, listing_id, coalesce(own, usual, {MEDIAN_FEE}) AS condominium_fees,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN usual IS NOT NULL THEN 'group' ELSE 'overall'
       END AS filled_from
FROM buildings LEFT JOIN medians USING (elevator_sign, concierge, shared_garden)"""

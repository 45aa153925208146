"""DuckDB reference queries for :mod:`rentloom.plans.pricing`."""

from rentloom.plans.preparation_sql import WITH_FEATURES
from rentloom.plans.rooms_sql import KITCHEN_COLUMNS

NUMERIC_FEATURE_COLUMNS = f"""square_meters, condominium_fees, is_available, energy_efficiency_class_encoded,
    conditions_encoded, floor_num, elevator_sign, floor_effect, num_bedrooms, num_other_rooms,
    num_bathrooms, {KITCHEN_COLUMNS}, suitable_disabled, zone_encoded, zone_rent_per_sqm,
    distance_to_duomo_km, bathrooms_x_bedrooms, zone_x_sqm""".replace(
    ",", ""
).split()


def scores_ctes(row_filter: str) -> str:
    """Build the ``aligned`` and ``scores`` CTEs for ``features`` rows matching ``row_filter``."""
    return f"""
tree_nodes AS (SELECT tree_id, unnest(nodes, recursive := true) FROM saved_model),
aligned AS MATERIALIZED (
    SELECT listing_id, feature, feature_index,
           CASE {" ".join(f"WHEN feature = '{name}' THEN {name}" for name in NUMERIC_FEATURE_COLUMNS)}
                WHEN starts_with(feature, 'amenity_')
                THEN list_contains(amenities, feature[9:])::INT
                WHEN feature = 'contract_' || contract_type THEN 1 ELSE 0 END AS feature_value
    FROM (
        SELECT *, unnest(names) AS feature,
               (generate_subscripts(names, 1) - 1)::INT AS feature_index
        FROM (SELECT *, (SELECT list_sort(list_distinct(list(feature))) FROM tree_nodes) AS names
              FROM features WHERE {row_filter}))),
walk AS (
    SELECT listing_id, unnest((SELECT list(tree_id) FROM saved_model)) AS tree_id, 0 AS node
    FROM features WHERE {row_filter}
    UNION ALL
    SELECT listing_id, tree_id,
           CASE WHEN feature_value IS NULL THEN missing_node
                WHEN feature_value < threshold THEN yes_node ELSE no_node END
    FROM walk JOIN tree_nodes USING (tree_id, node) JOIN aligned USING (listing_id, feature)),
scores AS (
    SELECT listing_id, sum(leaf_value) AS raw_score,
           floor(raw_score * raw_score / 50) * 50 AS y_predicted
    FROM walk JOIN tree_nodes USING (tree_id, node) WHERE feature IS NULL GROUP BY listing_id)"""


_WITH_TEST_SCORES = WITH_FEATURES + "," + scores_ctes("split = 'test'")

PREDICTED_RENTS = f"{_WITH_TEST_SCORES} SELECT * FROM scores"

ALIGNED_FEATURES = f"{_WITH_TEST_SCORES} SELECT * FROM aligned"

ROUNDING_STEP_ERRORS = f"{WITH_FEATURES}, {scores_ctes('y >= 0')}" + " UNION ALL ".join(
    f"""
SELECT {step} AS rounding_step, count(*) AS n, avg(abs({prediction} - y)) AS mae,
       avg({prediction} - y) AS mean_error
FROM scores JOIN features USING (listing_id) WHERE split = 'train'"""
    for step, prediction in (
        (0, "raw_score * raw_score"),
        (50, "y_predicted"),
        (100, "floor(raw_score * raw_score / 100) * 100"),
    )
)

ERRORS_BY_ZONE = f"""{WITH_FEATURES}, {scores_ctes("y >= 0")}
SELECT zone, count(*) AS n, avg(y) AS mean_rent, avg(abs(y_predicted - y)) AS mae,
       avg(y_predicted - y) AS mean_error
FROM scores JOIN train USING (listing_id) GROUP BY zone"""

LOSS_CURVE = f"""{WITH_FEATURES}, {scores_ctes("y >= 0")},
so_far AS (
    SELECT tree_id, y, sum(leaf_value) OVER (PARTITION BY listing_id ORDER BY tree_id) AS score
    FROM walk JOIN tree_nodes USING (tree_id, node) JOIN train USING (listing_id)
    WHERE feature IS NULL),
curve AS MATERIALIZED (
    SELECT tree_id, count(y) AS n, sqrt(avg((score - sqrt(y)) ** 2)) AS rmse,
           avg(abs(y - score ** 2)) AS mae, row_number() OVER (ORDER BY tree_id) AS nth
    FROM saved_model LEFT JOIN so_far USING (tree_id) GROUP BY tree_id),
gains AS (
    SELECT nth, lead(nth) OVER (ORDER BY nth) - nth AS wait FROM curve own
    WHERE n > 0 AND round(rmse, 10) < ALL (SELECT round(rmse, 10) FROM curve WHERE nth < own.nth))
SELECT tree_id, n, rmse, mae,
       coalesce(nth = (SELECT min(nth) FROM gains WHERE wait IS NULL OR wait > 50), false)
           AS is_best
FROM curve"""

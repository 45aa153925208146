"""DuckDB reference queries for :mod:`rentloom.plans.market`."""

from rentloom.plans.imputation_sql import BUILDING_FEATURES, ENERGY_SCORE, energy
from rentloom.plans.shared_sql import ALL_LISTINGS_CTES, histogram_sql

_BUILDINGS_CTES = f"{ALL_LISTINGS_CTES}, buildings AS (SELECT condominium_fees, {BUILDING_FEATURES} FROM train)"

RENT_BY_ZONE = f"""
WITH {ALL_LISTINGS_CTES}
SELECT zone, median(y) AS median_rent, avg(y) AS mean_rent, count(*) AS observations
FROM train WHERE zone IS NOT NULL GROUP BY zone"""

RENT_BY_CONDITIONS = f"""
WITH {ALL_LISTINGS_CTES}
SELECT conditions,
       (row_number() OVER (ORDER BY median(y) DESC NULLS LAST, conditions))::INT AS ordinal,
       median(y) AS median_rent, avg(y) AS mean_rent, count(y) AS num_listings
FROM train WHERE conditions IS NOT NULL GROUP BY conditions"""

RENT_BY_CONTRACT = f"""
WITH {ALL_LISTINGS_CTES}
SELECT contract_type, avg(y) AS average_rent, count(y) AS n_train,
       count(*) FILTER (split = 'test') AS n_test
FROM listings WHERE contract_type IS NOT NULL GROUP BY contract_type"""

TOP_ZONE_ENERGY_RENTS = f"""
WITH {ALL_LISTINGS_CTES}, {energy("train")},
largest AS (
    SELECT zone, energy_code, count(*) AS group_rows,
           (row_number() OVER (ORDER BY count(*) DESC, zone, energy_code))::INT AS ordinal
    FROM with_energy WHERE zone IS NOT NULL GROUP BY zone, energy_code QUALIFY ordinal <= 10)
SELECT zone, energy_code, conditions, ordinal, group_rows, median(y) AS median_rent
FROM with_energy JOIN largest USING (zone, energy_code) WHERE conditions IS NOT NULL GROUP BY ALL"""

RENT_HISTOGRAM = f"WITH {ALL_LISTINGS_CTES}, points AS (SELECT 0 AS label, y AS v FROM train) {histogram_sql(100)}"

RENT_HISTOGRAM_BY_MISSINGNESS = f"""
WITH {ALL_LISTINGS_CTES},
points AS (SELECT if(availability IS NULL, 'missing', 'present') AS label, y AS v FROM train)
{histogram_sql(30, "availability_group")}"""

RENT_HISTOGRAM_BY_CONTRACT = f"""
WITH {ALL_LISTINGS_CTES},
points AS (
    SELECT contract_type AS label, y AS v FROM train
    WHERE contract_type IN ('rent | students (6 - 36 months)', 'rent | 6+6', 'rent | 3+2'))
{histogram_sql(10, "contract_type")}"""

ENERGY_SCORE_MEANS = f"""
WITH {ALL_LISTINGS_CTES}
SELECT by_column, category, count(score) AS n_scored, avg(score) AS mean_score
FROM (SELECT conditions, zone, {ENERGY_SCORE} AS score FROM train)
     UNPIVOT (category FOR by_column IN (conditions, zone))
GROUP BY ALL"""

ENERGY_CORRELATIONS = f"""
WITH {ALL_LISTINGS_CTES},
scored AS (
    SELECT {ENERGY_SCORE} AS score, score AS energy_class_num, square_meters, condominium_fees,
           'cond_' || conditions AS condition_flag, 'zone_' || zone AS zone_flag
    FROM train WHERE score IS NOT NULL),
strengths AS (
    SELECT feature, corr(score, v) AS r
    FROM scored UNPIVOT (v FOR feature IN (energy_class_num, square_meters, condominium_fees))
    GROUP BY feature
    UNION ALL
    SELECT feature, (avg(score) - max(mean)) / max(deviation) * sqrt(count(*) / (max(n) - count(*)))
    FROM (SELECT *, avg(score) OVER () AS mean, stddev_pop(score) OVER () AS deviation,
                 count(*) OVER () AS n FROM scored)
         UNPIVOT (feature FOR flag IN (condition_flag, zone_flag))
    GROUP BY feature)
SELECT feature, (row_number() OVER (ORDER BY round(r, 10) DESC, feature))::INT AS ordinal, r
FROM strengths WHERE isfinite(r) QUALIFY ordinal <= 20"""

FEES_BY_BUILDING = f"""
WITH {_BUILDINGS_CTES}
SELECT (4 - grouping(central_tv))::INT AS n_keys, elevator_sign, concierge, central_tv,
       shared_garden, median(condominium_fees) AS median_fees, count(*) AS n
FROM buildings WHERE elevator_sign IS NOT NULL
GROUP BY elevator_sign, concierge, shared_garden, ROLLUP (central_tv)"""

FEE_CORRELATIONS = f"WITH {_BUILDINGS_CTES}" + " UNION ALL ".join(
    f"""
SELECT '{feature}' AS feature, count(*) AS n,
       CASE WHEN min({feature}) < max({feature}) AND min(condominium_fees) < max(condominium_fees)
            THEN round(corr({feature}, condominium_fees), 4) END AS r
FROM buildings WHERE {feature} IS NOT NULL AND condominium_fees IS NOT NULL"""
    for feature in ("elevator_sign", "concierge", "central_tv", "shared_garden")
)

"""DuckDB reference query for :mod:`rentloom.plans.chains`."""

from rentloom.plans.preparation_sql import features
from rentloom.plans.pricing_sql import NUMERIC_FEATURE_COLUMNS, scores_ctes
from rentloom.plans.shared_sql import FILTERED_LISTINGS_CTES

PRICED_AND_SCALED = f"""
WITH RECURSIVE {FILTERED_LISTINGS_CTES},
arrivals AS (SELECT * REPLACE ('test' AS split), split = 'train' AS is_train FROM listings),
{features("arrivals", "is_train, listing_id", "train")}, {scores_ctes("NOT is_train")},
cells AS (
    SELECT is_train, listing_id, unnest(range(23)) AS place,
           unnest([{", ".join(NUMERIC_FEATURE_COLUMNS)}]::DOUBLE[]) AS amount
    FROM features),
centres AS (
    SELECT place, avg(amount) AS centre FROM cells WHERE is_train
    GROUP BY place HAVING count(DISTINCT amount) > 1),
spreads AS (
    SELECT place, centre, stddev_samp(coalesce(amount, centre)) AS spread
    FROM cells JOIN centres USING (place) WHERE is_train GROUP BY place, centre),
scaled AS (
    SELECT listing_id,
           list(coalesce((amount - centre) / spread, 0) ORDER BY place) AS scaled_features
    FROM cells LEFT JOIN spreads USING (place) WHERE NOT is_train GROUP BY listing_id)
SELECT * FROM scores JOIN scaled USING (listing_id)"""

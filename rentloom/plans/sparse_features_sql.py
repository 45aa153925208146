"""DuckDB reference query for :mod:`rentloom.plans.sparse_features`."""

from rentloom.plans.amenities_sql import CANONICAL_TOKENS
from rentloom.plans.preparation_sql import WITH_FEATURES
from rentloom.plans.pricing_sql import NUMERIC_FEATURE_COLUMNS

SPARSE_VECTORS = f"""{WITH_FEATURES},
held AS (
    SELECT split, listing_id, 1 AS kind, contract_type AS name
    FROM listings WHERE contract_type IS NOT NULL
    UNION ALL SELECT split, listing_id, 2, unnest({CANONICAL_TOKENS}) FROM listings),
dictionary AS (
    SELECT kind, name,
           22 + row_number() OVER (ORDER BY kind, if(kind = 2, -count(*), 0), name) AS place
    FROM held GROUP BY kind, name),
cells AS (
    SELECT split, listing_id, unnest(range(23)) AS place,
           unnest([{", ".join(NUMERIC_FEATURE_COLUMNS)}]::DOUBLE[]) AS amount
    FROM features
    UNION ALL SELECT split, listing_id, place, 1 FROM held JOIN dictionary USING (kind, name))
SELECT split, listing_id, (SELECT 23 + count(*) FROM dictionary)::INT AS n_features,
       coalesce(list(place::INT ORDER BY place) FILTER (amount <> 0), []) AS feature_indices,
       coalesce(list(amount ORDER BY place) FILTER (amount <> 0), []) AS feature_values,
       coalesce(list(place::INT ORDER BY place) FILTER (amount IS NULL), []) AS missing_indices
FROM cells GROUP BY split, listing_id"""

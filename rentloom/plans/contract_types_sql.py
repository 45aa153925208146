"""DuckDB reference query for :mod:`rentloom.plans.contract_types`."""

from rentloom.plans.shared_sql import ALL_LISTINGS_CTES

ENCODED_CONTRACT_TYPES = f"""
WITH {ALL_LISTINGS_CTES},
known AS (SELECT list_sort(list_distinct(list(DISTINCT contract_type))) AS kinds FROM listings)
SELECT split, listing_id, 'contract_' || contract_type AS contract_feature,
       (list_position(kinds, contract_type) - 1)::INT AS contract_index,
       [(kind IS NOT DISTINCT FROM contract_type)::INT FOR kind IN kinds] AS contract_flags
FROM (SELECT *, (SELECT kinds FROM known) AS kinds FROM listings)"""

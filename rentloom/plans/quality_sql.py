"""DuckDB reference queries for :mod:`rentloom.plans.quality`."""

from rentloom.plans.shared_sql import ADVERT_COLUMNS, TEXT_COLUMNS, ALL_LISTINGS_CTES


def _profile_sql(split: str) -> str:
    return f"""
    SELECT '{split}' AS split, column_name, ordinal::INT AS ordinal,
           replace(lower(column_type), 'varchar', 'string') AS data_type,
           CASE WHEN column_type = 'VARCHAR' THEN 'text'
                WHEN ends_with(column_name, '_id') THEN 'id' ELSE 'numeric' END AS kind,
           (SELECT count(*) FROM {split}) AS n_rows, n_missing
    FROM (SELECT *, row_number() OVER () AS ordinal FROM (DESCRIBE {split}_raw))
         JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {split})
               ON COLUMNS(*) INTO NAME column_name VALUE n_missing) USING (column_name)"""


_PROFILE_CTES = f"{ALL_LISTINGS_CTES}, profile AS ({_profile_sql('train')} UNION ALL {_profile_sql('test')})"

_TEXTS_CTE = f"""
texts AS (
    SELECT * FROM (SELECT split, availability IS NULL AS is_missing, {TEXT_COLUMNS} FROM listings)
    UNPIVOT INCLUDE NULLS (category FOR column_name IN ({TEXT_COLUMNS})))"""

COLUMN_PROFILE = f"WITH {_PROFILE_CTES} SELECT * FROM profile"

MISSING_PERCENTAGES = f"""
WITH {_PROFILE_CTES}
SELECT column_name, max(100e0 * n_missing / n_rows) FILTER (split = 'train') AS train_pct,
       max(100e0 * n_missing / n_rows) FILTER (split = 'test') AS test_pct
FROM profile WHERE n_missing > 0 GROUP BY column_name"""

MISSING_AVAILABILITY_BY_CATEGORY = f"""
WITH {ALL_LISTINGS_CTES}, {_TEXTS_CTE}
SELECT column_name AS by_column, category, count(*) AS n_rows,
       count(*) FILTER (is_missing) AS n_missing, 100e0 * n_missing / n_rows AS missing_pct
FROM texts WHERE split = 'test' AND category IS NOT NULL
GROUP BY column_name, category HAVING n_missing > 0"""

NUMERIC_SUMMARIES = f"""
WITH {_PROFILE_CTES},
numbers AS (
    SELECT split, column_name, v
    FROM listings UNPIVOT (v FOR column_name IN (y, w, square_meters, condominium_fees)))
SELECT split, column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS minimum, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS maximum
FROM profile LEFT JOIN numbers USING (split, column_name) WHERE kind = 'numeric' GROUP BY ALL"""

CATEGORY_DOMAINS = f"""
WITH {ALL_LISTINGS_CTES}, {_TEXTS_CTE}
SELECT column_name, category, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'test') AS n_test
FROM texts GROUP BY ALL"""

DISTINCT_COUNTS = f"""
WITH {_PROFILE_CTES}, {_TEXTS_CTE}
SELECT split, column_name, count(DISTINCT category) AS n_distinct,
       n_distinct + (max(n_missing) > 0)::INT AS n_distinct_with_null
FROM profile LEFT JOIN texts USING (split, column_name) WHERE kind = 'text'
GROUP BY split, column_name"""

LISTINGS_WITH_MISSING_VALUES = f"WITH {ALL_LISTINGS_CTES}" + " UNION ALL ".join(
    f"""
SELECT split, listing_id, '{name}' AS missing_column, y, {ADVERT_COLUMNS}
FROM listings WHERE {name} IS NULL"""
    for name in ("availability", "other_features", "energy_efficiency_class", "floor")
)

FIRST_LISTINGS = f"""
WITH {ALL_LISTINGS_CTES}
SELECT split, listing_id,
       (row_number() OVER (PARTITION BY split ORDER BY listing_id))::INT AS ordinal,
       y, {ADVERT_COLUMNS}
FROM listings QUALIFY ordinal <= 5"""

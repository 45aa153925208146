"""DuckDB reference queries for :mod:`rentloom.plans.availability`."""

from rentloom.plans.shared_sql import (
    ADVERT_COLUMNS,
    AVAILABILITY_DATE,
    FILTERED_LISTINGS_CTES,
    ALL_LISTINGS_CTES,
    histogram_sql,
    strip_whitespace_sql,
)

IS_AVAILABLE = (
    f"coalesce({strip_whitespace_sql('lower(availability)')} = 'available', false)::INT"
)

_DATES_CTES = f"{ALL_LISTINGS_CTES}, dates AS (SELECT {AVAILABILITY_DATE} AS availability_date FROM listings)"

PARSED_AVAILABILITY = f"""
WITH {ALL_LISTINGS_CTES}
SELECT split, listing_id, coalesce(availability, 'unknown') AS availability,
       {AVAILABILITY_DATE} AS availability_date, {IS_AVAILABLE} AS is_available,
       CASE coalesce(availability, 'unknown') WHEN 'available' THEN 2 WHEN 'unknown' THEN 1 ELSE 0
       END AS availability_encoded
FROM listings"""

FILTERED_TRAINING_LISTINGS = f"""
WITH {FILTERED_LISTINGS_CTES}
SELECT listing_id, {AVAILABILITY_DATE} AS availability_date, y, {ADVERT_COLUMNS} FROM train"""

DATE_OUTLIERS = f"""
WITH {_DATES_CTES}
SELECT availability_date, if(availability_date < '2022-01-01', 'early', 'late') AS side,
       count(*) AS n
FROM dates WHERE availability_date < '2022-01-01' OR availability_date > '2025-01-01'
GROUP BY ALL"""

LISTINGS_BY_YEAR = f"""
WITH {_DATES_CTES}
SELECT year(availability_date)::INT AS availability_year, count(*) AS n
FROM dates WHERE availability_date IS NOT NULL GROUP BY ALL"""

DATE_HISTOGRAM = f"""
WITH {_DATES_CTES},
points AS (SELECT 0 AS label, (availability_date - DATE '1970-01-01')::DOUBLE AS v FROM dates)
{histogram_sql(50)}"""

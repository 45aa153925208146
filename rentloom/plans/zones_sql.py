"""DuckDB reference queries for :mod:`rentloom.plans.zones`."""

from rentloom.plans.shared_sql import ALL_LISTINGS_CTES

_ZONE_GROUP = """
    if(zone IN (SELECT zone FROM train GROUP BY zone HAVING count(*) >= 5), zone, 'zone_other')"""
_FOLD = "(listing_id % 5 + 5) % 5"

# Defines the ``pooled_train`` and ``zone_means`` CTEs.
ZONE_MEANS_CTES = f"""
pooled_train AS (SELECT *, {_ZONE_GROUP} AS zone_group FROM train),
zone_means AS (
    SELECT zone_group, count(*) AS n, avg(y) AS zone_encoded,
           avg(y / nullif(square_meters, 0)) AS zone_rent_per_sqm
    FROM pooled_train GROUP BY zone_group)"""


def zones(source: str) -> str:
    """Build the CTEs for ``with_zones``, which adds zone encodings to ``source``."""
    return f"""{ZONE_MEANS_CTES},
with_zones AS (
    SELECT s.*,
           coalesce(m.zone_encoded, if(split = 'test', (SELECT avg(y) FROM train), NULL))
               AS zone_encoded,
           coalesce(m.zone_rent_per_sqm, if(
               split = 'test', (SELECT avg(y) / nullif(avg(square_meters), 0) FROM train), NULL))
               AS zone_rent_per_sqm
    FROM (SELECT *, {_ZONE_GROUP} AS zone_group FROM {source}) s
         LEFT JOIN zone_means m USING (zone_group))"""


ENCODED_ZONES = f"""
WITH {ALL_LISTINGS_CTES}, {zones("listings")}
SELECT split, listing_id, zone_group, zone_encoded, zone_rent_per_sqm,
       zone_rent_per_sqm * square_meters AS estimated_zone_price
FROM with_zones"""

CROSS_FITTED_ZONES = f"""
WITH {ALL_LISTINGS_CTES}, {ZONE_MEANS_CTES},
donors AS (SELECT * FROM pooled_train, range(6) folds(recipient) WHERE recipient <> {_FOLD})
SELECT split, listing_id, nullif(recipient, 5)::INT AS fold, zone_group,
       coalesce(group_mean, mean) AS zone_encoded, coalesce(group_rate, rate) AS zone_rent_per_sqm
FROM (SELECT *, {_ZONE_GROUP} AS zone_group, if(split = 'train', {_FOLD}, 5) AS recipient
      FROM listings)
LEFT JOIN (SELECT zone_group, recipient, avg(y) AS group_mean,
                  avg(y / nullif(square_meters, 0)) AS group_rate
           FROM donors GROUP BY ALL) USING (zone_group, recipient)
LEFT JOIN (SELECT recipient, avg(y) AS mean, avg(y) / nullif(avg(square_meters), 0) AS rate
           FROM donors GROUP BY ALL) USING (recipient)"""

RAW_ZONE_MEANS = f"""
WITH {ALL_LISTINGS_CTES}
SELECT split, listing_id, zone, zone_mean_rent, coalesce(n, 0) AS n_rents
FROM listings LEFT JOIN (
    SELECT zone, avg(y) AS zone_mean_rent, count(y) AS n FROM train GROUP BY zone) USING (zone)"""

ZONE_COVERAGE = f"""
WITH {ALL_LISTINGS_CTES}
SELECT zone, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'test') AS n_test,
       CASE WHEN n_train >= 5 THEN 'frequent' WHEN n_train > 0 THEN 'rare' ELSE 'unseen'
       END AS status
FROM listings WHERE zone IS NOT NULL GROUP BY zone"""

ENCODING_CORRELATION = f"""
WITH {ALL_LISTINGS_CTES}
SELECT count(*) AS n, count(DISTINCT zone) AS n_zones,
       CASE WHEN min(y) < max(y) AND min(mean) < max(mean) THEN corr(y, mean) END AS r
FROM (SELECT zone, y, avg(y) OVER (PARTITION BY zone) AS mean
      FROM train WHERE zone IS NOT NULL AND y IS NOT NULL)"""

RATE_BASELINE_ERRORS = f"""
WITH {ALL_LISTINGS_CTES}, {ZONE_MEANS_CTES}
SELECT zone_group, count(*) AS n, zone_rent_per_sqm AS rent_per_sqm,
       avg(abs(y - zone_rent_per_sqm * square_meters)) AS mae
FROM pooled_train JOIN zone_means USING (zone_group)
WHERE y IS NOT NULL AND square_meters <> 0 GROUP BY zone_group, zone_rent_per_sqm"""

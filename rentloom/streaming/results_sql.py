"""DuckDB queries for the expected output of each streaming job after all input is processed."""

from rentloom.plans.amenities_sql import CANONICAL_TOKENS
from rentloom.plans.deliveries_sql import VALIDATED_LINES_CTES
from rentloom.plans.pricing_sql import scores_ctes
from rentloom.plans.serving_sql import with_message_features
from rentloom.plans.shared_sql import ADVERT_COLUMNS, MESSAGES_CTES, ALL_LISTINGS_CTES
from rentloom.plans.zones_sql import ZONE_MEANS_CTES


def _build_categories_sql(source: str, key: str) -> str:
    return f"""(
    SELECT {key}, 'zone' AS kind, zone AS category FROM {source}
    UNION ALL SELECT {key}, 'contract', contract_type FROM {source}
    UNION ALL SELECT {key}, 'amenity', unnest({CANONICAL_TOKENS}) FROM {source})"""


CURRENT_PRICES = f"""{with_message_features("newest")}, {scores_ctes("true")}
SELECT listing_id, message_id, raw_score, y_predicted FROM scores JOIN newest USING (listing_id)"""

LINES_PER_FILE = f"""
WITH {VALIDATED_LINES_CTES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (status = 'skipped') AS n_skipped,
       count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'bad_shape') AS n_bad_shape,
       count(*) FILTER (status = 'bad_number') AS n_bad_number
FROM checked GROUP BY file_name"""

ZONE_ENCODINGS = f"WITH {ALL_LISTINGS_CTES}, {ZONE_MEANS_CTES} SELECT * FROM zone_means"

DAILY_MISSING_RATES = f"WITH {ALL_LISTINGS_CTES}, {MESSAGES_CTES}" + " UNION ALL ".join(
    f"""
SELECT coalesce(posted_at, received_at)::DATE AS posted_day, '{name}' AS column_name,
       count(*) AS n_messages, count(*) - count({name}) AS n_missing,
       100e0 * n_missing / n_messages AS missing_pct,
       (SELECT 100 * avg(({name} IS NULL)::INT) FROM train) AS train_pct
FROM messages GROUP BY posted_day""" for name in ADVERT_COLUMNS.replace(",", "").split()
)

UNSEEN_CATEGORIES = f"""
WITH {ALL_LISTINGS_CTES}, {MESSAGES_CTES}
SELECT kind, category, count(*) AS n_messages, min(message_id) AS first_message_id
FROM {_build_categories_sql("messages", "message_id")}
     ANTI JOIN {_build_categories_sql("train", "listing_id")} USING (kind, category)
WHERE category IS NOT NULL GROUP BY ALL"""

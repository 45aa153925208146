"""DuckDB reference query for :mod:`rentloom.plans.batches`."""

from rentloom.plans.preparation_sql import features
from rentloom.plans.pricing_sql import scores_ctes
from rentloom.plans.shared_sql import MESSAGES_CTES, FILTERED_LISTINGS_CTES

MESSAGE_PRICES = f"""
WITH RECURSIVE {FILTERED_LISTINGS_CTES}, {MESSAGES_CTES},
arrivals AS (SELECT *, 'test' AS split, NULL::DOUBLE AS y FROM messages),
{features("arrivals", "message_id AS listing_id", "train")}, {scores_ctes("true")}
SELECT message_id, messages.listing_id, raw_score, y_predicted,
       date_trunc('month', received_at)::DATE AS received_month
FROM scores JOIN messages ON scores.listing_id = message_id"""

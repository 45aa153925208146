"""DuckDB reference query for :mod:`rentloom.plans.feed`."""

from rentloom.plans.shared_sql import ADVERT_COLUMNS, MESSAGES_CTES, ALL_LISTINGS_CTES

MERGED_LISTINGS = f"""
WITH {ALL_LISTINGS_CTES}, {MESSAGES_CTES}
SELECT listing_id, if(listing_id IN (SELECT listing_id FROM test), 'updated', 'inserted') AS status,
       message_id, {ADVERT_COLUMNS}
FROM newest
UNION ALL
SELECT listing_id, 'untouched', NULL, {ADVERT_COLUMNS} FROM test ANTI JOIN newest USING (listing_id)
"""

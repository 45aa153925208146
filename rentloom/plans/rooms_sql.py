"""DuckDB reference queries for :mod:`rentloom.plans.rooms`."""

from rentloom.plans.shared_sql import NOT_WORD, SPACE, ALL_LISTINGS_CTES, histogram_sql

KITCHEN_COLUMNS = (
    "kitchen_open, kitchen_diner, kitchen_nook, kitchen_semi, kitchenette, kitchen_none"
)


def _number_before_sql(pattern: str) -> str:
    digits = f"regexp_extract(said, '([0-9]+){pattern}', 1)"
    return f"CASE WHEN length({digits}) BETWEEN 1 AND 9 THEN {digits}::INT END"


def _contains_words_sql(pattern: str) -> str:
    return f"regexp_matches(said, '(^|{NOT_WORD}){pattern}($|{NOT_WORD})')"


_TOTAL_ROOMS = _number_before_sql(SPACE + r"*(?:rooms|\()")
_BATHROOMS = _number_before_sql(r"\+*" + SPACE + "*bathroom")


def rooms(source: str) -> str:
    """Build the ``parsed`` and ``repaired`` CTEs, which add description fields to ``source``."""
    return f"""
parsed AS (
    SELECT *, {_TOTAL_ROOMS} AS total_rooms,
           coalesce({_number_before_sql(SPACE + "*bedroom")}, 0) AS num_bedrooms,
           coalesce({_number_before_sql(SPACE + "*other")}, 0) AS num_other_rooms,
           coalesce({_BATHROOMS}, 0) AS num_bathrooms,
           {_contains_words_sql("open kitchen")}::INT AS kitchen_open,
           {_contains_words_sql("kitchen diner")}::INT AS kitchen_diner,
           {_contains_words_sql("kitchen nook")}::INT AS kitchen_nook,
           {_contains_words_sql(f"semi(-|{SPACE})?habitable kitchen")}::INT AS kitchen_semi,
           {_contains_words_sql("kitchenette")}::INT AS kitchenette,
           (kitchen_open + kitchen_diner + kitchen_nook + kitchen_semi + kitchenette = 0)::INT
               AS kitchen_none,
           contains(said, 'suitable for disabled')::INT AS suitable_disabled,
           num_bedrooms + num_other_rooms AS parts,
           {_contains_words_sql("1 room")} AND parts = 0 AS is_single,
           coalesce(total_rooms > 0 AND parts = 0 AND NOT is_single, false) AS lacks_parts
    FROM (SELECT *, lower(coalesce(description, '')) AS said FROM {source})),
repaired AS (
    SELECT * REPLACE (
               coalesce(total_rooms, if(is_single, 1, parts)) AS total_rooms,
               CASE WHEN is_single THEN 1 WHEN lacks_parts THEN total_rooms - 1
                    ELSE num_bedrooms END AS num_bedrooms,
               if(lacks_parts, 1, num_other_rooms) AS num_other_rooms),
           parsed.total_rooms AS stated_total
    FROM parsed)"""


_ROOMS_CTES = f"{ALL_LISTINGS_CTES}, {rooms('listings')}"
_COUNT_COLUMNS = "total_rooms, num_bedrooms, num_other_rooms"

PARSED_DESCRIPTIONS = f"""
WITH {_ROOMS_CTES}
SELECT split, listing_id, {_COUNT_COLUMNS}, num_bathrooms, {KITCHEN_COLUMNS}, suitable_disabled FROM parsed"""

REPAIRED_ROOM_COUNTS = (
    f"WITH {_ROOMS_CTES} SELECT split, listing_id, {_COUNT_COLUMNS} FROM repaired"
)

ROOM_RULE_VIOLATIONS = f"""
WITH {_ROOMS_CTES},
judged AS (
    SELECT split, listing_id, {_COUNT_COLUMNS},
           total_rooms IS NULL AND description IS NOT NULL AS unparsed_total,
           total_rooms <> parts AS mismatch, total_rooms < parts AS parts_exceed,
           parts > 5 AS large_flat, num_other_rooms IN (8, 9) AS many_others,
           total_rooms <> if(is_single, 1, parts) AS inconsistent, lacks_parts AS no_breakdown
    FROM parsed)
SELECT split, listing_id, rule_name, {_COUNT_COLUMNS}
FROM judged UNPIVOT (applies FOR rule_name IN (
    unparsed_total, mismatch, parts_exceed, large_flat, many_others, inconsistent, no_breakdown))
WHERE applies"""

REPAIR_SUMMARY = f"""
WITH {_ROOMS_CTES}
SELECT split, count(*) AS n_rows, count(*) FILTER (stated_total <> parts) AS n_mismatch,
       avg(stated_total) FILTER (stated_total <> parts) AS mean_mismatch_total,
       count(*) FILTER (is_single) AS n_single_room,
       count(*) FILTER (stated_total IS NULL) AS n_total_filled,
       count(*) FILTER (lacks_parts) AS n_parts_filled,
       count(*) FILTER (total_rooms <> num_bedrooms + num_other_rooms) AS n_still_inconsistent
FROM repaired GROUP BY split"""

KITCHEN_TOTALS = f"""
WITH {_ROOMS_CTES},
totals AS (
    SELECT split, coalesce(sum(COLUMNS('^kitchen')), 0)::BIGINT
    FROM (VALUES ('train'), ('test')) splits(split) LEFT JOIN parsed USING (split) GROUP BY split)
SELECT * FROM totals UNPIVOT (n FOR kitchen_type IN ({KITCHEN_COLUMNS}))"""

ROOM_COUNT_HISTOGRAMS = f"""
WITH {ALL_LISTINGS_CTES}, {rooms("train")},
points AS (
    SELECT label, v::DOUBLE AS v
    FROM (SELECT {_COUNT_COLUMNS} FROM parsed) UNPIVOT (v FOR label IN ({_COUNT_COLUMNS})))
{histogram_sql(15, "column_name")}"""

FILLED_ROOM_HISTOGRAMS = f"""
WITH {ALL_LISTINGS_CTES}, {rooms("test")},
points AS (
    SELECT label, v::DOUBLE AS v
    FROM (SELECT {_COUNT_COLUMNS} FROM repaired WHERE lacks_parts) UNPIVOT (v FOR label IN ({_COUNT_COLUMNS})))
{histogram_sql(10, "column_name")}"""

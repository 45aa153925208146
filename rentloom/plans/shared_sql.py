"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The queries avoid the library's constants and helpers in order to verify them independently.
"""

SPACE = r"[\s\x{0b}\x{85}\p{Z}]"
NOT_WORD = r"[^\p{L}\p{N}_]"

TEXT_COLUMNS = """contract_type, availability, description, other_features, conditions, floor,
    elevator, energy_efficiency_class, zone"""
ADVERT_COLUMNS = """square_meters, contract_type, availability, description, other_features,
    conditions, floor, elevator, energy_efficiency_class, condominium_fees, zone"""


def null_non_finite_sql(*columns: str) -> str:
    """Build a ``REPLACE`` clause that sets non-finite values in ``columns`` to null."""
    replacements = (
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )
    return f"REPLACE ({', '.join(replacements)})"


def strip_whitespace_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


_DATE_TEXT = strip_whitespace_sql("replace(lower(availability), 'available from', '')")
AVAILABILITY_DATE = f"""
    CASE WHEN contains(lower(availability), 'available from')
          AND regexp_full_match({_DATE_TEXT}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
          AND NOT ends_with({_DATE_TEXT}, '0000')
    THEN coalesce(try(strptime({_DATE_TEXT}, '%d/%m/%Y')),
                  try(strptime({_DATE_TEXT}, '%m/%d/%Y')))::DATE END"""


def _listings_ctes(train_filter: str) -> str:
    return f"""
train AS (
    SELECT * {null_non_finite_sql("y", "w", "square_meters", "condominium_fees")}
    FROM train_raw WHERE {train_filter}),
test AS (SELECT * {null_non_finite_sql("w", "square_meters", "condominium_fees")} FROM test_raw),
listings AS (
    SELECT 'train' AS split, * FROM train UNION ALL BY NAME SELECT 'test' AS split, * FROM test)"""


# Both define train, test and listings; the second drops training rows with implausible dates.
ALL_LISTINGS_CTES = _listings_ctes("true")
FILTERED_LISTINGS_CTES = _listings_ctes(
    f"coalesce({AVAILABILITY_DATE} BETWEEN '2022-01-01' AND '2024-12-31', true)"
)

# CTEs for the deduplicated feed messages and the latest message per listing.
MESSAGES_CTES = f"""
messages AS (SELECT DISTINCT * {null_non_finite_sql("square_meters", "condominium_fees")} FROM listing_feed),
newest AS (
    SELECT * FROM messages
    QUALIFY row_number() OVER (
        PARTITION BY listing_id ORDER BY posted_at DESC NULLS LAST, message_id DESC) = 1)"""


def histogram_sql(bins: int, label_alias: str | None = None) -> str:
    """Build a query suffix binning ``points(label, v)``; ``label_alias`` names the label column."""
    return f""",
ranges AS (
    SELECT label, min(v) - if(min(v) = max(v), 0.5, 0) AS low,
           max(v) + if(min(v) = max(v), 0.5, 0) AS high
    FROM points WHERE v IS NOT NULL GROUP BY label),
binned AS (
    SELECT label, least(floor((v - low) * {bins} / (high - low)), {bins - 1}) AS bin, count(*) AS n
    FROM points JOIN ranges USING (label) WHERE v IS NOT NULL GROUP BY ALL)
SELECT {f"label AS {label_alias}," if label_alias else ""} bin::INT AS bin,
       low + (high - low) * bin / {bins} AS lo, low + (high - low) * (bin + 1) / {bins} AS hi,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range({bins})) AS bin FROM ranges) LEFT JOIN binned USING (label, bin)"""

"""DuckDB reference queries for :mod:`rentloom.plans.amenities`."""

from rentloom.plans.shared_sql import SPACE, ALL_LISTINGS_CTES

_RAW_ENTRIES = "string_split(lower(coalesce(other_features, '')), '|')"
CLEAN_ENTRIES = (
    f"[trim(regexp_replace(p, '{SPACE}+', ' ', 'g'), ' ') FOR p IN {_RAW_ENTRIES}]"
)

_IS_CONCATENATED = "contains(piece, 'window frames') AND contains(piece, 'exposure')"
_WINDOW_PART = "nullif(trim(split_part(piece, 'exposure', 1), ' '), '')"
_EXPOSURE_PART = r"trim(regexp_extract(piece, 'exposure[\p{L}\p{N}_ ,/-]*'), ' ')"


def _directions_sql(text_expr: str) -> str:
    return f"['exposure_' || d FOR d IN ['north', 'south', 'east', 'west'] IF contains({text_expr}, d)]"


def _tokens_sql(entry_tokens_expr: str) -> str:
    return f"list_distinct(flatten([{entry_tokens_expr} FOR piece IN {CLEAN_ENTRIES}]))"


def _frequencies_sql(tokens: str) -> str:
    return f"""
SELECT token, count(*) AS n FROM (SELECT unnest({tokens}) AS token FROM listings) GROUP BY token"""


CANONICAL_TOKENS = _tokens_sql(
    f"""
    if(contains(piece, 'exposure'), {_directions_sql("piece")}, [])
    || ['window_' || replace(m, ' ', '_')
        FOR m IN ['double glass', 'triple glass', 'pvc', 'wood', 'metal']
        IF contains(piece, 'window frames') AND contains(piece, m)]
    || if(contains(piece, 'exposure') OR contains(piece, 'window frames'), [], [piece])"""
)


def vocabulary(source: str) -> str:
    """Build the ``vocabulary`` CTE containing the frequent tokens in ``source``."""
    return f"""
vocabulary AS (
    SELECT token, count(*) AS n FROM (SELECT unnest({CANONICAL_TOKENS}) AS token FROM {source})
    GROUP BY token HAVING n >= 15)"""


KNOWN_AMENITIES = f"""list_sort(list_intersect(
    {CANONICAL_TOKENS}, (SELECT coalesce(list(token), []) FROM vocabulary)))"""

ENCODED_AMENITIES = f"""
WITH {ALL_LISTINGS_CTES}, {vocabulary("listings")}
SELECT *, len(amenities)::INT AS n_amenities
FROM (SELECT split, listing_id, {KNOWN_AMENITIES} AS amenities FROM listings)"""

TOP_RAW_ENTRIES = f"""
WITH {ALL_LISTINGS_CTES}
SELECT token AS piece, (row_number() OVER (ORDER BY n DESC, token))::INT AS ordinal, n,
       count(*) OVER () AS n_pieces
FROM ({_frequencies_sql(f"list_distinct({_RAW_ENTRIES})")}) QUALIFY ordinal <= 20"""

SPLIT_ENTRY_FREQUENCIES = f"WITH {ALL_LISTINGS_CTES}" + _frequencies_sql(
    _tokens_sql(f"if({_IS_CONCATENATED}, [{_WINDOW_PART}, {_EXPOSURE_PART}], [piece])")
)

DIRECTION_FREQUENCIES = f"WITH {ALL_LISTINGS_CTES}" + _frequencies_sql(
    _tokens_sql(
        f"""
        CASE WHEN {_IS_CONCATENATED} THEN [{_WINDOW_PART}] || {_directions_sql(_EXPOSURE_PART)}
             WHEN contains(piece, 'exposure') THEN {_directions_sql("piece")} ELSE [piece] END"""
    )
)

VOCABULARY = f"WITH {ALL_LISTINGS_CTES} SELECT *, n >= 15 AS kept FROM ({_frequencies_sql(CANONICAL_TOKENS)})"

ENTRIES_PER_LISTING = f"""
WITH {ALL_LISTINGS_CTES}
SELECT len(list_distinct({_RAW_ENTRIES}))::INT AS n_pieces, count(*) AS n FROM listings
GROUP BY ALL"""

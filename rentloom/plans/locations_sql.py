"""DuckDB reference queries for :mod:`rentloom.plans.locations`.

Distances use Vincenty's (1975) iterative formula, a different method from the library's. It does
not converge for points nearly antipodal to the city centre.
"""

from rentloom.plans.shared_sql import ALL_LISTINGS_CTES, strip_whitespace_sql

_PUNCTUATION = r"[^\p{L}\p{N}_\s\x{0b}\x{85}\p{Z}]"
_NORMALIZED_ZONE = (
    f"regexp_replace(strip_accents(lower(zone)), '{_PUNCTUATION}', '', 'g')"
)

_DISTANCES_CTES = """
vincenty(place, f, u1, u2, gap, step, turn, arc, cos_sq, cos_mid) AS (
    SELECT DISTINCT place, 1 / 298.257223563 AS f, atan((1 - f) * tan(radians(45.4642))),
           atan((1 - f) * tan(radians(lat))), radians(lon - 9.19), 0, radians(lon - 9.19),
           0e0, 0e0, 0e0
    FROM geocoded WHERE place IS NOT NULL
    UNION ALL
    SELECT place, f, u1, u2, gap, step + 1,
           gap + (1 - c) * f * sin_az * (s + c * sin(s) * (m + c * cos(s) * (2 * m * m - 1))),
           s, q, m
    FROM (
        SELECT *, f / 16 * q * (4 + f * (4 - 3 * q)) AS c, cos(s) - 2 * sin(u1) * sin(u2) / q AS m
        FROM (
            SELECT *, coalesce(cos(u1) * cos(u2) * sin(turn) / nullif(sin(s), 0), 0) AS sin_az,
                   1 - sin_az * sin_az AS q
            FROM (
                SELECT *, atan2(
                    sqrt(pow(cos(u2) * sin(turn), 2)
                         + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(turn), 2)),
                    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn)) AS s
                FROM vincenty WHERE step < 30)))),
distances AS (
    SELECT place, 6378.137 * (1 - f) * a * (arc - b * sin(arc) * (cos_mid + b / 4 * (
               cos(arc) * (2 * cos_mid * cos_mid - 1)
               - b / 6 * cos_mid * (4 * pow(sin(arc), 2) - 3) * (4 * cos_mid * cos_mid - 3))))
           AS distance_to_duomo_km
    FROM (
        SELECT *, cos_sq * (1 / pow(1 - f, 2) - 1) AS u,
               1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u))) AS a,
               u / 1024 * (256 + u * (-128 + u * (74 - 47 * u))) AS b
        FROM vincenty WHERE step = 30))"""


def locations_ctes(source: str) -> str:
    """Build the ``geocoded`` (zones) and ``located`` (``source`` rows) CTEs; requires WITH RECURSIVE."""
    return f"""
spellings AS (
    SELECT zone, unnest(names) AS place, generate_subscripts(names, 1) AS attempt
    FROM (
        SELECT zone, [zone, {_NORMALIZED_ZONE}]
               || [{strip_whitespace_sql("p")} FOR p IN string_split(zone, '-') IF contains(zone, '-')] AS names
        FROM (SELECT DISTINCT zone FROM {source} WHERE zone IS NOT NULL))),
geocoded AS (
    SELECT zone,
           CASE WHEN g.place IS NULL THEN 'none' WHEN attempt = 1 THEN 'exact'
                WHEN attempt = 2 THEN 'folded' ELSE 'part' END AS tier, g.place, lat, lon
    FROM spellings s LEFT JOIN (
        SELECT * FROM gazetteer WHERE abs(lat) <= 90 AND abs(lon) <= 180) g ON s.place = g.place
    QUALIFY row_number() OVER (PARTITION BY zone ORDER BY g.place IS NULL, attempt) = 1),
{_DISTANCES_CTES},
located AS (
    SELECT s.*, lat, lon, distance_to_duomo_km
    FROM {source} s LEFT JOIN geocoded USING (zone) LEFT JOIN distances USING (place))"""


_WITH_LOCATIONS = f"WITH RECURSIVE {ALL_LISTINGS_CTES}, {locations_ctes('listings')}"

GEOCODED_ZONES = f"{_WITH_LOCATIONS} SELECT * FROM geocoded"

LISTING_DISTANCES = f"{_WITH_LOCATIONS} SELECT split, listing_id, zone, distance_to_duomo_km FROM located"

UNRESOLVED_ZONES = f"""{_WITH_LOCATIONS}
SELECT split, zone, count(*) AS n FROM located WHERE lat IS NULL GROUP BY ALL"""

SPARSE_POINTS = f"""{_WITH_LOCATIONS}
SELECT split, lat, lon, max(distance_to_duomo_km) AS distance_to_duomo_km, count(*) AS n
FROM located WHERE lat IS NOT NULL GROUP BY ALL HAVING n < 5"""

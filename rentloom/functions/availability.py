"""Parse the availability date and status from a listing's availability text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentloom.functions.literals import ordinal_encode
from rentloom.functions.text import SPACE

DATE_PREFIX = "available from"
UNKNOWN = "unknown"

# Ordinal codes for exact availability values; any other value maps to 0.
AVAILABILITY_CODES = {"available": 2, "unknown": 1}

_SLASH_DATE_PATTERN = (
    rf"\A{SPACE}*+([0-9]{{1,2}})/([0-9]{{1,2}})/(?!0000)([0-9]{{4}}){SPACE}*+\z"
)


def parse_prefixed_date(text: Column | str, prefix: str) -> Column:
    """Parse the date from text containing only ``prefix`` and a date.

    ``prefix`` must be lowercase. Tries day/month/year first and falls back to month/day/year.
    """
    lowercased = F.lower(text)
    date_text = F.replace(lowercased, F.lit(prefix))
    day_first = F.regexp_replace(date_text, _SLASH_DATE_PATTERN, "$3-$2-$1").try_cast(
        "date"
    )
    month_first = F.regexp_replace(date_text, _SLASH_DATE_PATTERN, "$3-$1-$2").try_cast(
        "date"
    )
    has_date = lowercased.contains(prefix) & date_text.rlike(_SLASH_DATE_PATTERN)
    return F.when(has_date, F.coalesce(day_first, month_first))


def equals_flag(text: Column | str, word: str) -> Column:
    """Return 1 if the trimmed, lowercased text equals the lowercase ``word``, else 0."""
    matches = F.lower(text).rlike(rf"\A{SPACE}*+\Q{word}\E{SPACE}*+\z")
    return F.when(matches, 1).otherwise(0)


def availability_date(availability: Column | str) -> Column:
    return parse_prefixed_date(availability, DATE_PREFIX)


def is_available(availability: Column | str) -> Column:
    return equals_flag(availability, "available")


def availability_or_unknown(availability: Column | str) -> Column:
    return F.coalesce(availability, F.lit(UNKNOWN))


def availability_code(availability: Column | str) -> Column:
    code = ordinal_encode(availability_or_unknown(availability), AVAILABILITY_CODES)
    return F.coalesce(code, F.lit(0))

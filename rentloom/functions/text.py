"""Unicode-aware text cleaning and matching."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Java's \s and \w match only ASCII by default. Both replacements work inside a character class.
SPACE = r"\p{IsWhite_Space}"
WORD_CHARACTERS = r"\p{L}\p{N}_"


def lower_or_empty(text: Column | str) -> Column:
    return F.lower(F.coalesce(text, F.lit("")))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace in linear time."""
    return F.regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def clean_token(text: Column | str) -> Column:
    """Lowercase, trim and collapse whitespace to single spaces. Null becomes an empty string."""
    lowercased = lower_or_empty(text)
    # Fast path: most text is single-spaced printable ASCII, which is cheaper to check than rewrite.
    is_clean = ~lowercased.contains("  ") & lowercased.rlike(r"\A[ -~]*+\z")
    return F.trim(
        F.when(is_clean, lowercased).otherwise(
            F.regexp_replace(lowercased, f"{SPACE}++", " ")
        )
    )


def extract_int(
    text: Column, suffix_pattern: str, default: int | None = None
) -> Column:
    """Extract the first integer immediately followed by ``suffix_pattern``.

    Returns ``default`` if there is no match or the integer has more than nine digits.
    """
    # The lookbehind avoids retrying the match at every position in a long run of digits.
    digits = F.regexp_extract(
        text, f"([0-9](?<![0-9][0-9])[0-9]*+)(?:{suffix_pattern})", 1
    )
    number = F.regexp_substr(digits, F.lit(r"\A[0-9]{1,9}\z")).cast("int")
    return F.coalesce(number, F.lit(default))


def contains_whole_words(
    text: Column, pattern: str, prefilter: str | None = None
) -> Column:
    """Check whether the pattern matches with a word boundary on both sides.

    ``prefilter`` is a literal substring present in every match and defaults to the pattern itself.
    The regex is not evaluated for rows that do not contain it.
    """
    bounded_pattern = (
        rf"(?:\A|[^{WORD_CHARACTERS}])(?:{pattern})(?![{WORD_CHARACTERS}])"
    )
    return text.contains(prefilter or pattern) & text.rlike(bounded_pattern)


def fold_place_name(name: Column) -> Column:
    """Lowercase a name and remove accents and punctuation, preserving whitespace.

    Spark has no built-in Unicode decomposition, so that step runs in an Arrow UDF. Apply this to
    distinct names rather than to every row.
    """

    @F.arrow_udf(StringType())
    def decompose(text: pa.Array) -> pa.Array:
        return pc.utf8_normalize(text, "NFD")

    return F.regexp_replace(
        decompose(F.lower(name)), rf"[^{WORD_CHARACTERS}{SPACE}]", ""
    )

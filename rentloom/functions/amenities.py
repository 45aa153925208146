"""Tokenizers for pipe-delimited amenity text, from raw splits to the model's canonical tokens.

Listings often concatenate the window and exposure entries without a delimiter, as in
``balcony | window frames in double glass / PVCexposure south, east``. Null is treated as an empty
string, and empty entries are kept as tokens because a missing value is itself a signal.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentloom.functions.text import SPACE, WORD_CHARACTERS, clean_token, lower_or_empty

EXPOSURE = "exposure"
WINDOW_FRAMES = "window frames"

# Substring-to-token mappings for exposure and window entries.
EXPOSURE_TOKENS = {
    side: f"exposure_{side}" for side in ("north", "south", "east", "west")
}
WINDOW_TOKENS = {
    "double glass": "window_double_glass",
    "triple glass": "window_triple_glass",
    "pvc": "window_pvc",
    "wood": "window_wood",
    "metal": "window_metal",
}


def raw_pieces(text: Column | str) -> Column:
    """Return the distinct lowercased entries, preserving whitespace."""
    return F.array_distinct(F.split(lower_or_empty(text), r"\|"))


def unfused_tokens(text: Column | str) -> Column:
    """Return the distinct cleaned entries, splitting concatenated window and exposure entries."""

    def tokenize_entry(entry: Column) -> Column:
        parts = F.array(_extract_window_part(entry), _extract_exposure_part(entry))
        return F.when(_has_exposure_and_window(entry), parts).otherwise(F.array(entry))

    return _tokenize(text, tokenize_entry)


def direction_tokens(text: Column | str) -> Column:
    """Like :func:`unfused_tokens`, with exposure text reduced to its compass directions."""

    def tokenize_entry(entry: Column) -> Column:
        parts = F.array(
            _extract_window_part(entry),
            *_match_tokens(_extract_exposure_part(entry), EXPOSURE_TOKENS),
        )
        return (
            F.when(_has_exposure_and_window(entry), parts)
            .when(
                entry.contains(EXPOSURE),
                F.array(*_match_tokens(entry, EXPOSURE_TOKENS)),
            )
            .otherwise(F.array(entry))
        )

    return _tokenize(text, tokenize_entry)


def canonical_tokens(text: Column | str) -> Column:
    """Return the model's tokens: directions, window materials and all other cleaned entries."""

    def tokenize_entry(entry: Column) -> Column:
        directions = _match_tokens(entry, EXPOSURE_TOKENS)
        materials = _match_tokens(entry, WINDOW_TOKENS)
        return (
            F.when(_has_exposure_and_window(entry), F.array(*directions, *materials))
            .when(entry.contains(EXPOSURE), F.array(*directions))
            .when(entry.contains(WINDOW_FRAMES), F.array(*materials))
            .otherwise(F.array(entry))
        )

    return _tokenize(text, tokenize_entry)


def amenity_flag(text: Column | str, amenity: str) -> Column:
    """Return 1 if a cleaned entry equals ``amenity``, else 0. Cheaper than full tokenization."""
    lowercased = lower_or_empty(text)
    words = amenity.split()
    pattern = f"{SPACE}++".join(rf"\Q{word}\E" for word in words)
    has_entry = F.concat(F.lit("|"), lowercased).rlike(
        rf"\|{SPACE}*+{pattern}{SPACE}*+(?:\||\z)"
    )
    return (lowercased.contains(words[0]) & has_entry).cast("int")


def _tokenize(text: Column | str, tokenize_entry: Callable[[Column], Column]) -> Column:
    """Apply ``tokenize_entry`` to each cleaned entry and return the distinct non-null tokens."""
    entries = F.transform(
        F.split(clean_token(text), r"\|"), lambda entry: F.trim(entry)
    )
    return F.array_except(
        F.flatten(F.transform(entries, tokenize_entry)), F.array(F.lit(None))
    )


def _has_exposure_and_window(entry: Column) -> Column:
    return entry.contains(EXPOSURE) & entry.contains(WINDOW_FRAMES)


def _extract_window_part(entry: Column) -> Column:
    prefix = F.trim(F.substring_index(entry, EXPOSURE, 1))
    return F.when(prefix != "", prefix)


def _extract_exposure_part(entry: Column) -> Column:
    return F.trim(F.regexp_extract(entry, f"{EXPOSURE}[{WORD_CHARACTERS} ,/-]*+", 0))


def _match_tokens(entry: Column, token_map: Mapping[str, str]) -> list[Column]:
    return [
        F.when(entry.contains(substring), token)
        for substring, token in token_map.items()
    ]

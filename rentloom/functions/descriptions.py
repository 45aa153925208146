"""Extract room counts, kitchen types and accessibility from a lowercased description.

A typical description is ``4 (3 bedrooms, 1 other), 2 bathrooms, open kitchen``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentloom.functions.text import SPACE, extract_int, contains_whole_words

# Count column -> (regex that follows the number, default when there is no match).
COUNT_PATTERNS = {
    "total_rooms": (rf"{SPACE}*+(?:rooms|\()", None),
    "num_bedrooms": (rf"{SPACE}*+bedroom", 0),
    "num_other_rooms": (rf"{SPACE}*+other", 0),
    "num_bathrooms": (rf"\+*+{SPACE}*+bathroom", 0),
}

# Kitchen type -> (regex, literal substring present in every match, used as a prefilter).
KITCHEN_PATTERNS = {
    "kitchen_open": ("open kitchen", "open kitchen"),
    "kitchen_diner": ("kitchen diner", "kitchen diner"),
    "kitchen_nook": ("kitchen nook", "kitchen nook"),
    "kitchen_semi": (rf"semi[-{SPACE}]?habitable kitchen", "habitable kitchen"),
    "kitchenette": ("kitchenette", "kitchenette"),
}

ROOM_COUNTS = ("total_rooms", "num_bedrooms", "num_other_rooms")
KITCHEN_FLAGS = (*KITCHEN_PATTERNS, "kitchen_none")
DESCRIPTION_FIELDS = (*COUNT_PATTERNS, *KITCHEN_FLAGS, "suitable_disabled")


def counts(text: Column) -> dict[str, Column]:
    return {
        name: extract_int(text, suffix_pattern, default)
        for name, (suffix_pattern, default) in COUNT_PATTERNS.items()
    }


def kitchen_flags(text: Column) -> dict[str, Column]:
    """Return an independent 0/1 flag for each kitchen type."""
    return {
        name: contains_whole_words(text, pattern, prefilter).cast("int")
        for name, (pattern, prefilter) in KITCHEN_PATTERNS.items()
    }


def no_kitchen_flag() -> Column:
    """Return 1 if all columns produced by :func:`kitchen_flags` are 0."""
    return 1 - F.greatest(*KITCHEN_PATTERNS)


def accessibility_flag(text: Column) -> Column:
    return text.contains("suitable for disabled").cast("int")


def says_single_room(text: Column) -> Column:
    return contains_whole_words(text, "1 room")

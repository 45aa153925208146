"""Numeric encodings for categorical listing fields. Unmapped values are encoded as null."""

from __future__ import annotations

from pyspark.sql import Column

from rentloom.functions.literals import ordinal_encode

# Energy classes from best to worst.
ENERGY_SCORES = {"a": 7, "b": 6, "c": 5, "d": 4, "e": 3, "f": 2, "g": 1}

# Property conditions from worst to best.
CONDITION_CODES = {"good condition": 0, "excellent": 1, "new": 2}

# Floor number relative to street level.
FLOOR_LEVELS = {
    "Semi-basement": -1.0,
    "Ground floor": 0.0,
    "Mezzanine": 0.5,
    **{str(level): float(level) for level in range(1, 10)},
}

# A higher floor adds value with an elevator and reduces it without one.
ELEVATOR_SIGNS = {"yes": 1, "no": -1}


def energy_score(energy_class: Column | str) -> Column:
    return ordinal_encode(energy_class, ENERGY_SCORES, "double")


def condition_code(conditions: Column | str) -> Column:
    return ordinal_encode(conditions, CONDITION_CODES)


def floor_level(floor: Column | str) -> Column:
    return ordinal_encode(floor, FLOOR_LEVELS, "double")


def elevator_sign(elevator: Column | str) -> Column:
    return ordinal_encode(elevator, ELEVATOR_SIGNS)

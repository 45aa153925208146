"""Arithmetic that treats non-finite numbers as missing."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null if the denominator is 0 or the result is not finite."""
    return finite_or_null(F.try_divide(numerator, denominator))


def safe_multiply(left: Column, right: Column) -> Column:
    """Return the floating-point product, or null if it is not finite. Normalizes -0.0 to 0.0."""
    return finite_or_null(left * right + 0.0)


def round_clip(number: Column, lower_bound: int, upper_bound: int) -> Column:
    """Round half to even, then clamp to an integer range. Nulls are preserved."""
    clamped = F.least(
        F.greatest(F.rint(number), F.lit(lower_bound)), F.lit(upper_bound)
    )
    return F.when(number.isNotNull(), clamped.cast("int"))


def quantize(
    number: Column, step: float, mode: Literal["down", "nearest"] = "down"
) -> Column:
    """Round to a multiple of ``step``. A step of 0 returns the number unchanged."""
    if step == 0:
        return number
    round_func = {"down": F.floor, "nearest": F.rint}[mode]
    return round_func(number / step) * float(step)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is 0."""
    return F.try_divide(F.try_multiply(F.lit(100.0), part), total)

"""Column operations that Spark SQL supports but has no dedicated PySpark functions for."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` and its lambdas refer to it."""
    return F.transform(F.array(value), func)[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact beyond 2**53."""
    return F.call_function("div", dividend, F.lit(divisor))

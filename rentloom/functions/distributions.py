"""Tail probabilities, evaluated in the JVM by the Commons Math library that ships with Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-300


def student_two_sided_p(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic, or 0 if below ``MIN_P_VALUE``."""
    dof = degrees_of_freedom.cast("double")
    t_squared = t * t
    half = F.lit(0.5)
    tail_prob = _incomplete_beta(dof / (dof + t_squared), dof / 2, half)
    # With a small t and billions of rows, the argument above is too close to 1 for a double.
    central_prob = _incomplete_beta(t_squared / (dof + t_squared), half, dof / 2)
    p = F.when(t_squared < 3, 1 - central_prob).otherwise(tail_prob)
    return F.when(t.isNotNull(), F.when(p < MIN_P_VALUE, 0.0).otherwise(p))


def _incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    beta_class = F.lit("org.apache.commons.math3.special.Beta")
    return F.java_method(beta_class, F.lit("regularizedBeta"), x, a, b).cast("double")

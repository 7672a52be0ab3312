"""Tail probabilities and the log-gamma function, evaluated inside the JVM.

The tail probability functions call the Apache Commons Math library that ships with Spark. They run once
per test result, never per event or per user.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"

# Coefficients of 1/x, 1/x^3, 1/x^5, ... in Stirling's series for ln Gamma(x).
_STIRLING_TERMS = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188)
# The truncated series is accurate to about 1e-13 for arguments at or above this value.
_STIRLING_START = 8


def _call_special_function(java_class: str, method: str, *arguments: Column) -> Column:
    class_name = F.lit(f"{_SPECIAL_FUNCTIONS}.{java_class}")
    return F.try_reflect(class_name, F.lit(method), *arguments).cast("double")


def student_two_sided_tail(t: Column, df: Column) -> Column:
    """Return ``P(|T| >= |t|)`` for Student's t-distribution with ``df`` degrees of freedom."""
    t_squared, half = t * t, F.lit(0.5)
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", df / (df + t_squared), df / 2, half
    )
    # Near t = 0, df / (df + t^2) is too close to 1, so use the complement of the central probability.
    central_prob = _call_special_function(
        "Beta", "regularizedBeta", t_squared / (df + t_squared), half, df / 2
    )
    return F.when(t_squared < 1, 1 - central_prob).when(t_squared >= 1, tail_prob)


def doubled_normal_tail(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1."""
    return F.when(z <= 0, 1.0).when(
        z > 0, _call_special_function("Erf", "erfc", z / math.sqrt(2))
    )


def chi_square_tail(statistic: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution with one degree of freedom."""
    return doubled_normal_tail(F.sqrt(statistic))


def log_gamma(x: Column) -> Column:
    """Compute ``ln Gamma(x)`` for positive ``x`` using native expressions that support Spark codegen.

    Evaluates Stirling's series at a larger argument, then undoes the shift with ``Gamma(x + 1) = x * Gamma(x)``.
    """
    shifted_x = x + _STIRLING_START
    series = F.lit(0.0)
    for coefficient in reversed(_STIRLING_TERMS):
        series = series / (shifted_x * shifted_x) + coefficient
    shifted_log_gamma = (
        (shifted_x - 0.5) * F.log(shifted_x)
        - shifted_x
        + math.log(2 * math.pi) / 2
        + series / shifted_x
    )
    return shifted_log_gamma - F.log(
        math.prod(x + step for step in range(_STIRLING_START))
    )

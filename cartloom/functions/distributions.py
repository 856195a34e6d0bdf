"""Tail probabilities of the normal and chi-square distributions, as built-in expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartloom.functions.binding import let

# Smaller probabilities are reported as 0.
SMALLEST_P_VALUE = 1e-300

# The power series of erfc is used below this argument, its continued fraction above.
_SERIES_LIMIT = 1.5
_ERFC_TERMS = 120


def two_sided_normal_tail(z: Column) -> Column:
    """The probability that a standard normal value lies further from 0 than ``z``."""
    return let(let(F.abs(z) / math.sqrt(2), _erfc), _clamp_p_value)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """The upper tail at ``dof`` degrees of freedom, a positive whole number.

    With h half the statistic, this is the finite sum of h^a e^-h / Gamma(a + 1) over
    a = dof/2 - 1, dof/2 - 2, ... down to 0 or 1/2, plus erfc(sqrt(h)) if ``dof`` is odd.
    """
    odd = dof % 2 == 1
    lowest_power = F.when(odd, 0.5).otherwise(0.0)

    def tail(half: Column) -> Column:
        def add_term(state: Column, step: Column) -> Column:
            return F.struct(
                (state["total"] + F.exp(state["log_term"])).alias("total"),
                (state["log_term"] + F.log(half / (lowest_power + step))).alias(
                    "log_term"
                ),
            )

        first_log_term = (
            F.when(odd, F.log(half) / 2 - math.lgamma(1.5)).otherwise(0.0) - half
        )
        start = F.struct(
            F.when(odd, let(F.sqrt(half), _erfc)).otherwise(0.0).alias("total"),
            first_log_term.alias("log_term"),
        )
        steps = F.array_remove(F.sequence(F.lit(0), (dof / 2).cast("int")), 0)
        return F.when(half <= 0, 1.0).otherwise(
            F.aggregate(steps, start, add_term)["total"]
        )

    return let(let(statistic / 2, tail), _clamp_p_value)


def _erfc(x: Column) -> Column:
    """The complementary error function of a non-negative value, to about 14 digits."""
    steps = F.sequence(F.lit(_ERFC_TERMS), F.lit(1))
    density = F.exp(-x * x) / math.sqrt(math.pi)
    series = F.aggregate(
        steps, F.lit(1.0), lambda inner, n: 1 + inner * x * x / (n + 0.5)
    )
    fraction = F.aggregate(steps, x, lambda inner, n: x + n / (2 * inner))
    return F.when(x < _SERIES_LIMIT, 1 - 2 * x * density * series).otherwise(
        density / fraction
    )


def _clamp_p_value(value: Column) -> Column:
    return F.when(value < SMALLEST_P_VALUE, 0.0).when(value > 1, 1.0).otherwise(value)

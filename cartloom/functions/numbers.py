"""Numeric helpers for comparisons that must not depend on floating-point error."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores and distances that match to this many decimal places are treated as ties.
TIE_DECIMALS = 9
TIE_TOLERANCE = 10.0**-TIE_DECIMALS

_LIMB_DIGITS = 12


def rounded_sort_key(value: Column) -> Column:
    """Return a sort key rounded so that values differing only by summation order are equal."""
    return F.rint(value * 10.0**TIE_DECIMALS)


def decimal_literal(number: float | Decimal) -> Column:
    """Return ``number`` as an exact decimal literal, e.g. ``0.0003`` and not its nearest double."""
    return F.lit(Decimal(str(number)))


def reaches_share(
    part: Column, whole: Column, share: float | Decimal | Column
) -> Column:
    """Return whether two counts satisfy ``part >= whole * share``, using exact arithmetic."""
    return part >= whole * (
        share if isinstance(share, Column) else decimal_literal(share)
    )


def fraction_key(
    numerator: Column, denominator: Column, denominator_digits: int = 18
) -> Column:
    """Return a sort key that orders ratios of integers exactly.

    Two distinct fractions with d-digit denominators differ within 2d decimal places, so the key is
    the long division to that precision. The denominator must be positive, with at most 26 digits.
    """
    divisor = denominator.cast("decimal(26,0)")
    dividend = numerator.cast("decimal(38,0)")
    limbs = [F.call_function("div", dividend, divisor)]
    for _ in range(0, 2 * denominator_digits, _LIMB_DIGITS):
        dividend = (dividend % divisor) * F.lit(Decimal(10**_LIMB_DIGITS))
        limbs.append(F.call_function("div", dividend, divisor))
    return F.array(*limbs)


def to_cents(amount: Column) -> Column:
    """Convert a two-decimal amount to integer cents, which sum much faster than wide decimals."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert cents from :func:`to_cents` back to a decimal with enough precision for any sum."""
    return (cents * decimal_literal(0.01)).cast("decimal(21,2)")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def cosine_from_counts(n_both: Column, n_a: Column, n_b: Column) -> Column:
    """Compute the cosine similarity of two sets from their sizes and intersection size."""
    return n_both / F.sqrt(n_a.cast("double") * n_b)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)

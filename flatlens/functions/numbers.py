"""Exact arithmetic and strict number parsing. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, call_function, lit, pmod, try_divide, when

PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def is_plain_decimal(text: Column) -> Column:
    """Check whether ``text`` is a plain decimal: ``55``, ``-1`` or ``55.0``, but not ``55,5``, ``1e3`` or ``nan``."""
    return text.rlike(PLAIN_DECIMAL_PATTERN)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to a range. Null values are preserved, and null bounds are ignored."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def price_per_area(price: Column, area: Column) -> Column:
    """Divide an integer price by an area with two decimal places, rounding half-even to two places.

    Widening the dividend gives the quotient a scale of 14. A quotient that is not a rounding tie differs
    from one by more than 1e-11, so ties are detected exactly.
    """
    return bround(try_divide(price.cast("decimal(24,5)"), area), 2)


def exact_sum(value: Column) -> Column:
    """Sum 64-bit integers as decimals to avoid overflow."""
    return F.sum(value.cast("decimal(20,0)"))


def exact_mean(value: Column) -> Column:
    """Return the mean of a decimal column as a double. The sum is exact, so the result is independent of row order."""
    return try_divide(F.sum(value).cast("double"), F.count(value))


def whole_mean(value: Column) -> Column:
    """Return the exact mean of an integer column, rounded to an integer with ties away from zero."""
    total, count = exact_sum(value), F.count(value)
    rounding_offset = when(total < 0, -count).otherwise(count)
    return when(count > 0, call_function("div", total * 2 + rounding_offset, count * 2))


def round_down_to_multiple(value: Column, step: Column | int | Decimal) -> Column:
    """Floor ``value`` to a multiple of ``step`` without floating-point arithmetic."""
    return value - pmod(value, lit(step))

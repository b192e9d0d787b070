"""Sums, means, ratios and tolerance checks, with consistent null handling across reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RELATIVE_TOLERANCE = Decimal("0.02")


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def null_as_false(condition: Column) -> Column:
    """Treat a null condition as false."""
    return F.coalesce(condition, F.lit(False))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return or_zero(F.sum(amount))


def mean(amount: Column | str) -> Column:
    """Compute the mean as the exact sum over the count. ``avg`` on decimals would keep only a few places."""
    return safe_divide(F.sum(amount), F.count(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or null."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def cast_for_multiplication(amount: Column) -> Column:
    """Cast to a decimal that Spark can multiply by a fraction without rounding. Overflows to null at 1e22."""
    return amount.try_cast("decimal(30,8)")


def is_mismatch(
    actual: Column,
    expected: Column,
    allowance: int,
    relative_tolerance: Decimal = RELATIVE_TOLERANCE,
) -> Column:
    """Return whether the difference exceeds both ``allowance`` and ``relative_tolerance * abs(expected)``.

    A null amount is never a mismatch. An expected amount that overflows the cast is far above any cell value.
    """
    abs_diff = F.abs(actual - expected)
    within_tolerance = cast_for_multiplication(abs_diff) <= cast_for_multiplication(
        F.abs(expected)
    ) * F.lit(relative_tolerance)
    return null_as_false(abs_diff > allowance) & ~null_as_false(within_tolerance)


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")

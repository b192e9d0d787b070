"""Compact currency formatting for dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitude suffixes and their thresholds, as powers of ten.
SUFFIX_POWERS = {"B": 9, "M": 6, "K": 3}


def format_compact_amount(amount: Column, currency: str = "IDR") -> Column:
    """Format a decimal amount as a label such as ``2.4B IDR`` or ``-950 IDR``, rounding half to even."""
    abs_amount = F.abs(amount)
    suffix_cases = [
        F.when(
            abs_amount >= 10**power,
            F.concat(_scale_and_round(abs_amount, power), F.lit(suffix)),
        )
        for suffix, power in SUFFIX_POWERS.items()
    ]
    sign = F.when(amount < 0, "-").otherwise("")
    return F.concat(
        sign,
        F.coalesce(*suffix_cases, F.format_number(F.bround(abs_amount), 0)),
        F.lit(f" {currency}"),
    )


def _scale_and_round(abs_amount: Column, power: int) -> Column:
    """Format ``abs_amount / 10**power`` to one decimal place, rounding before dividing to avoid double rounding."""
    return (
        (F.bround(abs_amount, 1 - power) / 10**power)
        .cast("decimal(38,1)")
        .cast("string")
    )

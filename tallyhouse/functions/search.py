"""Binary search in a sorted array."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_below(key: Column, sorted_array: Column, max_size: int) -> Column:
    """Count elements less than ``key`` in an ascending array of at most ``max_size`` elements. A null key gives 0.

    The array is referenced only once, so Spark inlines a literal or subquery instead of copying it to each row.
    """

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < key, count + step
        ).otherwise(count)

    steps = ", ".join(
        str(1 << power) for power in reversed(range(max_size.bit_length()))
    )
    return F.aggregate(F.expr(f"array({steps})"), F.lit(0), advance)

"""Calendar month helpers, using month start dates and sequential month numbers."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of months in the supported date range. Bounds the size of any per-month collection, regardless of row count.
CALENDAR_MONTHS = 12 * (2261 - 1678 + 1)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index that continues across years."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_from_number(number: Column) -> Column:
    """Convert a ``month_number`` to the first day of that month."""
    return F.make_date((number / 12).cast("int"), number % 12 + 1, F.lit(1))


def month_ends(start_month: Column, end_month: Column) -> Column:
    """Return month-end dates for an inclusive ``month_number`` range. Requires ``start_month <= end_month``."""
    return F.transform(
        F.sequence(start_month, end_month),
        lambda number: F.last_day(month_from_number(number)),
    )


def last_complete_month(as_of: date) -> int:
    """Return the ``month_number`` of the latest month that ends on or before ``as_of``."""
    next_day = as_of + timedelta(days=1)
    return next_day.year * 12 + next_day.month - 2

"""Aging buckets for receivables and payables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Buckets in reporting order, mapped to their normalized aliases (lowercase, without spaces or "days").
BUCKET_LABELS = {
    "Current": ("current", "notdue", "future", "0", "0-0"),
    "1-30": ("1-30", "1to30", "0-30"),
    "31-60": ("31-60", "31to60"),
    "61-90": ("61-90", "61to90"),
    "90+": ("90+", ">90", "91+", "91plus", "over90"),
}
BUCKETS = list(BUCKET_LABELS)


def bucket_from_days(days_overdue: Column) -> Column:
    """Map days overdue, which may be fractional, to an aging bucket. Null input returns null."""
    return (
        F.when(days_overdue > 90, "90+")
        .when(days_overdue > 60, "61-90")
        .when(days_overdue > 30, "31-60")
        .when(days_overdue > 0, "1-30")
        .when(days_overdue.isNotNull(), "Current")
    )


def bucket_from_label(label: Column) -> Column:
    """Map a free-text label to an aging bucket. Unrecognized labels, such as ``Disputed``, pass through."""
    normalized = F.replace(
        F.translate(label, ascii_uppercase + " ", ascii_lowercase), F.lit("days")
    )
    matches = [
        F.when(normalized.isin(*aliases), bucket)
        for bucket, aliases in BUCKET_LABELS.items()
    ]
    return F.coalesce(*matches, label, F.lit(UNKNOWN))


def bucket_order(bucket: Column) -> Column:
    """Return a sort key: 0 to 4 for the standard buckets, 5 for any other label."""
    position = F.array_position(F.lit(BUCKETS), bucket)
    return F.when(position > 0, position - 1).otherwise(len(BUCKETS))

"""Range-partition rows by an integer key, using split points that depend only on the data, not its physical layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.search import count_below

MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 16


def sample_split_points(
    df: DataFrame, key: str, weight: Column, weight_per_range: int
) -> list[int]:
    """Return ascending upper bounds for key ranges of roughly ``weight_per_range`` each.

    Ranges grow if needed to stay within ``MAX_RANGES``. Keys are sampled by hash in proportion to their weight, with
    about 16 samples per range.
    """
    total_weight = df.agg(F.sum(weight)).first()[0] or 0
    stride = (
        max(weight_per_range, total_weight // MAX_RANGES, _SAMPLES_PER_RANGE)
        // _SAMPLES_PER_RANGE
    )
    sampled = df.filter(
        F.isnotnull(key) & (F.pmod(F.xxhash64(key), F.lit(stride)) < weight)
    )
    (keys,) = sampled.agg(F.sort_array(F.collect_set(key))).first()
    return keys[_SAMPLES_PER_RANGE - 1 :: _SAMPLES_PER_RANGE]


def range_partition_id(key: Column, split_points: Sequence[int]) -> Column:
    """Count the ascending ``split_points`` below ``key`` using binary search. A null key maps to 0."""
    return (
        count_below(key, point_array(split_points), len(split_points))
        if split_points
        else F.lit(0)
    )


def point_array(split_points: Sequence[int]) -> Column:
    """Build a constant array from non-empty ``split_points``, using one literal to avoid a JVM call per element."""
    return F.split(F.lit(",".join(map(str, split_points))), ",").cast("array<bigint>")

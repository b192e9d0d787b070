"""Top-N rows, ranks, running totals and percentiles that never shuffle a whole group to one task.

Companies and months have low cardinality, but customers, product lines and warehouses are unbounded. A window
partitioned by company would sort all of them on one core. Instead, each group is split into *range buckets* by
sort order. Windows run within a bucket, and each bucket adds an offset from the preceding buckets.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import cast_for_multiplication
from tallyhouse.functions.search import count_below
from tallyhouse.operators.frames import summarize, union_all
from tallyhouse.sources.storage import checkpoint

# Lazy plans sample N split points, so each bucket holds about 1/N of the rows, regardless of skew.
NUM_SPLIT_POINTS = 2047

_RANGE_BUCKET = "_band"
_IS_OFFSET_ROW = "_is_opening"


def top_rows(df: DataFrame, sort_keys: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``sort_keys`` (ascending, nulls first), numbered from 1 in ``place``.

    Each task emits only its own top rows, so at most ``limit`` rows are collected for numbering.
    """
    entry = F.struct(F.struct(*sort_keys).alias("key"), F.struct("*").alias("row"))
    top_entries = (
        df.orderBy(*sort_keys)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_entries.select(F.posexplode("entries")).selectExpr(
        "pos + 1 AS place", "col.row.*"
    )


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows of each group. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def with_running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column],
    **amounts: Column,
) -> DataFrame:
    """Add each amount's running total as ``<name>`` and its group total as ``<name>_overall``.

    ``order_by`` must be unique within a group. The buckets are Spark's range partitions, which also split
    long runs of ties. Their boundaries are sampled nondeterministically, so the bucketed rows are checkpointed.
    """
    bucketed_df = df.repartitionByRange(*group_keys, *order_by).withColumn(
        _RANGE_BUCKET, F.spark_partition_id()
    )
    return _compute_running_totals(
        checkpoint(bucketed_df), group_keys, order_by, amounts
    )


def with_dense_ranks(
    df: DataFrame, group_keys: Sequence[str], **ranks: str
) -> DataFrame:
    """Add descending dense ranks by the named columns, which must not contain nulls.

    Rows must be distinct, as they are after an aggregation. All measures are ranked in one pass, with the original
    row kept in a struct. Long runs of ties can span buckets; a bucket that starts with the previous bucket's last
    value does not count that value again. The plan stays lazy and can back a view.
    """
    stack_args = ", ".join(
        f"{index}, -{measure}" for index, measure in enumerate(ranks.values())
    )
    unpivoted_df = df.selectExpr(
        "struct(*) AS _row",
        *group_keys,
        f"stack({len(ranks)}, {stack_args}) AS (_measure, _value)",
    )
    partition_keys = [*group_keys, "_measure"]
    bucketed_df = _assign_range_buckets(
        unpivoted_df,
        F.struct(*partition_keys, "_value", F.xxhash64("_row").alias("_tiebreak")),
    )

    bucket_stats = summarize(
        bucketed_df.repartition(*partition_keys, _RANGE_BUCKET),
        [*partition_keys, _RANGE_BUCKET],
        values=F.count_distinct("_value"),
        first=F.min("_value"),
        last=F.max("_value"),
    )
    running_window = Window.partitionBy(*partition_keys).orderBy(_RANGE_BUCKET)
    new_value_count = F.col("values") - F.col("first").eqNullSafe(
        F.lag("last").over(running_window)
    ).cast("int")
    offset_rows = bucket_stats.withColumn("new", new_value_count).select(
        *partition_keys,
        _RANGE_BUCKET,
        (F.sum("new").over(running_window) - F.col("values")).alias("_before"),
    )
    bucket_window = Window.partitionBy(*partition_keys, _RANGE_BUCKET).orderBy(
        F.asc_nulls_first("_value")
    )
    rank = (
        F.first("_before").over(bucket_window) + F.dense_rank().over(bucket_window) - 1
    )
    ranked_df = (
        union_all([bucketed_df, offset_rows])
        .withColumn("_rank", rank)
        .filter("_before IS NULL")
    )
    if len(ranks) == 1:
        return ranked_df.select("_row.*", F.col("_rank").alias(*ranks))
    rank_aggs = {
        name: F.max(F.when(F.col("_measure") == index, F.col("_rank")))
        for index, name in enumerate(ranks)
    }
    return summarize(ranked_df, ["_row"], **rank_aggs).select("_row.*", *ranks)


def exact_percentiles(df: DataFrame, **fractions: Decimal) -> DataFrame:
    """Return one row with a percentile struct for each named decimal column, for ``compare_to_percentile``.

    The percentile is the linear interpolation between ``below`` and ``above`` by ``weight``; these fields
    are null for empty input. Spark's ``percentile`` would hold all values in one task and round them to
    doubles. Fractions must have at most three decimal places.
    """
    unpivoted_df = df.unpivot([], list(fractions), "measure", "value").filter(
        "value IS NOT NULL"
    )
    value_counts = _assign_range_buckets(
        unpivoted_df.groupBy("measure", "value").count(), F.struct("measure", "value")
    )
    cumulative_counts = _compute_running_totals(
        value_counts, ["measure"], [F.asc("value")], {"rows": F.col("count")}
    )

    def percentile_bounds(measure: str, fraction: Decimal) -> Column:
        position = F.when(
            F.col("measure") == measure, (F.col("rows_overall") - 1) * F.lit(fraction)
        )
        lower = F.min(F.when(F.col("rows") > F.floor(position), F.col("value")))
        upper = F.min(F.when(F.col("rows") > F.ceil(position), F.col("value")))
        weight = F.max(position % 1).cast("decimal(3,3)")
        return F.struct(
            lower.alias("below"), upper.alias("above"), weight.alias("weight")
        )

    return summarize(
        cumulative_counts,
        [],
        **{
            name: percentile_bounds(name, fraction)
            for name, fraction in fractions.items()
        },
    )


def compare_to_percentile(value: Column, percentile: Column) -> Column:
    """Return -1, 0 or 1 if ``value`` is below, equal to or above a percentile from ``exact_percentiles``."""
    lower = percentile["below"]
    upper = percentile["above"]
    weight = percentile["weight"]
    lower_decimal = cast_for_multiplication(lower)
    exact_difference = (
        cast_for_multiplication(value)
        - lower_decimal
        - (cast_for_multiplication(upper) - lower_decimal) * weight
    )
    return F.coalesce(
        F.signum(exact_difference), F.signum(value - lower - (upper - lower) * weight)
    )


def _assign_range_buckets(df: DataFrame, sort_key: Column) -> DataFrame:
    """Add each row's range bucket: the number of split points below its ``sort_key``. Rows must be distinct.

    The split points come from the rows with the smallest hashes. Unlike Spark's sampled range boundaries, they are
    deterministic across plan branches and retries.
    """
    sample_df = (
        df.select(sort_key.alias("key"), F.xxhash64("*").alias("draw"))
        .orderBy("draw", "key")
        .limit(NUM_SPLIT_POINTS)
    )
    split_points = sample_df.agg(F.sort_array(F.collect_list("key"))).scalar()
    keyed_df = df.withColumns({"_key": sort_key, "_cuts": split_points})
    return keyed_df.select(
        *df.columns,
        count_below(F.col("_key"), F.col("_cuts"), NUM_SPLIT_POINTS).alias(
            _RANGE_BUCKET
        ),
    )


def _compute_running_totals(
    bucketed_df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute running and group totals. Bucket IDs must be non-decreasing when rows are sorted by ``order_by``.

    Each bucket gets a leading offset row that holds the totals of the preceding buckets.
    """
    bucket_keys = [*group_keys, _RANGE_BUCKET]
    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy(_RANGE_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_totals = summarize(
        bucketed_df,
        bucket_keys,
        **{name: F.sum(amount) for name, amount in amounts.items()},
    )
    offset_rows = bucket_totals.select(
        *bucket_keys,
        *[F.sum(name).over(preceding_window).alias(name) for name in amounts],
        *[F.sum(name).over(group_window).alias(f"{name}_overall") for name in amounts],
        F.lit(True).alias(_IS_OFFSET_ROW),
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(
        F.asc_nulls_last(_IS_OFFSET_ROW), *order_by
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        name: F.sum(name).over(running_window)
        for name in [*amounts, *[f"{name}_overall" for name in amounts]]
    }
    rows_with_offsets = union_all([bucketed_df.withColumns(dict(amounts)), offset_rows])
    return (
        rows_with_offsets.withColumns(totals)
        .filter(F.isnull(_IS_OFFSET_ROW))
        .drop(_RANGE_BUCKET, _IS_OFFSET_ROW)
    )

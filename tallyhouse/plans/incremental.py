"""Incrementally update stored tables, one load of an export at a time.

A store first appends a load's new rows to a deduplicated history table, then upserts pending history batches into
its current table. New rows are identified by row key alone, so loads may arrive out of order, be replayed, or come
from several jobs running sequentially. A load with no new rows writes nothing, and an interrupted run is resumable.

A duplicate always lands in the same partition as its original, and a key never changes partition, so a load reads
only the stored partitions that it has rows for.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import (
    PRODUCT_KEY,
    ROW_KEY,
    cost_and_profit,
    keyed_facts,
    parse_rows,
    with_derived_columns,
)
from tallyhouse.operators.frames import filter_dated_rows, null_safe_join, summarize
from tallyhouse.operators.inventory import stock_totals
from tallyhouse.operators.purchasing import ORDER_LINE_KEY, VERSION_PRECEDENCE
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.sales import (
    MONTHLY_PRODUCT_KEY,
    monthly_product_totals,
    sales_totals,
)
from tallyhouse.plans.staging import StagingArea
from tallyhouse.sources.datasets import INVENTORY, PRODUCTS, PURCHASES, SALES, Dataset
from tallyhouse.sources.exports import empty_export, conform_with_arrival
from tallyhouse.sources.stored_tables import (
    BATCH,
    BatchTable,
    KeyedTable,
    rebalance_for_write,
    get_partition_names,
)

# Default load dates on which a new load batch starts.
BATCH_STARTS = (date(2025, 7, 1), date(2026, 1, 1))

# Tables with no date in their key are hash-partitioned by key. The bucket count must not change for an existing store.
BUCKET = "bucket"
NUM_BUCKETS = 32


def load_batch_number(dataset: Dataset, batch_starts: Sequence[date | int]) -> Column:
    """Return each row's batch number: 1 if it arrived before the first of the ascending ``batch_starts``, and so on."""
    boundaries = [
        F.lit(str(start)).cast(dataset.arrival_type) for start in batch_starts
    ]
    return sum(
        (
            F.when(F.col(dataset.arrival) < boundary, 0).otherwise(1)
            for boundary in boundaries
        ),
        F.lit(1),
    )


def split_into_load_batches(
    raw: DataFrame, dataset: Dataset, batch_starts: Sequence[date | int]
) -> list[DataFrame]:
    """Split an export into one DataFrame per ``load_batch_number``, in ascending order.

    Each batch is a simple range filter on the arrival column, which allows predicate pushdown to Parquet or ORC.
    """
    remaining = conform_with_arrival(raw, dataset)
    arrival = F.col(dataset.arrival)
    batches = []
    for start in sorted(batch_starts):
        boundary = F.lit(str(start)).cast(dataset.arrival_type)
        batches.append(remaining.filter(arrival < boundary))
        remaining = remaining.filter((arrival >= boundary) | arrival.isNull())
    return [*batches, remaining]


class HistoryTable:
    """Append-only table of a ``dataset``'s cleaned, deduplicated rows that match the ``ONLY`` predicate.

    ``ONLY`` filters on text and date columns. ``UNUSED`` columns contribute to the row key but are not stored.
    """

    dataset: Dataset
    HISTORY = "history"
    PARTITION = "month"
    ONLY = "true"
    UNUSED: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str):
        schema = self._distinct(empty_export(spark, self.dataset)).schema
        self.history = BatchTable(
            spark, f"{path}/{self.HISTORY}", schema, self.PARTITION
        )

    def apply(self, raw: DataFrame) -> None:
        """Ingest a load of raw rows. Existing rows are never modified."""
        self._record(raw, self._distinct(raw))

    def read(self) -> DataFrame:
        """Read the table as of the last completed load."""
        return self.history.read().drop(ROW_KEY, BATCH, self.dataset.arrival)

    def _distinct(self, raw: DataFrame) -> DataFrame:
        return self._placed(keyed_facts(raw, self.dataset, self.ONLY, self.UNUSED))

    def _placed(self, facts: DataFrame) -> DataFrame:
        """Return ``facts`` with the ``PARTITION`` column."""
        return facts

    def _record(self, raw: DataFrame, rows: DataFrame) -> None:
        """Append any new rows. Skip caching and counting if the load adds a partition, since it must have new rows."""
        incoming = self._placed(
            with_derived_columns(
                parse_rows(raw, self.dataset).filter(self.ONLY), self.dataset
            )
        )
        if batches := self.history.batches():
            affected_partitions = get_partition_names(incoming, self.PARTITION)
            has_new_partition = bool(
                affected_partitions.difference(*map(self.history.partitions, batches))
            )
            rows = rows.join(
                self.history.read(partitions=affected_partitions).select(ROW_KEY),
                ROW_KEY,
                "left_anti",
            )
        else:
            has_new_partition = not incoming.isEmpty()
        try:
            if has_new_partition or rows.persist().count():
                self.history.append(
                    self.history.next_batch(), rebalance_for_write(rows, self.PARTITION)
                )
        finally:
            rows.unpersist()


class IncrementalStore(HistoryTable, ABC):
    """History table plus an incrementally maintained ``current`` table with one row per ``KEY``."""

    CURRENT: str
    CURRENT_PARTITION = "month"
    KEY: Sequence[str]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = self._entries(self.history.read([])).schema
        self.current = KeyedTable(
            spark, f"{path}/{self.CURRENT}", schema, self.KEY, self.CURRENT_PARTITION
        )

    def apply(self, raw: DataFrame) -> None:
        super().apply(raw)
        self._catch_up()

    def read(self) -> DataFrame:
        return self.current.read().drop(BUCKET)

    def _placed(self, facts: DataFrame) -> DataFrame:
        is_bucketed = self.CURRENT_PARTITION == BUCKET
        return (
            facts.withColumn(BUCKET, F.pmod(F.xxhash64(*self.KEY), F.lit(NUM_BUCKETS)))
            if is_bucketed
            else facts
        )

    def _catch_up(self) -> None:
        for batch in self.current.pending(self.history):
            self.current.upsert(batch, self._changes(batch))

    def _with_stored(self, batch: int) -> DataFrame:
        """Union the ``_entries`` of a history batch with the current table's rows for the same keys."""
        rows = self.history.read([batch])
        existing_rows = self.current.read(
            get_partition_names(rows, self.CURRENT_PARTITION)
        )
        matched_rows = null_safe_join(
            existing_rows, rows.select(*self.KEY).distinct(), self.KEY, "left_semi"
        )
        return self._entries(rows).unionByName(matched_rows)

    @abstractmethod
    def _entries(self, rows: DataFrame) -> DataFrame:
        """Transform history rows to the schema of the current table."""

    @abstractmethod
    def _changes(self, batch: int) -> DataFrame:
        """Return the rows to upsert for the keys affected by a history batch."""


class SalesFacts(HistoryTable):
    """Deduplicated sales lines."""

    dataset, HISTORY = SALES, "table"


class LateDeliveries(HistoryTable):
    """One alert per distinct purchase row delivered after its expected delivery date."""

    dataset, HISTORY = PURCHASES, "table"
    ONLY = "actual_deliv_date > expected_deliv_date"

    def read(self) -> DataFrame:
        return super().read().drop(self.PARTITION)

    def _distinct(self, raw: DataFrame) -> DataFrame:
        line_columns = (
            "company",
            "po_number",
            "card_name",
            "item_code",
            "product_line",
            "quantity",
        )
        delay_columns = (
            "expected_deliv_date",
            "actual_deliv_date",
            "delivery_delay_days",
        )
        return (
            super()
            ._distinct(raw)
            .select(*line_columns, *delay_columns, ROW_KEY, self.PARTITION)
        )


class SalesStore(IncrementalStore):
    """Sales fact table plus a monthly summary that tracks each month's first and last ``load_batch_number``.

    ``staging_load`` identifies the load of staged files that a fact came from, or is null if it came from an export.
    """

    dataset, HISTORY, CURRENT, KEY = (
        SALES,
        "fact_sales",
        "monthly_sales_summary",
        ("company", "month"),
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        batch_starts: Sequence[date] = BATCH_STARTS,
    ):
        self._load_batch = load_batch_number(SALES, batch_starts)
        super().__init__(spark, path)
        self.staging = StagingArea(spark, f"{path}/staging")
        self._merged_loads = BatchTable(
            spark, f"{path}/merged_loads", "merged_at timestamp"
        )

    def merge_files(self, files: DataFrame) -> None:
        """Stage new sales files, then merge each staging load that has not been merged yet."""
        self.staging.load(files.filter(F.col("dataset") == SALES.name))
        for load_id in sorted(
            set(self.staging.batches()) - set(self._merged_loads.batches())
        ):
            staged_rows = self.staging.table(SALES, [load_id])
            self._record(staged_rows, self._distinct(staged_rows, load_id))
            self._merged_loads.append(
                load_id, files.sparkSession.sql("SELECT now() AS merged_at")
            )
        self._catch_up()

    def _distinct(self, raw: DataFrame, staging_load: int | None = None) -> DataFrame:
        return (
            super()
            ._distinct(raw)
            .withColumn("staging_load", F.lit(staging_load).cast("bigint"))
        )

    def _entries(self, rows: DataFrame) -> DataFrame:
        return summarize(
            filter_dated_rows(rows),
            self.KEY,
            **sales_totals("quantity_sold", "revenue_idr", "cogs_idr"),
            customer_count=F.count_distinct("cust_name"),
            invoice_line_count=F.count("*"),
            first_batch=F.min(self._load_batch),
            last_batch=F.max(self._load_batch),
        )

    def _changes(self, batch: int) -> DataFrame:
        """Recompute the affected months from their facts, because distinct customer counts are not additive."""
        included_batches = [
            batch_id for batch_id in self.history.batches() if batch_id <= batch
        ]
        return self._entries(
            self.history.read(included_batches, self.history.partitions(batch))
        )


class MonthlyProductStore(IncrementalStore):
    """Sales per company, month and product line. New rows, even late-arriving ones, are added to the stored totals."""

    dataset, CURRENT, KEY = SALES, "table", MONTHLY_PRODUCT_KEY
    ONLY = "inv_date IS NOT NULL"
    UNUSED = (
        "cust_name",
        "parent_code",
        "item_code",
        "item_name",
        "price_usd",
        "price_idr",
    )
    _AMOUNTS = ("quantity", "total_usd", "total_idr", "moving_avg_cost")

    def _distinct(self, raw: DataFrame) -> DataFrame:
        return (
            super()
            ._distinct(raw)
            .select(*self.KEY, *self._AMOUNTS, ROW_KEY, SALES.arrival)
        )

    def _entries(self, rows: DataFrame) -> DataFrame:
        return monthly_product_totals(rows.withColumns(cost_and_profit()))

    def _changes(self, batch: int) -> DataFrame:
        return _sum_by_key(self._with_stored(batch), self.KEY)


class StockStore(IncrementalStore):
    """Latest stock snapshot per item and warehouse. Rows with an earlier movement date never overwrite it."""

    dataset, CURRENT, KEY = INVENTORY, "table", ("company", "item_code", "warehouse")
    CURRENT_PARTITION = BUCKET
    ONLY = "movement_date IS NOT NULL AND item_code IS NOT NULL"
    _DAY = (*KEY, "movement_date", BUCKET)

    def _entries(self, rows: DataFrame) -> DataFrame:
        return summarize(rows, self._DAY, row_count=F.count("*"), **stock_totals())

    def _changes(self, batch: int) -> DataFrame:
        return top_n_per_group(
            _sum_by_key(self._with_stored(batch), self._DAY),
            self.KEY,
            [F.desc("movement_date")],
        )


class ProductStore(IncrementalStore):
    """Product dimension (SCD Type 1). Each new version overwrites all of an item's attributes.

    Deduplicating against the history prevents a replayed old version from reverting a later update.
    """

    dataset, HISTORY, CURRENT, KEY = (
        PRODUCTS,
        "product_versions",
        "dim_product",
        PRODUCT_KEY,
    )
    PARTITION = CURRENT_PARTITION = BUCKET

    def apply_evenly(self, raw: DataFrame, batch_count: int) -> None:
        """Apply a full product master export in arrival order, in batches of roughly equal size."""
        quantiles = [i / batch_count for i in range(batch_count)]
        (batch_starts,) = (
            conform_with_arrival(raw, PRODUCTS)
            .agg(F.percentile_approx(PRODUCTS.arrival, quantiles))
            .first()
        )
        for rows in split_into_load_batches(
            raw, PRODUCTS, batch_starts[1:] if batch_starts else []
        ):
            self.apply(rows)

    def _distinct(self, raw: DataFrame) -> DataFrame:
        return super()._distinct(conform_with_arrival(raw, PRODUCTS))

    def _entries(self, rows: DataFrame) -> DataFrame:
        return _with_version_count(rows.drop(ROW_KEY, BATCH))

    def _changes(self, batch: int) -> DataFrame:
        return _select_current_versions(
            self._with_stored(batch), self.KEY, [PRODUCTS.arrival]
        )


class OrderLineStore(IncrementalStore):
    """Current row and version history per purchase order line. Rows with an incomplete key go to ``review``."""

    dataset, HISTORY, CURRENT, KEY = (
        PURCHASES,
        "purchase_versions",
        "order_lines",
        ORDER_LINE_KEY,
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.review = BatchTable(
            spark, f"{path}/incomplete_keys", self.history.read([]).drop(BATCH).schema
        )

    def _distinct(self, raw: DataFrame) -> DataFrame:
        return super()._distinct(conform_with_arrival(raw, PURCHASES))

    def _catch_up(self) -> None:
        for batch in self.current.pending(self.history):
            self.review.append(
                batch,
                self.history.read([batch]).filter(
                    " OR ".join(f"{k} IS NULL" for k in self.KEY)
                ),
            )
        super()._catch_up()

    def _entries(self, rows: DataFrame) -> DataFrame:
        status = F.when(F.col("is_late_delivery"), "late").when(
            F.col("has_actual_delivery_date"), "delivered"
        )
        columns = (
            *self.KEY,
            *VERSION_PRECEDENCE,
            status.otherwise("open").alias("status"),
            self.PARTITION,
        )
        return _with_version_count(rows.dropna(subset=list(self.KEY)).select(*columns))

    def _changes(self, batch: int) -> DataFrame:
        return _select_current_versions(
            self._with_stored(batch), self.KEY, VERSION_PRECEDENCE
        )


def _sum_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group by ``key`` and sum all other columns, preserving their data types."""
    sums = {
        field.name: F.sum(field.name).cast(field.dataType)
        for field in df.drop(*key).schema
    }
    return summarize(df, key, **sums)


def _with_version_count(versions: DataFrame) -> DataFrame:
    return versions.withColumn("version_count", F.lit(1).cast("bigint"))


def _select_current_versions(
    versions: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the highest version of each key, ordered by ``precedence``, with the key's total version count."""
    other_columns = versions.drop(*key, *precedence, "version_count").columns
    current_version = F.max(F.struct(*precedence, *other_columns))
    merged = summarize(
        versions, key, winner=current_version, version_count=F.sum("version_count")
    )
    return merged.select(*key, "winner.*", "version_count")

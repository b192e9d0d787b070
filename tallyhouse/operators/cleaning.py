"""Turn raw exports into typed fact tables and the product dimension.

Exports overlap, so rows can arrive more than once. Two rows are *duplicates* if their parsed text and date
values and their raw numeric strings are equal. Only duplicates are removed: returns, undated rows and rows
that merely share a business key are all kept.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import cells
from tallyhouse.functions.aging import bucket_from_days, bucket_from_label
from tallyhouse.functions.hierarchy import hierarchy_columns
from tallyhouse.functions.measures import null_as_false, or_zero, safe_divide
from tallyhouse.functions.months import month_start
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.datasets import (
    AP,
    AR,
    INVENTORY,
    PAYMENTS,
    PRODUCTS,
    PURCHASES,
    SALES,
    Dataset,
    ColumnKind,
)
from tallyhouse.sources.exports import ExportSchemaError, conform

ROW_KEY = "row_key"
PRODUCT_KEY = ("company", "item_code")

_CELL_PARSERS = {
    ColumnKind.TEXT: cells.text,
    ColumnKind.DATE: cells.date,
    ColumnKind.NUMBER: cells.number,
    ColumnKind.WHOLE_NUMBER: cells.whole_number,
}


def clean(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse and deduplicate one export, and add its derived columns.

    Duplicates are combined map-side before the single shuffle, which is keyed on the whole row, so neither
    a large customer nor a heavily duplicated row causes skew.
    """
    if dataset is PRODUCTS:
        return _latest_products(raw_df)
    return build_facts(
        normalize_rows(raw_df, dataset).select(*dataset.cells).distinct(), dataset
    )


def clean_all(exports: Mapping[Dataset, DataFrame]) -> dict[Dataset, DataFrame]:
    """Return the cleaned table for each export."""
    return {dataset: clean(raw_df, dataset) for dataset, raw_df in exports.items()}


def parse_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse all columns of an export without deduplicating it."""
    return conform(raw_df, dataset).withColumns(_parse_columns(dataset, *ColumnKind))


def normalize_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Normalize an export for deduplication: parse text and dates, but keep numbers as raw strings."""
    numeric_columns = dataset.columns_of(ColumnKind.NUMBER, ColumnKind.WHOLE_NUMBER)
    raw_numbers = {name: F.expr(f"coalesce({name}, '')") for name in numeric_columns}
    return conform(raw_df, dataset).withColumns(
        _parse_columns(dataset, ColumnKind.TEXT, ColumnKind.DATE) | raw_numbers
    )


def row_key(dataset: Dataset) -> Column:
    """Return the SHA-256 of a normalized row, used as the deduplication key in stored tables and streams.

    Each value is length-prefixed, so different rows never produce the same hash input.
    """
    values = [f"coalesce(string({name}), '')" for name in dataset.cells]
    parts = ", ".join(f"string(octet_length({value})), {value}" for value in values)
    return F.expr(f"unhex(sha2(concat_ws(':', {parts}), 256))")


def keyed_facts(
    raw_df: DataFrame,
    dataset: Dataset,
    predicate: str = "true",
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Return the cleaned rows matching ``predicate``, with their ``row_key`` and earliest arrival, if known.

    ``predicate`` filters on text and date columns. Joining on the key needs no further shuffle. Columns in ``exclude``
    still contribute to the key, but are not shuffled or returned; no derived column may depend on them.
    """
    rows = normalize_rows(raw_df, dataset).filter(predicate)
    arrival = (
        F.col(dataset.arrival)
        if dataset.arrival in rows.columns
        else F.lit(None).cast(dataset.arrival_type)
    )
    selected_columns = [name for name in dataset.cells if name not in exclude]
    deduplicated_df = rows.groupBy(row_key(dataset).alias(ROW_KEY)).agg(
        F.first(F.struct(*selected_columns)).alias("cells"),
        F.min(arrival).alias(dataset.arrival),
    )
    facts = build_facts(
        deduplicated_df.select("cells.*", ROW_KEY, dataset.arrival), dataset
    )
    return facts.selectExpr(f"* EXCEPT ({dataset.arrival})", dataset.arrival)


def deduplicate_by_first_arrival(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Deduplicate an export, keeping the earliest arrival of each distinct row."""
    rows = normalize_rows(raw_df, dataset)
    if dataset.arrival not in rows.columns:
        raise ExportSchemaError(
            f"{dataset.export} lacks {dataset.arrival}, which orders its versions"
        )
    deduplicated_df = rows.groupBy(*dataset.cells).agg(
        F.min(dataset.arrival).alias(dataset.arrival)
    )
    return build_facts(deduplicated_df, dataset)


def build_facts(normalized_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the numeric columns of normalized rows and add the derived columns."""
    return with_derived_columns(with_parsed_numbers(normalized_df, dataset), dataset)


def with_parsed_numbers(normalized_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the dataset's numeric columns that are present in ``normalized_df``."""
    parsed = _parse_columns(dataset, ColumnKind.NUMBER, ColumnKind.WHOLE_NUMBER)
    return normalized_df.withColumns(
        {name: parsed[name] for name in normalized_df.columns if name in parsed}
    )


def with_derived_columns(parsed_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the dataset's hierarchy, month, measure and flag columns to parsed rows."""
    return parsed_df.withColumns(_DERIVED_COLUMNS[dataset]())


def cost_and_profit() -> dict[str, Column]:
    """Return the ``cogs_idr`` and ``gross_profit_idr`` expressions for sales lines with parsed numeric columns."""
    cost = F.col("quantity") * F.col("moving_avg_cost")
    return {"cogs_idr": cost, "gross_profit_idr": F.col("total_idr") - cost}


def _parse_columns(dataset: Dataset, *kinds: ColumnKind) -> dict[str, Column]:
    return {
        name: _CELL_PARSERS[dataset.cells[name]](name)
        for name in dataset.columns_of(*kinds)
    }


def _latest_products(raw_df: DataFrame) -> DataFrame:
    """Return the latest version of each item. A redelivered old version does not override a newer one."""
    versions = deduplicate_by_first_arrival(raw_df, PRODUCTS)
    return top_n_per_group(versions, PRODUCT_KEY, [F.desc(PRODUCTS.arrival)]).drop(
        PRODUCTS.arrival
    )


def _sales_columns() -> dict[str, Column]:
    amounts = cost_and_profit()
    return {
        **hierarchy_columns(SALES.item_group),
        "month": month_start("inv_date"),
        **amounts,
        "gross_margin_pct": safe_divide(amounts["gross_profit_idr"], "total_idr"),
    }


def _purchase_columns() -> dict[str, Column]:
    delay = F.datediff("actual_deliv_date", "expected_deliv_date")
    return {
        **hierarchy_columns(PURCHASES.item_group),
        "month": month_start("doc_date"),
        "purchase_lead_time_days": F.datediff("actual_deliv_date", "doc_date"),
        "delivery_delay_days": delay,
        "has_actual_delivery_date": F.isnotnull("actual_deliv_date"),
        "is_late_delivery": null_as_false(delay > 0),
    }


def _inventory_columns() -> dict[str, Column]:
    quantity = F.col("on_hand_qty")
    value = quantity * F.col("map_cost")
    return {
        **hierarchy_columns(INVENTORY.item_group),
        "month": month_start("movement_date"),
        "inventory_value_idr": value,
        "is_negative_inventory": null_as_false(quantity < 0),
        "is_zero_inventory": or_zero(quantity) == 0,
        "is_negative_value": null_as_false(value < 0),
    }


def _ledger_columns() -> dict[str, Column]:
    """Return the derived AR/AP columns.

    The aging bucket comes from ``days_overdue``, falling back to the source label. A row with null
    ``days_overdue`` is never overdue.
    """
    days = F.col("days_overdue")
    label = F.col("aging_bucket")
    balance = F.col("outstanding")
    is_overdue = null_as_false(days > 0)
    return {
        "aging_bucket": F.coalesce(bucket_from_days(days), bucket_from_label(label)),
        "source_aging_bucket": label,
        "is_overdue": is_overdue,
        "aging_status": F.when(is_overdue, "Overdue").otherwise("Current/Future"),
        "current_or_future_amount": F.when(is_overdue, 0).otherwise(balance),
        "overdue_amount": F.when(is_overdue, balance).otherwise(0),
        "invoice_month": month_start("inv_date"),
        "due_month": month_start("inv_due_date"),
    }


def _product_columns() -> dict[str, Column]:
    return hierarchy_columns(PRODUCTS.item_group)


_DERIVED_COLUMNS: dict[Dataset, Callable[[], dict[str, Column]]] = {
    SALES: _sales_columns,
    PURCHASES: _purchase_columns,
    INVENTORY: _inventory_columns,
    AR: _ledger_columns,
    AP: _ledger_columns,
    PRODUCTS: _product_columns,
    PAYMENTS: dict,
}

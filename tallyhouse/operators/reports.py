"""Registry of the standard reports, with their source datasets and export sort order."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aging import bucket_order
from tallyhouse.operators import (
    forecast,
    inventory,
    ledgers,
    purchasing,
    quality,
    sales,
    working_capital,
)
from tallyhouse.sources.datasets import (
    AP,
    AR,
    DATASETS,
    INVENTORY,
    PURCHASES,
    SALES,
    Dataset,
)


@dataclass(frozen=True)
class Report:
    """A report definition.

    ``operator`` takes the cleaned tables of ``sources``. A ``-`` prefix in ``order`` sorts that column descending.
    """

    operator: Callable[..., DataFrame]
    sources: tuple[Dataset, ...]
    order: tuple[str, ...] = ()

    def build(self, tables: Mapping[Dataset, DataFrame]) -> DataFrame:
        """Build the unsorted report from the given cleaned tables."""
        return self.operator(*[tables[dataset] for dataset in self.sources])

    def in_export_order(self, report: DataFrame) -> DataFrame:
        """Sort the built report for export, with nulls last."""
        return report.orderBy(*map(_sort_key, self.order)) if self.order else report


def _sort_key(entry: str) -> Column:
    if entry == "bucket_order":
        return bucket_order(F.col("aging_bucket"))
    return (
        F.desc_nulls_last(entry[1:])
        if entry.startswith("-")
        else F.asc_nulls_last(entry)
    )


def _quality_report(*tables: DataFrame) -> DataFrame:
    return quality.quality_report(dict(zip(DATASETS, tables)))


# Each sort order ends with the report's remaining key columns as tiebreakers, so the output order is deterministic.
REPORTS = {
    "monthly_product_sales": Report(
        sales.monthly_product_sales,
        (SALES,),
        ("company", "month", "product_line", "product_family"),
    ),
    "monthly_sales_summary": Report(
        sales.monthly_sales_summary, (SALES,), ("company", "month")
    ),
    "product_line_performance": Report(
        sales.product_line_performance,
        (SALES,),
        ("company", "revenue_rank", "product_line", "product_family"),
    ),
    "customer_performance": Report(
        sales.customer_performance, (SALES,), ("company", "-revenue_idr", "cust_name")
    ),
    "purchase_supplier_product": Report(
        purchasing.supplier_product_summary,
        (PURCHASES,),
        (
            "company",
            "-late_delivery_count",
            "-purchase_quantity",
            "card_name",
            "product_family",
            "product_line",
        ),
    ),
    "purchase_price_trend": Report(
        purchasing.price_trend,
        (PURCHASES,),
        ("company", "product_line", "month", "product_family"),
    ),
    "late_delivery_categories": Report(
        purchasing.late_delivery_categories,
        (PURCHASES,),
        (
            "company",
            "-late_delivery_count",
            "-avg_delay_days",
            "card_name",
            "product_family",
            "product_line",
        ),
    ),
    "monthly_inventory_summary": Report(
        inventory.monthly_inventory_summary,
        (INVENTORY,),
        ("company", "month", "product_line", "warehouse", "product_family"),
    ),
    "ar_aging_summary": Report(
        partial(ledgers.aging_summary, label="AR"),
        (AR,),
        ("bucket_order", "company", "aging_bucket"),
    ),
    "ap_aging_summary": Report(
        partial(ledgers.aging_summary, label="AP"),
        (AP,),
        ("bucket_order", "company", "aging_bucket"),
    ),
    "top_customers_overdue_ar": Report(
        partial(ledgers.overdue_counterparties, role="customer"),
        (AR,),
        ("company", "-overdue_amount", "customer"),
    ),
    "top_suppliers_overdue_ap": Report(
        partial(ledgers.overdue_counterparties, role="supplier"),
        (AP,),
        ("company", "-overdue_amount", "supplier"),
    ),
    "working_capital_kpis": Report(
        working_capital.group_indicators, (SALES, INVENTORY, AR, AP)
    ),
    "forecast_results": Report(
        forecast.forecast_top_lines,
        (SALES,),
        ("company", "product_line", "forecast_month"),
    ),
    "data_quality_report": Report(
        _quality_report, DATASETS, ("status", "table_name", "check_name")
    ),
}

# The published reports, plus two that are available only as SQL views or on request.
NAMED_REPORTS = REPORTS | {
    "fact_sales": Report(lambda df: df, (SALES,)),
    "inventory_value_by_product_line": Report(
        inventory.value_by_product_line,
        (INVENTORY,),
        ("-inventory_value_idr", "product_line"),
    ),
}


def build_reports(
    tables: Mapping[Dataset, DataFrame], names: Iterable[str] = tuple(REPORTS)
) -> dict[str, DataFrame]:
    """Build the named reports (all by default) from the given cleaned tables. The DataFrames are evaluated lazily."""
    return {name: REPORTS[name].build(tables) for name in names}

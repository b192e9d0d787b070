"""Cross-table consistency checks: facts against the product master, and reports against their source facts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.cleaning import PRODUCT_KEY
from tallyhouse.operators.frames import (
    null_safe_join,
    full_outer_join_all,
    summarize,
    union_all,
)
from tallyhouse.operators.reports import REPORTS
from tallyhouse.sources.datasets import AP, AR, INVENTORY, PURCHASES, SALES, Dataset

# The measure used to reconcile each fact table with its reports, as (fact column, report column).
RECONCILED_MEASURES = {
    SALES: ("total_idr", "revenue_idr"),
    PURCHASES: ("quantity", "purchase_quantity"),
    INVENTORY: ("inventory_value_idr", "inventory_value_idr"),
    AR: ("outstanding", "outstanding"),
    AP: ("outstanding", "outstanding"),
}

# Complete reports cover every row of their fact table; monthly reports exclude rows with a null month.
COMPLETE_REPORTS = (
    "product_line_performance",
    "customer_performance",
    "purchase_supplier_product",
    "ar_aging_summary",
    "ap_aging_summary",
)
MONTHLY_REPORTS = (
    "monthly_sales_summary",
    "monthly_product_sales",
    "purchase_price_trend",
    "monthly_inventory_summary",
)

# Relative tolerance. Reports read back from files contain doubles, whose sums have floating-point error.
BALANCE_TOLERANCE = 1e-12


def master_coverage(
    facts: Mapping[Dataset, DataFrame], products: DataFrame
) -> DataFrame:
    """Check referential integrity against the product master, per table and company.

    Counts rows with a null key, an unknown item, a conflicting hierarchy or a match. Facts are pre-aggregated
    by item and hierarchy so that high-volume items do not skew the join.
    """
    hierarchy = F.struct("product_family", "product_line")
    item_counts = union_all(
        summarize(
            fact_df, [*PRODUCT_KEY, "product_family", "product_line"], rows=F.count("*")
        ).withColumn("table_name", F.lit(dataset.table))
        for dataset, fact_df in facts.items()
    )
    master = products.select(*PRODUCT_KEY, hierarchy.alias("listed_as"))
    match_status = (
        F.when(F.isnull("company") | F.isnull("item_code"), "unkeyed")
        .when(F.isnull("listed_as"), "unlisted")
        .when(F.col("listed_as") != hierarchy, "conflicting")
        .otherwise("matching")
    )
    return summarize(
        null_safe_join(item_counts, master, PRODUCT_KEY, "left").withColumn(
            "standing", match_status
        ),
        ["table_name", "company"],
        record_count=sum_or_zero("rows"),
        **{
            f"{status}_rows": sum_or_zero(
                F.when(F.col("standing") == status, F.col("rows"))
            )
            for status in ("unkeyed", "unlisted", "conflicting", "matching")
        },
        unlisted_items=F.count_distinct(
            F.when(F.col("standing") == "unlisted", F.col("item_code"))
        ),
    )


def reconcile_totals(
    facts: Mapping[Dataset, DataFrame], reports: Mapping[str, DataFrame]
) -> DataFrame:
    """Check that each report's total, plus any undated rows it excludes, equals its fact table's total.

    ``reports`` may contain any of the complete and monthly reports, freshly built or read back from files.
    """
    sources = {name: REPORTS[name].sources[0] for name in reports}
    totals = [
        summarize(
            reports[name],
            [],
            report_name=F.lit(name),
            report_total=sum_or_zero(RECONCILED_MEASURES[source][1]),
        )
        for name, source in sources.items()
    ]
    for dataset in dict.fromkeys(sources.values()):
        report_names = [name for name, source in sources.items() if source is dataset]
        totals.append(
            _fact_totals(facts[dataset], RECONCILED_MEASURES[dataset][0], report_names)
        )
    abs_diff = F.abs(
        F.col("report_total") + F.col("undated_total") - F.col("fact_total")
    )
    tolerance = BALANCE_TOLERANCE * F.greatest(
        F.abs("fact_total"), F.abs("report_total"), F.lit(1)
    )
    return full_outer_join_all(totals, ["report_name"]).withColumn(
        "is_balanced", abs_diff <= tolerance
    )


def _fact_totals(
    fact_df: DataFrame, measure: str, report_names: list[str]
) -> DataFrame:
    """Compute the control totals for all of a fact table's reports in a single scan."""
    is_undated = F.isnull("month") if "month" in fact_df.columns else F.lit(False)
    undated_total = sum_or_zero(F.when(is_undated, F.col(measure)))
    is_monthly = F.col("report_name").isin(*MONTHLY_REPORTS)
    return (
        summarize(
            fact_df, [], fact_total=sum_or_zero(measure), undated_total=undated_total
        )
        .withColumn("report_name", F.explode(F.lit(report_names)))
        .withColumn(
            "undated_total", F.when(is_monthly, F.col("undated_total")).otherwise(0)
        )
    )

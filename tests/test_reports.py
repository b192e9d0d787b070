"""Test report business rules on inputs small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import (
    consistency,
    inventory,
    ledgers,
    purchasing,
    quality,
    sales,
    supply,
)
from tallyhouse.operators.reports import build_reports
from tallyhouse.operators.working_capital import company_indicators, group_indicators
from tallyhouse.sources.datasets import AP, AR, INVENTORY, PURCHASES, SALES
from tests.building import facts, values


def test_ties_and_zero_checks_use_exact_decimals(spark):
    amounts = {
        "split": ["0.1", "0.2"],
        "whole": ["0.3"],
        "cancelled": ["0.1", "0.2", "-0.3"],
    }
    rows = [
        {"parent_name": line, "quantity": x, "total_idr": x}
        for line, xs in amounts.items()
        for x in xs
    ]
    report_df = sales.product_line_performance(facts(spark, SALES, *rows))
    assert values(
        report_df,
        "product_line",
        "revenue_rank",
        "quantity_rank",
        "avg_selling_price_idr",
    ) == [
        ("cancelled", 2, 2, None),
        ("split", 1, 1, 1),
        ("whole", 1, 1, 1),
    ]


def test_profit_includes_only_lines_with_total_and_cost(spark):
    rows = [
        {
            "inv_date": "2025-03-01",
            "total_idr": 100,
            "quantity": 2,
            "moving_avg_cost": 30,
        },
        {"inv_date": "2025-03-31", "total_idr": 100, "cust_name": "B"},
        {"total_idr": 999},
    ]
    summary_df = sales.monthly_sales_summary(facts(spark, SALES, *rows))
    assert values(summary_df) == [
        (None, date(2025, 3, 1), 2, 0, 200, 60, 40, 1, 1, 2, 100, 0.2)
    ]


def test_rollup_distinguishes_null_company_from_grand_total(spark):
    rows = [
        {"company": "A", "total_idr": 30, "cust_name": "X"},
        {"total_idr": 10, "cust_name": "X"},
    ]
    rollup_df = sales.product_family_rollup(facts(spark, SALES, *rows)).filter(
        "product_family IS NULL"
    )
    assert values(rollup_df, "grain", "company", "customer_count", "revenue_share") == [
        ("company", "A", 1, 0.75),
        ("company", None, 1, 0.25),
        ("total", None, 1, 1),
    ]


def test_inventory_thresholds_use_latest_month_across_companies(spark):
    # The six rows in the latest month give thresholds of exactly 500 for value and 2 for quantity.
    latest = {
        "a": (10, 1),
        "b": (10, 2),
        "c": (10, 3),
        "d": (1, 40),
        "e": (2, 250),
        "f": (100, 6),
    }
    earlier = {"g": (1, 500), "h": (1, "499.9999")}
    rows = [
        {
            "company": company,
            "movement_date": day,
            "on_hand_qty": quantity,
            "map_cost": cost,
        }
        for day, stock in (("2025-12-31", latest), ("2025-11-30", earlier))
        for company, (quantity, cost) in stock.items()
    ]
    summary_df = inventory.monthly_inventory_summary(facts(spark, INVENTORY, *rows))
    assert values(
        summary_df.filter("is_high_value_inventory"),
        "company",
        "is_slow_moving_indicator",
    ) == [
        ("e", True),
        ("f", False),
        ("g", False),
    ]


def test_warehouse_value_change_is_null_after_missing_month(spark):
    days = ["2024-12-31", "2025-01-31", "2025-03-31"]
    rows = [
        {"movement_date": day, "on_hand_qty": 3**i, "map_cost": 1}
        for i, day in enumerate(days)
    ]
    trend_df = inventory.warehouse_trend(facts(spark, INVENTORY, *rows))
    assert values(trend_df, "inventory_value_idr", "value_change_idr") == [
        (1, None),
        (3, 2),
        (9, None),
    ]


def test_late_delivery_streak_spans_year_boundary_and_ends_at_missing_month(spark):
    late = {"expected_deliv_date": "2025-06-01", "actual_deliv_date": "2025-06-03"}
    rows = [
        late | {"doc_date": day}
        for day in ("2024-12-05", "2025-01-05", "2025-01-06", "2025-03-05")
    ]
    streaks_df = purchasing.late_delivery_streaks(facts(spark, PURCHASES, *rows))
    assert values(streaks_df) == [
        (None, None, "Unknown", date(2024, 12, 1), date(2025, 1, 1), 2, 3, 2)
    ]


def test_margin_uses_latest_purchase_price_as_of_sale_date(spark):
    item = {"company": "A", "item_code": "X"}
    prices = [
        ("2025-02-10", 2),
        ("2025-02-10", 4),
        ("2025-03-01", -1),
        ("2025-04-11", 100),
    ]
    purchases = [item | {"doc_date": day, "price_usd": price} for day, price in prices]
    purchases.append({"company": "A", "doc_date": "2025-01-01", "price_usd": 7})
    lines = [
        item | {"inv_date": f"2025-0{month}-10", "quantity": 2, "total_usd": 10}
        for month in (1, 2, 4)
    ]
    lines.append(lines[-1] | {"item_code": None})
    margins_df = supply.margin_at_last_purchase_price(
        facts(spark, SALES, *lines), facts(spark, PURCHASES, *purchases)
    )
    assert values(margins_df.drop("company")) == [
        (date(2025, 1, 1), 1, 0, 0, 0, None),
        (date(2025, 2, 1), 1, 1, 10, 6, 0.4),
        (date(2025, 4, 1), 2, 1, 10, 6, 0.4),
    ]


def test_document_count_deduplicates_instalments_and_excludes_settled_rows(spark):
    rows = [
        {"inv_number": "1", "card_name": "X", "days_overdue": 5, "outstanding": 10},
        {"inv_number": "1 ", "card_name": "X", "days_overdue": 9.5, "outstanding": 20},
        {"inv_number": "2", "card_name": "Y", "days_overdue": 20, "outstanding": -4},
    ]
    ledger_df = facts(spark, AR, *rows)
    assert values(ledgers.aging_summary(ledger_df, "AR")) == [
        (None, "1-30", 26, 26, 0, 1, 1, 3, "AR")
    ]
    assert values(ledgers.overdue_counterparties(ledger_df, "customer")) == [
        (None, "X", 30, 30, 9.5, 1)
    ]


def test_working_capital(spark):
    sale = {"company": "A", "total_idr": 100, "quantity": 1, "moving_avg_cost": 25}
    stock = {"company": "A", "map_cost": 1}
    tables = [
        facts(
            spark,
            SALES,
            sale | {"inv_date": "2025-01-01"},
            sale | {"inv_date": "2025-01-10"},
        ),
        facts(
            spark,
            INVENTORY,
            stock | {"movement_date": "2025-01-31", "on_hand_qty": 30},
            stock | {"movement_date": "2025-05-31"},
            stock | {"on_hand_qty": 999},
        ),
        facts(spark, AR, {"company": "A", "outstanding": 40}),
        facts(spark, AP, {"outstanding": 5}),
    ]
    kpi_columns = [
        "period_days",
        "dso_days",
        "dpo_days",
        "dio_days",
        "cash_conversion_cycle_days",
    ]
    assert values(group_indicators(*tables), *kpi_columns) == [(10, 2, 1, 3, 4)]
    assert values(company_indicators(*tables), "company", *kpi_columns) == [
        ("A", 10, 2, 0, 3, 5),
        (None, 365, None, None, None, None),
    ]


def test_reconciliation_fails_for_report_with_missing_rows(spark):
    rows = [
        {"company": "A", "inv_date": "2025-01-01", "total_idr": 5},
        {"company": "B", "total_idr": 7},
    ]
    tables = {SALES: facts(spark, SALES, *rows)}
    reports = build_reports(tables, ["monthly_sales_summary", "customer_performance"])
    reports["customer_performance"] = reports["customer_performance"].filter(
        "company = 'A'"
    )
    assert values(consistency.reconcile_totals(tables, reports)) == [
        ("customer_performance", 5, 12, 0, False),
        ("monthly_sales_summary", 5, 12, 7, True),
    ]


def test_high_severity_violation_reports_fail_status(spark):
    def build_bulk_order_checks(dataset, table):
        return [
            quality.Check(
                "bulk",
                F.col("quantity") > 100,
                "{count} lines can't be right",
                severity="high",
            )
        ]

    tables = {
        SALES: facts(
            spark, SALES, {"quantity": 500}, {"quantity": 5}, {}, {"quantity": 6}
        )
    }
    assert values(quality.run_row_checks(tables, [build_bulk_order_checks])) == [
        ("fact_sales", "bulk", "high", "FAIL", 4, 1, 0.25, "1 lines can't be right")
    ]


@pytest.mark.parametrize(
    ("columns", "finding"),
    [
        (["company", "doc_total"], ("medium", 2, 2, "Duplicate rows on keys: company")),
        (["doc_total"], ("low", 2, 0, "The table has none of its key columns.")),
    ],
)
def test_duplicate_key_check_uses_available_key_columns(spark, columns, finding):
    ar_df = facts(spark, AR, {"inv_number": 1}, {"inv_number": 2}).select(*columns)
    report_df = quality.run_duplicate_key_checks({AR: ar_df})
    assert values(
        report_df, "severity", "records_checked", "issue_count", "details"
    ) == [finding]


def test_empty_suite_returns_placeholder_pass_row(spark):
    report_df = quality.run_row_checks({SALES: facts(spark, SALES, {})}, rules=[])
    assert values(report_df, "table_name", "check_name", "severity", "status") == [
        ("all_tables", "validation_suite", "low", "PASS")
    ]

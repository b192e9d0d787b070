"""Compare full report outputs with hand-calculated results. Each case has a null key and a tie or a boundary value."""

from datetime import date

from tallyhouse.operators import (
    inventory,
    ledgers,
    payments,
    purchasing,
    quality,
    sales,
    supply,
)
from tallyhouse.operators.cleaning import deduplicate_by_first_arrival
from tallyhouse.operators.profit_bridge import gross_profit_bridge
from tallyhouse.operators.working_capital import customer_credit_exposure
from tallyhouse.queries.finance import payment_reconciliation
from tallyhouse.sources.datasets import (
    AP,
    AR,
    INVENTORY,
    PAYMENTS,
    PRODUCTS,
    PURCHASES,
    SALES,
)
from tests.building import write_export_file, export, facts, values

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in (1, 2, 3, 4))
JAN_END = date(2025, 1, 31)
FEB_END = date(2025, 2, 28)
MAR_END = date(2025, 3, 31)


def rows(table_text):
    """Parse a whitespace-delimited table with a header into dicts. A dot is null; MM-DD dates default to 2025."""
    header, *lines = (line.split() for line in table_text.strip().splitlines())

    def parse_value(column, text):
        return (
            None
            if text == "."
            else f"2025-{text}" if "date" in column and len(text) == 5 else text
        )

    return [
        {
            column: parse_value(column, text)
            for column, text in zip(header, line, strict=True)
        }
        for line in lines
    ]


SALES_ROWS = rows("""
    company inv_date cust_name parent_name quantity total_usd total_idr moving_avg_cost
    A       01-01    X         Oil         4        1         100       10
    A       01-01    X         Oil         4        1         100       10
    A       01-31    X         Oil         -2       .         -20       .
    A       03-01    Y         Oil         7        2         0         1
    .       01-15    X         oil         0        .         80        5
    .       TBA      .         Gum         1        .         -5        .
""")
PURCHASE_ROWS = rows("""
    company card_name parent_name doc_date expected_deliv_date actual_deliv_date quantity price_usd
    A       S         Oil         01-01    01-10               01-10             10       2
    A       S         Oil         01-31    02-01               02-02             1        5
    A       S         Oil         .        02-01               02-05             -3       .
    A       S         Oil         04-01    .                   03-27             .        2
    .       .         Oil         02-01    02-02               02-03             .        .
    .       T         Gum         02-01    02-02               .                 2        -1
""")
INVENTORY_ROWS = rows("""
    company movement_date parent_name warehouse on_hand_qty map_cost
    A       01-31         Oil         W         3           20
    A       03-01         Oil         W         6           5
    .       03-31         Oil         W         5           6
    A       03-31         Gum         .         60          1
    A       03-15         Tar         .         -1          .
    A       .             Tar         W         99          99
""")
RECEIVABLE_ROWS = rows("""
    company card_name inv_due_date days_overdue aging_bucket outstanding
    A       Y         01-31        30           1to30        30
    A       X         02-01        30.5         1-30         30
    A       X         02-28        0            .            -10
    A       .         .            90           61-90        5
    .       Z         03-01        .            Disputed     7
    A       Z         04-01        91           >90          0
""")
PAYABLE_ROWS = rows("""
    company card_name inv_due_date days_overdue aging_bucket outstanding
    A       S         01-01        1            Current      40
    .       U         03-31        0            Current      2
""")


def both_ledgers(spark, receivable=RECEIVABLE_ROWS, payable=PAYABLE_ROWS):
    return ledgers.union_ledgers(
        facts(spark, AR, *receivable), facts(spark, AP, *payable)
    )


def test_monthly_product_sales(spark):
    assert values(sales.monthly_product_sales(facts(spark, SALES, *SALES_ROWS))) == [
        ("A", JAN, "Unknown", "Oil", 2, 1, 80, 40, 60, 2, 40, 0.75),
        ("A", MAR, "Unknown", "Oil", 7, 2, 0, 7, -7, 1, 0, None),
        (None, JAN, "Unknown", "oil", 0, 0, 80, 0, 80, 1, None, 1),
    ]


def test_monthly_revenue_trend(spark):
    assert values(sales.monthly_revenue_trend(facts(spark, SALES, *SALES_ROWS))) == [
        (JAN, 160),
        (MAR, 0),
    ]


def test_top_product_lines(spark):
    sales_df = facts(spark, SALES, *SALES_ROWS)
    assert values(sales.top_product_lines(sales_df)) == [
        (1, "Oil", 80),
        (2, "oil", 80),
        (3, "Gum", -5),
    ]
    assert values(sales.top_product_lines(sales_df, 1)) == [(1, "Oil", 80)]


def test_returns_summary(spark):
    assert values(sales.returns_summary(facts(spark, SALES, *SALES_ROWS))) == [
        ("A", "Oil", 3, 1, 100, 20, 80, 0.2),
        (None, "Gum", 1, 1, 0, 5, -5, None),
        (None, "oil", 1, 0, 80, 0, 80, 0),
    ]


def test_gross_profit_bridge(spark):
    sales_rows = rows("""
        parent_name item_code inv_date   quantity total_idr moving_avg_cost
        Oil         kept      2023-12-31 10       100       6
        Oil         kept      2024-01-01 15       180       7
        Oil         .         2023-06-01 1        9         4
        Oil         returned  2023-06-01 2        10        1
        Oil         returned  2024-06-01 0        -3        1
        Gum         new       2025-01-01 1        20        5
        Gum         costless  2026-01-01 1        20        .
    """)
    assert values(gross_profit_bridge(facts(spark, SALES, *sales_rows))) == [
        (None, "Gum", 2025, 0, 15, 0, 0, 0, 15),
        (None, "Oil", 2024, 53, 72, 20, 30, -15, -16),
        (None, "Oil", 2025, 72, 0, 0, 0, 0, -72),
    ]


def test_supplier_product_summary(spark):
    assert values(
        purchasing.supplier_product_summary(facts(spark, PURCHASES, *PURCHASE_ROWS))
    ) == [
        ("A", "S", "Unknown", "Oil", 8, 3, 4, 4, 2, 5 / 3, 2),
        (None, "T", "Unknown", "Gum", 2, -1, 1, 0, None, None, 0),
        (None, None, "Unknown", "Oil", 0, None, 1, 1, 2, 1, 1),
    ]


def test_price_trend(spark):
    assert values(purchasing.price_trend(facts(spark, PURCHASES, *PURCHASE_ROWS))) == [
        ("A", JAN, "Unknown", "Oil", 11, 3.5, 2),
        ("A", APR, "Unknown", "Oil", 0, 2, 1),
        (None, FEB, "Unknown", "Gum", 2, -1, 1),
        (None, FEB, "Unknown", "Oil", 0, None, 1),
    ]


def test_late_delivery_categories(spark):
    assert values(
        purchasing.late_delivery_categories(facts(spark, PURCHASES, *PURCHASE_ROWS))
    ) == [
        ("A", "S", "Unknown", "Oil", 2, 2.5, 4),
        (None, None, "Unknown", "Oil", 1, 1, 1),
    ]


def test_supplier_scorecard(spark):
    assert values(
        purchasing.supplier_scorecard(
            facts(spark, PURCHASES, *PURCHASE_ROWS), facts(spark, AP, *PAYABLE_ROWS)
        )
    ) == [
        ("A", "S", 4, 25, 2, 2 / 3, 2, 40, 40),
        (None, "T", 1, -2, 0, None, None, 0, 0),
        (None, "U", 0, 0, 0, None, None, 2, 0),
    ]


def test_open_order_backlog(spark):
    order_versions = rows("""
        company po_number item_code doc_date expected_deliv_date actual_deliv_date quantity price_usd
        A       1         I         01-31    01-31               .                 9        9
        A       1         I         01-31    01-31               03-31             2        5
        A       2         I         02-01    02-27               04-01             -1       3
        A       3         I         03-31    .                   .                 .        1
        A       4         I         01-05    01-01               01-31             1        1
        A       .         I         01-05    01-01               .                 1        1
    """)
    backlog_df = purchasing.open_order_backlog(
        deduplicate_by_first_arrival(
            export(spark, PURCHASES, *order_versions), PURCHASES
        ),
        APR,
    )
    assert values(backlog_df) == [
        ("A", None, JAN_END, 1, 0, 10, 0, None),
        ("A", None, FEB_END, 2, 2, 7, 7, 28),
        ("A", None, MAR_END, 2, 1, -3, -3, 32),
    ]


def test_stock_value_by_line_and_top_lines(spark):
    inventory_df = facts(spark, INVENTORY, *INVENTORY_ROWS)
    assert values(inventory.value_by_product_line(inventory_df)) == [
        ("Gum", 60),
        ("Oil", 60),
        ("Tar", 0),
    ]
    assert values(inventory.top_inventory_lines(inventory_df, 2)) == [
        (1, "Gum", 60),
        (2, "Oil", 60),
    ]


def test_largest_positions(spark):
    assert values(
        inventory.largest_positions(facts(spark, INVENTORY, *INVENTORY_ROWS), 4)
    ) == [
        (1, "A", JAN, "Unknown", "Oil", "W", 3, 60),
        (2, "A", MAR, "Unknown", "Gum", None, 60, 60),
        (3, "A", MAR, "Unknown", "Oil", "W", 6, 30),
        (4, None, MAR, "Unknown", "Oil", "W", 5, 30),
    ]


def test_monthly_flow(spark):
    tables = (
        facts(spark, SALES, *SALES_ROWS),
        facts(spark, PURCHASES, *PURCHASE_ROWS),
        facts(spark, INVENTORY, *INVENTORY_ROWS),
    )
    assert values(supply.monthly_flow(*tables).filter("product_line = 'Oil'")) == [
        ("A", "Oil", JAN, 2, 11, 3, 2 / 3, 4.5),
        ("A", "Oil", MAR, 7, 0, 6, 3, 2),
        ("A", "Oil", APR, 0, 0, 0, 7 / 3, 0),
        (None, "Oil", FEB, 0, 0, 0, 0, None),
        (None, "Oil", MAR, 0, 0, 5, 0, None),
    ]


def test_bucket_totals(spark):
    assert values(ledgers.bucket_totals(both_ledgers(spark))) == [
        ("AP", "1-30", 1, 40),
        ("AP", "Current", 0, 2),
        ("AR", "1-30", 1, 30),
        ("AR", "31-60", 2, 30),
        ("AR", "61-90", 3, 5),
        ("AR", "90+", 4, 0),
        ("AR", "Current", 0, -10),
        ("AR", "Disputed", 5, 7),
    ]


def test_bucket_audit(spark):
    assert values(ledgers.bucket_audit(both_ledgers(spark))) == [
        ("AP", "Current", "1-30", 1, 40, True),
        ("AP", "Current", "Current", 1, 2, False),
        ("AR", "1-30", "1-30", 1, 30, False),
        ("AR", "1-30", "31-60", 1, 30, True),
        ("AR", "61-90", "61-90", 1, 5, False),
        ("AR", "90+", "90+", 1, 0, False),
        ("AR", "Disputed", None, 1, 7, False),
        ("AR", "Unknown", "Current", 1, -10, True),
    ]


def test_overdue_concentration(spark):
    payable_rows = [
        {"card_name": f"N{i:02}", "days_overdue": 1, "outstanding": min(i, 11)}
        for i in range(1, 13)
    ]
    assert values(
        ledgers.overdue_concentration(both_ledgers(spark, payable=payable_rows))
    ) == [
        ("AP", None, 77, 12, "N11", 11 / 77, 74 / 77),
        ("AR", "A", 60, 2, "X", 0.5, 1),
    ]


def test_cash_due_schedule(spark):
    assert values(ledgers.cash_due_schedule(both_ledgers(spark))) == [
        ("A", JAN, 30, 40, -10, -10),
        ("A", FEB, 20, 0, 20, 10),
        ("A", None, 5, 0, 5, None),
        (None, MAR, 7, 2, 5, 5),
    ]


def test_customer_credit_exposure(spark):
    assert values(
        customer_credit_exposure(
            facts(spark, SALES, *SALES_ROWS), facts(spark, AR, *RECEIVABLE_ROWS)
        )
    ) == [
        ("A", "X", 80, JAN_END, 20, 30, 15),
        ("A", "Y", 0, MAR, 30, 30, None),
        ("A", "Z", 0, None, 0, 0, None),
        (None, "X", 80, date(2025, 1, 15), 0, 0, 0),
        (None, "Z", 0, None, 7, 0, None),
    ]


def test_payment_reconciliation_and_review_table(spark, tmp_path):
    common_fields = {
        "company": "A",
        "card_name": "X",
        "inv_due_date": "2025-01-31",
        "ledger": "AR",
    }
    paid_by_invoice = {
        "edge": 100_000,
        "over": 100_000,
        "small": 1000,
        "split": 5000,
        "unpaid": 1001,
        None: 1,
    }
    transfers = [
        ("edge", 102_000),
        ("over", 102_001),
        ("split", "6,000"),
        ("split", -1000),
        ("stray", 3),
        (None, 1),
    ]
    write_export_file(
        tmp_path,
        AR,
        [
            common_fields | {"inv_number": inv_number, "paid_to_date": paid}
            for inv_number, paid in paid_by_invoice.items()
        ],
    )
    write_export_file(tmp_path, AP, [])
    write_export_file(
        tmp_path,
        PAYMENTS,
        [
            common_fields | {"inv_number": inv_number, "amount": amount}
            for inv_number, amount in transfers * 2
        ],
    )
    result_df = payment_reconciliation(spark, str(tmp_path), str(tmp_path / "output"))
    assert values(result_df.drop(*common_fields)) == [
        ("edge", 1, 100_000, 1, 102_000, "matched"),
        ("over", 1, 100_000, 1, 102_001, "mismatch"),
        ("small", 1, 1000, 0, 0, "no_transfer"),
        ("split", 1, 5000, 2, 5000, "matched"),
        ("stray", 0, 0, 1, 3, "unknown_document"),
        ("unpaid", 1, 1001, 0, 0, "mismatch"),
        (None, 1, 1, 1, 1, "incomplete_key"),
    ]
    review_df = spark.read.csv(
        str(tmp_path / "output/review/payment_findings"), header=True
    )
    assert values(review_df, "inv_number") == ["over", "stray", "unpaid", None]


def test_payment_behaviour(spark):
    receivable_rows = rows("""
        company card_name inv_number inv_date inv_due_date payment_date_1 payment_date_2
        A       X         1          01-01    01-11        01-01          01-21
        A       X         2          01-01    01-11        01-11          01-11
        A       X         3          01-05    01-11        01-04          .
        .       X         4          01-01    01-11        01-12          .
    """)
    transfer_rows = rows("""
        ledger company card_name inv_number inv_due_date payment_date amount
        AR     A       X         1          01-11        01-01        10
        AR     A       X         1          01-11        01-21        50
        AR     A       X         1          01-11        01-21        -20
        AR     A       X         2          01-11        01-11        0
        AP     A       X         2          01-11        01-11        7
        AR     .       X         4          01-11        01-12        7
    """)
    assert values(
        payments.payment_behaviour(
            both_ledgers(spark, receivable_rows), facts(spark, PAYMENTS, *transfer_rows)
        )
    ) == [
        ("AR", "A", "X", 3, 1, 0, 10, 2, 40, 5),
        ("AR", None, "X", 1, 1, 1, 1, 0, 0, None),
    ]


def test_month_end_history_and_receivable_days(spark):
    receivable_rows = rows("""
        company card_name inv_number inv_date inv_due_date doc_total
        A       X         1          01-31    01-29        100
        A       X         2          02-10    03-31        40
        A       X         2          03-10    03-31        5
        A       .         3          01-01    01-01        9
    """)
    transfer_rows = rows("""
        ledger company card_name inv_number inv_due_date payment_date amount
        AR     A       X         1          01-29        02-28        100
        AR     A       X         1          01-29        03-01        -30
        AR     A       X         1          01-29        .            30
        AR     A       X         2          03-31        01-15        -1
        AR     A       X         7          03-31        01-15        -8
    """)
    history_df = payments.month_end_history(
        both_ledgers(spark, receivable_rows),
        facts(spark, PAYMENTS, *transfer_rows),
        MAR_END,
    )
    assert values(history_df) == [
        ("AR", "A", JAN_END, "1-30", 100, 1),
        ("AR", "A", FEB_END, "Current", 41, 1),
        ("AR", "A", MAR_END, "61-90", 30, 1),
        ("AR", "A", MAR_END, "Current", 46, 1),
    ]
    assert values(
        payments.receivable_days_trend(history_df, facts(spark, SALES, *SALES_ROWS))
    ) == [
        ("A", JAN_END, 100, 100, 80, 100 / 80 * 92),
        ("A", FEB_END, 41, 0, 80, 41 / 80 * 90),
        ("A", MAR_END, 76, 30, 80, 76 / 80 * 90),
    ]


def test_monthly_cash_flow(spark):
    transfer_rows = rows("""
        ledger payment_date amount
        AR     01-01        100
        AR     01-31        -10
        AP     01-31        30
        ap     03-01        4
        AP     03-01        70
        .      .            1
        AR     .            2
    """)
    assert values(
        payments.monthly_cash_flow(facts(spark, PAYMENTS, *transfer_rows))
    ) == [
        (None, JAN, 3, 90, 30, 0, 60, 60),
        (None, MAR, 2, 0, 70, 4, -70, -10),
        (None, None, 2, 2, 0, 1, 2, None),
    ]


def test_missing_values(spark):
    complete_row = dict.fromkeys(PRODUCTS.cells, "1")
    products_df = facts(
        spark,
        PRODUCTS,
        complete_row,
        complete_row | {"company": " nan", "avg_cost": "#DIV/0!"},
    )
    assert values(
        quality.run_row_checks({PRODUCTS: products_df}, [quality.missing_values])
    ) == [
        (
            "dim_product",
            "missing_values:avg_cost",
            "medium",
            "WARN",
            2,
            1,
            0.5,
            "1 missing values in avg_cost",
        ),
        (
            "dim_product",
            "missing_values:company",
            "medium",
            "WARN",
            2,
            1,
            0.5,
            "1 missing values in company",
        ),
    ]


def test_invalid_dates(spark):
    tables = {
        SALES: facts(spark, SALES, *SALES_ROWS),
        INVENTORY: facts(spark, INVENTORY),
    }
    assert values(
        quality.run_row_checks(tables, [quality.invalid_dates]).drop(
            "table_name", "severity"
        )
    ) == [
        (
            "invalid_or_missing_date:inv_date",
            "WARN",
            5,
            1,
            0.2,
            "Null dates after parsing in inv_date",
        ),
        (
            "invalid_or_missing_date:movement_date",
            "PASS",
            0,
            0,
            0,
            "Null dates after parsing in movement_date",
        ),
    ]


def test_negative_values(spark):
    assert values(
        quality.run_row_checks(
            {SALES: facts(spark, SALES, *SALES_ROWS)}, [quality.negative_values]
        )
    ) == [
        (
            "fact_sales",
            "negative_values:quantity",
            "medium",
            "WARN",
            5,
            1,
            0.2,
            "Negative values in quantity",
        ),
        (
            "fact_sales",
            "negative_values:total_idr",
            "medium",
            "WARN",
            5,
            2,
            0.4,
            "Negative values in total_idr",
        ),
        (
            "fact_sales",
            "negative_values:total_usd",
            "medium",
            "PASS",
            5,
            0,
            0,
            "Negative values in total_usd",
        ),
    ]


def test_prioritize_findings(spark):
    tables = {
        SALES: facts(spark, SALES, *SALES_ROWS),
        PURCHASES: facts(spark, PURCHASES, *PURCHASE_ROWS),
    }
    findings_df = quality.prioritize_findings(
        quality.run_row_checks(tables, [quality.negative_values]), 4
    )
    assert values(
        findings_df, "place", "table_name", "check_name", "status", "issue_count"
    ) == [
        (1, "fact_sales", "negative_values:total_usd", "PASS", 0),
        (2, "fact_sales", "negative_values:total_idr", "WARN", 2),
        (3, "fact_purchases", "negative_values:price_usd", "WARN", 1),
        (4, "fact_purchases", "negative_values:quantity", "WARN", 1),
    ]

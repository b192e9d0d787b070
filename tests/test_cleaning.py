"""Tests for deduplication, derived columns and schema validation in the cleaned tables."""

from datetime import date, datetime

import pytest

from tallyhouse.operators.cleaning import clean, keyed_facts
from tallyhouse.sources.datasets import (
    AR,
    DATASETS,
    FACT_DATASETS,
    INVENTORY,
    PRODUCTS,
    PURCHASES,
    SALES,
)
from tallyhouse.sources.exports import ExportSchemaError
from tests.building import export, facts, values

SALE = {
    "company": "A",
    "inv_date": "2023-03-15",
    "quantity": "1000",
    "total_idr": "50",
    "moving_avg_cost": "2",
}


def test_deduplication_ignores_padding_date_format_and_load_date(spark):
    duplicate = SALE | {
        "company": " A\t",
        "inv_date": "45000.5",
        "price_usd": "",
        "load_date": date(2026, 1, 1),
    }
    assert facts(spark, SALES, SALE, SALE, duplicate).count() == 1


def test_deduplication_is_sensitive_to_number_format_and_case(spark):
    sales_df = facts(
        spark, SALES, SALE, SALE | {"quantity": "1,000"}, SALE | {"company": "a"}
    )
    assert values(sales_df, "company", "quantity") == [
        ("A", 1000),
        ("A", 1000),
        ("a", 1000),
    ]


def test_row_keys_differ_when_text_moves_between_columns(spark):
    rows = [
        {"item_group": "x"},
        {"item_category": "x"},
        {"item_group": "x:1:y"},
        {"item_group": "x", "item_category": "y"},
    ]
    assert (
        keyed_facts(export(spark, SALES, *rows, *rows), SALES)
        .select("row_key")
        .distinct()
        .count()
        == 4
    )


def test_sales_measures(spark):
    rows = [
        SALE,
        SALE | {"total_idr": "0"},
        SALE | {"quantity": "junk", "inv_date": "TBA"},
    ]
    assert values(
        facts(spark, SALES, *rows),
        "month",
        "cogs_idr",
        "gross_profit_idr",
        "gross_margin_pct",
    ) == [
        (date(2023, 3, 1), 2000, -2000, None),
        (date(2023, 3, 1), 2000, -1950, -39.0),
        (None, None, None, None),
    ]


@pytest.mark.parametrize(
    "dataset", [SALES, PURCHASES, INVENTORY, PRODUCTS], ids=lambda dataset: dataset.name
)
def test_product_hierarchy_falls_back_to_next_available_level(spark, dataset):
    rows = [
        {
            "item_code": 1,
            dataset.item_group: "Group",
            "item_category": "Category",
            "parent_name": "Parent",
        },
        {
            "item_code": 2,
            dataset.item_group: "Group",
            "item_category": "Category",
            "parent_name": " ",
        },
        {"item_code": 3, dataset.item_group: "Group", "item_category": "nan"},
        {"item_code": 4},
    ]
    assert values(
        facts(spark, dataset, *rows), "item_code", "product_family", "product_line"
    ) == [
        ("1", "Category", "Parent"),
        ("2", "Category", "Category"),
        ("3", "Group", "Group"),
        ("4", "Unknown", "Unknown"),
    ]


def test_late_delivery_flag_requires_expected_and_actual_dates(spark):
    order = {"doc_date": "2025-01-10", "expected_deliv_date": "2025-01-20"}
    rows = [
        order | {"po_number": 1, "actual_deliv_date": "2025-01-21"},
        order | {"po_number": 2, "actual_deliv_date": "2025-01-20 18:00:00"},
        order | {"po_number": 3},
        order
        | {
            "po_number": 4,
            "actual_deliv_date": "2025-01-05",
            "expected_deliv_date": "TBA",
        },
    ]
    columns = [
        "purchase_lead_time_days",
        "delivery_delay_days",
        "has_actual_delivery_date",
        "is_late_delivery",
    ]
    assert values(facts(spark, PURCHASES, *rows), "po_number", *columns) == [
        (1, 11, 1, True, True),
        (2, 10, 0, True, False),
        (3, None, None, False, False),
        (4, -5, None, True, False),
    ]


def test_inventory_flags_are_never_null(spark):
    rows = [
        {"on_hand_qty": -2, "map_cost": -3},
        {"on_hand_qty": 2, "map_cost": -3},
        {"map_cost": 3},
    ]
    columns = [
        "inventory_value_idr",
        "is_negative_inventory",
        "is_zero_inventory",
        "is_negative_value",
    ]
    assert values(facts(spark, INVENTORY, *rows), *columns) == [
        (-6, False, False, True),
        (6, True, False, False),
        (None, False, True, False),
    ]


def test_days_overdue_overrides_aging_label_and_is_required_for_overdue_status(spark):
    rows = [
        {"days_overdue": 5, "aging_bucket": "Current", "outstanding": 10},
        {"aging_bucket": "61 to 90 days", "outstanding": 20},
        {"days_overdue": 100},
    ]
    columns = [
        "aging_bucket",
        "source_aging_bucket",
        "aging_status",
        "overdue_amount",
        "current_or_future_amount",
    ]
    assert values(facts(spark, AR, *rows), *columns) == [
        ("1-30", "Current", "Overdue", 10, 0),
        ("61-90", "61 to 90 days", "Current/Future", 0, 20),
        ("90+", None, "Overdue", None, 0),
    ]


def test_duplicate_of_old_product_version_does_not_replace_latest(spark):
    old = {"item_code": "X", "item_name": "Old", "avg_cost": 5}
    new = {"item_code": "X", "item_name": "New"}
    products_df = facts(
        spark, PRODUCTS, old, new, old | {"item_name": "Old "}, {"item_name": "No code"}
    )
    assert values(products_df, "item_code", "item_name", "avg_cost") == [
        ("X", "New", None),
        (None, "No code", None),
    ]


@pytest.mark.parametrize("dataset", FACT_DATASETS, ids=lambda dataset: dataset.name)
def test_missing_required_column_raises_with_column_name(spark, dataset):
    with pytest.raises(
        ExportSchemaError, match=f"{dataset.export} .* {dataset.required[0]}"
    ):
        clean(export(spark, dataset, {}).drop(dataset.required[0]), dataset)


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_missing_optional_columns_default_to_null(spark, dataset):
    full_df = export(spark, dataset, {})
    required_only_df = full_df.drop(
        *[name for name in dataset.cells if name not in dataset.required]
    )
    assert clean(required_only_df, dataset).dtypes == clean(full_df, dataset).dtypes
    assert values(clean(required_only_df, dataset)) == values(clean(full_df, dataset))


def test_rejects_duplicate_column_names_after_normalization(spark):
    raw_df = export(spark, SALES, SALE).withColumnRenamed("cust_name", "Company ")
    with pytest.raises(ExportSchemaError, match="more than one column for: company"):
        clean(raw_df, SALES)


def test_accepts_source_headers_and_typed_columns(spark):
    raw_df = spark.createDataFrame(
        [(datetime(2024, 5, 6, 7, 8, 9), 3, 1.5e10, 2.25, "ignored")],
        "InvDate timestamp_ntz, ` Quantity ` int, `Total.IDR` double, MovingAvgCost double, Remark string",
    )
    assert values(clean(raw_df, SALES), "inv_date", "total_idr", "cogs_idr") == [
        (date(2024, 5, 6), 1.5e10, 6.75)
    ]

"""Test the physical plan properties needed to scale to large inputs."""

import re

import pytest

from tallyhouse.queries import (
    catalog,
    cleaning,
    finance,
    forecasting,
    inventory,
    purchasing,
    quality,
    sales,
)

AREAS = {
    area.__name__
    for area in (cleaning, sales, purchasing, inventory, finance, forecasting, quality)
}
REPORTS = {
    name: query for name, query in catalog().items() if query.__module__ in AREAS
}

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


def get_explain_string(df, mode="simple"):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def scanned_columns(df):
    """Return the columns read by each Parquet scan. Reused exchanges and subqueries add no extra scans."""
    scans = re.findall(
        r"^\(\d+\) Scan parquet.*?ReadSchema: struct<(.*?)>",
        get_explain_string(df, "formatted"),
        re.M | re.S,
    )
    # Ignore the internal row index column, which Spark adds whenever a plan may reference the file name.
    schemas = [
        scan.replace(",_tmp_metadata_row_index:bigint", "").split(",") for scan in scans
    ]
    return sorted(
        ([field.split(":")[0] for field in schema] for schema in schemas), key=len
    )


@pytest.fixture(autouse=True)
def plans_for_large_tables(configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.mark.parametrize("name", REPORTS)
def test_plans_avoid_cross_joins_broadcasts_python_udfs_and_huge_methods(
    spark, concurrently, small_dir, name
):
    def check(name):
        df = REPORTS[name](spark, small_dir)
        assert not re.search(
            "CartesianProduct|Broadcast|BatchEvalPython", get_explain_string(df)
        )
        method_sizes = map(
            int,
            re.findall(r"maxMethodCodeSize:(\d+)", get_explain_string(df, "codegen")),
        )
        assert max(method_sizes, default=0) <= MAX_COMPILED_METHOD_BYTES

    concurrently(check)


@pytest.mark.parametrize(
    "query", [cleaning.clean_sales, cleaning.clean_purchases, cleaning.clean_ar]
)
def test_cleaning_shuffles_once_after_map_side_deduplication(spark, small_dir, query):
    operators = re.findall(
        "HashAggregate|Exchange|Sort", get_explain_string(query(spark, small_dir))
    )
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (sales.product_line_performance, 1),
        (sales.product_family_rollup, 1),
        (sales.gross_profit_bridge, 1),
        (inventory.monthly_inventory_summary, 1),
        (inventory.warehouse_inventory_trend, 1),
        (forecasting.forecast_selection, 1),
        (finance.overdue_concentration, 2),
        (finance.working_capital_kpis, 4),
        (quality.data_quality_review, 6),
    ],
)
def test_branching_plans_scan_each_export_once(spark, small_dir, query, tables):
    assert len(scanned_columns(query(spark, small_dir))) == tables


def test_product_line_ranking_reuses_aggregated_totals(spark, small_dir):
    # Build the plan several times because it can depend on the expression IDs Spark assigns to columns.
    plans = [
        get_explain_string(sales.product_line_performance(spark, small_dir))
        for _ in range(6)
    ]
    assert [plan.count("partial_sum(total_idr") for plan in plans] == [1] * 6


@pytest.mark.parametrize(
    "query", [sales.product_line_performance, inventory.warehouse_inventory_trend]
)
def test_ranked_reports_stay_within_shuffle_limit(spark, small_dir, query):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                get_explain_string(query(spark, small_dir), "formatted"),
                re.M,
            )
        )
        <= 7
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (inventory.top_inventory_lines, "movement_date"),
        (forecasting.forecast_backtest, "inv_date"),
    ],
)
def test_latest_month_lookup_scans_one_column(spark, small_dir, query, column):
    lookup_columns, _ = scanned_columns(query(spark, small_dir))
    assert lookup_columns == [column]


def test_approx_distinct_counts_prune_unused_columns(spark, small_dir):
    counts_df = sales.approx_sales_distinct_counts(spark, small_dir)
    assert scanned_columns(counts_df) == [
        ["company", "inv_date", "cust_name", "item_code"]
    ]


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_products,
        forecasting.forecast_selection,
        finance.overdue_concentration,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_explain_string(query(spark, small_dir))
    )

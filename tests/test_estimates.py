"""Tests comparing sketch-based estimates with exact results."""

import math

import pytest

from tallyhouse.operators.purchasing import estimated_delivery_quantiles
from tallyhouse.operators.sales import estimated_distinct_counts
from tallyhouse.queries import inventory, purchasing, sales
from tallyhouse.queries.cross_checks import statement
from tests.comparing import connect


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, sql):
    with connect(data_dir) as connection:
        return {key: aggregates for key, *aggregates in connection.sql(sql).fetchall()}


def is_near_quantile(estimate, sorted_values, quantile):
    """Return whether the estimate is within 1% rank error of the given quantile."""
    count = len(sorted_values)
    min_rank = max(math.floor((quantile - 0.01) * count), 1)
    max_rank = min(math.ceil((quantile + 0.01) * count + 1), count)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_distinct_counts(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        f"""SELECT (['company_month', 'company', 'month', 'total'][grouping(company, month) + 1], company, month),
            count(DISTINCT cust_name), count(DISTINCT item_code)
        FROM ({statement("sales_lines")}) WHERE month IS NOT NULL GROUP BY CUBE (company, month)""",
    )
    rows = sales.approx_sales_distinct_counts(spark, data_dir).collect()
    assert len(rows) == len(expected) and {row[:3] for row in rows} == expected.keys()
    for row in rows:
        for estimate, exact_count in zip(row[3:], expected[row[:3]]):
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_distinct_counts_when_cardinality_exceeds_sketch_size(spark):
    sales_df = spark.range(400_000).selectExpr(
        "string(id % 2) AS company",
        "DATE '2025-01-01' AS month",
        "string(id) AS cust_name",
        "'x' AS item_code",
    )
    for row in estimated_distinct_counts(sales_df).collect():
        assert row.customer_count == pytest.approx(
            200_000 if row.company else 400_000, rel=0.03
        )
        assert row.item_count == 1


def test_inventory_thresholds(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        f"""SELECT month, list_sort(list(inventory_value_idr)), list_sort(list(on_hand_qty))
        FROM ({statement("stock_positions")}) GROUP BY month""",
    )
    rows = inventory.approx_inventory_thresholds(spark, data_dir).collect()
    assert sorted(row.month for row in rows) == sorted(expected)
    for row in rows:
        inventory_values, quantities = (
            list(map(float, amounts)) for amounts in expected[row.month]
        )
        assert row.position_count == len(inventory_values)
        assert is_near_quantile(row.high_value_threshold, inventory_values, 0.8)
        assert is_near_quantile(row.low_quantity_threshold, quantities, 0.2)


def test_delivery_quantiles(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        f"""SELECT card_name, list_sort(list(purchase_lead_time_days)), list_sort(list(delivery_delay_days))
        FROM ({statement("fact_purchases")})
        WHERE doc_date IS NOT NULL AND delivery_delay_days IS NOT NULL GROUP BY card_name""",
    )
    rows = purchasing.approx_delivery_quantiles(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        lead_times, delays = expected[row.card_name]
        assert row.delivered_lines == len(lead_times)
        assert is_near_quantile(row.lead_time_p50, lead_times, 0.5)
        assert is_near_quantile(row.lead_time_p90, lead_times, 0.9)
        assert is_near_quantile(row.delay_p90, delays, 0.9)
        assert row.lead_time_p50 <= row.lead_time_p90


def test_delivery_quantiles_for_supplier_spanning_many_partitions(spark):
    deliveries_df = spark.range(200_000, numPartitions=50).selectExpr(
        "'X' AS card_name",
        "int(id * 7919 % 200000) AS purchase_lead_time_days",
        "int(-id) AS delivery_delay_days",
    )
    assert estimated_delivery_quantiles(deliveries_df).first()[2:] == pytest.approx(
        (100_000, 180_000, -20_000), abs=400
    )

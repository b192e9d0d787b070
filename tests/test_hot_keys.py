"""Test that Spark can distribute heavily skewed keys across multiple tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import consistency, demand, quality, ranking
from tallyhouse.operators.cleaning import clean
from tallyhouse.plans.incremental import SalesStore
from tallyhouse.sources import storage
from tallyhouse.sources.datasets import PRODUCTS, SALES
from tests.building import facts

ROWS = 20_000


@pytest.fixture(autouse=True)
def kilobytes_count_as_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.fixture
def raw_sales(spark, tmp_path):
    """Return sales rows that differ only by product line, written to disk to prevent constant folding."""
    sales_df = spark.range(ROWS, numPartitions=8).selectExpr(
        "'A' AS company",
        "'2025-01-01' AS inv_date",
        "'MISC' AS item_code",
        "string(id) AS parent_name",
        "1 AS quantity",
        "1 AS total_idr",
        "1 AS moving_avg_cost",
    )
    return storage.store(sales_df, str(tmp_path / "export"))


def count_rows_after_skew_join(df):
    rows = df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan, plan
    return rows


def test_duplicate_key_check_uses_skew_join(raw_sales):
    flagged = count_rows_after_skew_join(
        quality.sales_exceptions(clean(raw_sales, SALES))
    )
    assert [row.reasons for row in flagged] == ["duplicate_key"] * ROWS


@pytest.mark.parametrize("distinct_values", [1, 3, ROWS])
def test_ranking_distributes_tied_and_close_values_across_tasks(
    raw_sales, configure, distinct_values
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sales_df = raw_sales.withColumn(
        "amount", 10**12 - F.col("parent_name").cast("long") % distinct_values
    )
    ranked_df = ranking.with_dense_ranks(sales_df, ["company"], rank="amount")
    rows = ranked_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == ROWS and all(
        row.rank == 10**12 - row.amount + 1 for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < ROWS / 6


def test_master_coverage_uses_skew_join_for_hot_item_code(spark, raw_sales):
    master_df = facts(
        spark, PRODUCTS, {"company": "A", "item_code": "MISC", "parent_name": "7"}
    )
    (coverage,) = count_rows_after_skew_join(
        consistency.master_coverage({SALES: clean(raw_sales, SALES)}, master_df)
    )
    assert (coverage.matching_rows, coverage.conflicting_rows) == (1, ROWS - 1)


def test_forecast_selection_uses_skew_join_for_hot_company(raw_sales):
    selected = count_rows_after_skew_join(
        demand.forecast_selection(clean(raw_sales, SALES))
    )
    assert sorted(row.revenue_place for row in selected) == [1, 2, 3, 4, 5]


def test_single_month_is_written_by_multiple_tasks(spark, raw_sales, tmp_path):
    store = SalesStore(spark, str(tmp_path))
    store.apply(raw_sales)
    assert store.history.read().count() == ROWS
    assert len(store.history.read().inputFiles()) >= 4

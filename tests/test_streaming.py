"""Streaming jobs match batch results regardless of how rows arrive or where a run is interrupted."""

import re

import pytest

from tallyhouse.operators.cleaning import keyed_facts
from tallyhouse.plans import incremental
from tallyhouse.queries.cross_checks import statement
from tallyhouse.sources.datasets import INVENTORY, SALES
from tallyhouse.sources.exports import stream_export
from tallyhouse.streaming import jobs
from tests.building import write_export_file, values

STATEMENTS = {
    "sales_facts": "stream_clean_sales",
    "monthly_product_sales": "stream_monthly_product_sales",
    "late_delivery_alerts": "stream_late_deliveries",
    "latest_stock": "stream_latest_stock",
    "sales_delivery_quality": "stream_sales_quality",
}


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def test_latest_stock_updates_while_stream_runs(spark, tmp_path):
    def ingest_and_read_stock(movement_date, quantity):
        write_export_file(
            tmp_path,
            INVENTORY,
            [
                {
                    "item_code": "X",
                    "movement_date": movement_date,
                    "on_hand_qty": quantity,
                }
            ],
        )
        query.processAllAvailable()
        return values(job.read(), "row_count", "on_hand_qty")

    write_export_file(tmp_path, INVENTORY, [])
    job = jobs.latest_stock(
        stream_export(spark, str(tmp_path), INVENTORY), str(tmp_path / "output")
    )
    query = job.start("100 milliseconds")
    try:
        assert ingest_and_read_stock("2025-02-28", 5) == [(1, 5)]
        assert ingest_and_read_stock("2025-01-31", 100) == [(1, 5)]
        assert ingest_and_read_stock("28/02/2025", 6) == [(2, 11)]
        assert ingest_and_read_stock("2025-03-31", -1) == [(1, -1)]
    finally:
        query.stop()


def test_latest_stock_keeps_one_row_per_key_across_dates(spark, tmp_path):
    write_export_file(
        tmp_path,
        INVENTORY,
        [
            {"item_code": "X", "movement_date": 45000 + day_offset}
            for day_offset in range(50)
        ],
    )
    job = jobs.latest_stock(
        stream_export(spark, str(tmp_path), INVENTORY), str(tmp_path / "output")
    )
    assert job.catch_up().count() == job.store.current.changes.read().count() == 1


def test_deduplication_uses_jvm_partial_aggregation_before_shuffle(
    spark, tmp_path, monkeypatch
):
    def capture_plan(*args):
        facts_df = keyed_facts(*args)
        plans.append(facts_df._jdf.queryExecution().executedPlan().toString())
        return facts_df

    plans = []
    monkeypatch.setattr(incremental, "keyed_facts", capture_plan)
    write_export_file(tmp_path, SALES, [{"quantity": 1}] * 50_000)
    job = jobs.sales_facts(
        stream_export(spark, str(tmp_path), SALES), str(tmp_path / "output")
    )
    assert job.catch_up().count() == 1
    assert re.findall("Exchange [a-zR]|partial_first|Arrow|Python", plans[-1]) == [
        "Exchange h",
        "partial_first",
    ]

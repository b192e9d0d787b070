"""Jobs that materialize an export do not shuffle the text payload of rows without duplicates."""

import re
from contextlib import suppress
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.operators import sales
from tallyhouse.plans import sql_views
from tallyhouse.plans.incremental import (
    BATCH_STARTS,
    MonthlyProductStore,
    split_into_load_batches,
)
from tallyhouse.plans.loading import load, load_and_materialize
from tallyhouse.sources import storage
from tallyhouse.sources.datasets import SALES
from tallyhouse.sources.exports import read_export
from tests.building import write_export_file, export, facts, values

LINES, REPEATS, NAME_BYTES = 2000, 20, 1024
TEXT_BYTES = LINES * NAME_BYTES


def measure_shuffle_bytes(spark, job):
    """Run a job and return its result and the total size in bytes of the shuffle files it wrote."""

    def list_shuffle_files():
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffle_bytes = 0
    result = job()
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += path.stat().st_size
    return result, shuffle_bytes


@pytest.fixture
def raw_sales(spark, tmp_path):
    """Sales rows that differ only in a long, incompressible synthetic item name, plus a few duplicates."""
    item_name_expr = " || ".join(
        f"sha2('{part}:' || id % {LINES}, 512)" for part in range(NAME_BYTES // 128)
    )
    required_exprs = [f"'1' AS {column}" for column in SALES.required]
    sales_df = spark.range(LINES + REPEATS).selectExpr(
        f"{item_name_expr} AS item_name", "'2025-01-05' AS inv_date", *required_exprs
    )
    return storage.store(sales_df, str(tmp_path / "raw_sales.parquet"))


def test_materializing_cleaned_tables_shuffles_only_duplicate_candidates(
    spark, raw_sales, tmp_path
):
    tables, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: load_and_materialize(spark, str(tmp_path), f"{tmp_path}/work", [SALES]),
    )
    assert tables[SALES].count() == LINES
    assert shuffle_bytes < TEXT_BYTES / 10


def test_active_months_are_counted_over_many_years(spark):
    dates = [
        f"{year}-{month:02}-{day}"
        for year in range(2010, 2026)
        for month in range(1, 13)
        for day in (10, 20)
    ]
    sales_df = facts(
        spark,
        SALES,
        *[{"inv_date": day, "total_idr": 1} for day in [*dates, None]],
        {"parent_name": "A"},
    )
    report_df = sales.product_line_performance(sales_df)
    assert values(report_df, "product_line", "active_months", "revenue_idr") == [
        ("A", 0, 0),
        ("Unknown", 192, 385),
    ]


def test_staging_shuffles_only_duplicate_candidates_and_stores_unique_rows_once(
    spark, raw_sales, tmp_path
):
    session = spark.newSession()
    raw_df = session.read.parquet(str(tmp_path / "raw_sales.parquet"))
    _, shuffle_bytes = measure_shuffle_bytes(
        session, lambda: sql_views.define_staging(session, {SALES: raw_df})
    )
    sql_views.define_views(session, ["fact_sales_sql"])
    staged_df = session.table("staging_sales")
    deduplicated_df = session.table("fact_sales_sql")
    assert staged_df.columns == [*SALES.cells, SALES.arrival]
    assert (staged_df.count(), deduplicated_df.count()) == (LINES + REPEATS, LINES)
    assert shuffle_bytes < TEXT_BYTES / 10
    input_files = {*staged_df.inputFiles(), *deduplicated_df.inputFiles()}
    assert (
        sum(
            Path(storage.uri_to_path(uri).removeprefix("file:")).stat().st_size
            for uri in input_files
        )
        < TEXT_BYTES
    )


def test_monthly_store_deduplicates_without_shuffling_text_payload(
    spark, raw_sales, tmp_path
):
    store = MonthlyProductStore(spark, str(tmp_path / "store"))
    _, shuffle_bytes = measure_shuffle_bytes(spark, lambda: store.apply(raw_sales))
    assert values(store.read(), "invoice_count", "cogs_idr", "gross_profit_idr") == [
        (LINES, LINES, 0)
    ]
    assert shuffle_bytes < TEXT_BYTES / 4


def test_batch_with_new_month_is_written_without_caching(spark, tmp_path, monkeypatch):
    january_row = {"inv_date": "2025-01-05", "total_idr": 1}
    february_row = {"inv_date": "2025-02-05", "total_idr": 2}
    monkeypatch.setattr(
        type(spark.range(0)),
        "persist",
        lambda *_: pytest.fail("The delivery was cached"),
    )
    store = MonthlyProductStore(spark, str(tmp_path))
    store.apply(export(spark, SALES, january_row))
    store.apply(export(spark, SALES, january_row, february_row))
    assert values(store.read(), "revenue_idr") == [1, 2]


def test_load_batches_push_down_load_date_filters(spark, tmp_path):
    load_dates = [
        date(2025, 6, 30),
        date(2025, 7, 1),
        date(2025, 12, 31),
        date(2026, 1, 1),
        None,
    ]
    write_export_file(
        tmp_path, SALES, [{"load_date": load_date} for load_date in load_dates]
    )
    batches = split_into_load_batches(
        read_export(spark, str(tmp_path), SALES), SALES, BATCH_STARTS
    )
    assert [values(batch_df, "load_date") for batch_df in batches] == [
        load_dates[:1],
        load_dates[1:3],
        load_dates[3:],
    ]
    for batch_df in batches:
        plan = batch_df._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PushedFilters: \[[^\]]*Than(OrEqual)?\(load_date", plan)

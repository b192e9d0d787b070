"""Test incremental loads, idempotency and crash recovery for stored tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.frames import to_output_types
from tallyhouse.plans.incremental import (
    MonthlyProductStore,
    OrderLineStore,
    ProductStore,
    SalesStore,
    StockStore,
)
from tallyhouse.plans.staging import StagingArea
from tallyhouse.queries import incremental
from tallyhouse.queries.cross_checks import statement
from tallyhouse.sources.datasets import AR, INVENTORY, PRODUCTS, PURCHASES, SALES
from tallyhouse.sources.exports import ExportSchemaError
from tallyhouse.sources.stored_tables import KeyedTable
from tests.building import write_export_file, export, build_file_table, values
from tests.comparing import assert_matches_sql


class Stop(Exception):
    """Raised to simulate a job being killed."""


def apply_and_crash_before_upsert(store, batch_df):
    def raise_crash(*_):
        raise Stop

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        patch.setattr(KeyedTable, "upsert", raise_crash)
        store.apply(batch_df)


def test_staging_records_each_file_and_line_exactly_once(spark, tmp_path):
    # Synthetic files, some deliberately malformed.
    files = [
        (
            "ar",
            '\N{BOM}\nOustanding,Remark,DaysOverdue\r\n"1,5",x,3\r\n \t\r\n"open,x,3\r\n7,x\r\n"1,5",x,3',
        ),
        ("ar", "DaysOverdue\n3"),
        ("ar", "DaysOverdue,Outstanding,OUSTANDING\n1,2,3"),
        ("ar", '"DaysOverdue,Outstanding\n1,2'),
        ("AR", None),
    ]
    staging = StagingArea(spark, str(tmp_path))
    staging.load(spark.createDataFrame(build_file_table(files[:2])))
    staging.load(spark.createDataFrame(build_file_table(files)))
    staging.load(spark.createDataFrame(build_file_table(files)))

    reasons = ["missing_column", "duplicate_column", "empty", "unknown_dataset"]
    assert values(staging.report().drop("dataset")) == [
        (1, "loaded", 2, 2),
        *[(file_id, reason, 0, 0) for file_id, reason in enumerate(reasons, start=2)],
    ]
    assert values(
        staging.table(AR), "line_number", "outstanding", "days_overdue", "company"
    ) == [
        (3, "1,5", "3", None),
        (7, "1,5", "3", None),
    ]
    assert staging.table(SALES).collect() == []
    assert values(staging.bad_lines(), "line_number", "reason", "line") == [
        (5, "broken_quoting", '"open,x,3'),
        (6, "field_count", "7,x"),
    ]
    assert values(staging.refused_files(), "file_id", "reason", "csv_text") == [
        (file_id, reasons[file_id - 2], files[file_id - 1][1])
        for file_id in range(2, 6)
    ]


def test_late_arriving_sales_update_only_the_affected_month(spark, tmp_path):
    january = {"inv_date": "2025-01-05", "cust_name": "X", "total_idr": 10}
    february = {"inv_date": "2025-02-05", "cust_name": "X", "total_idr": 20}
    undated = {"total_idr": 7}
    late_rows = [january | {"total_idr": 1}, february | {"cust_name": " X"}, undated]
    late_df = export(
        spark, SALES, *[row | {"load_date": date(2025, 7, 1)} for row in late_rows]
    )
    store = SalesStore(spark, str(tmp_path))
    store.apply(export(spark, SALES, january, february, undated))
    store.apply(late_df)
    store.apply(late_df)
    store.apply(late_df)

    assert values(store.history.read(), "batch", "total_idr") == [
        (1, 7),
        (1, 10),
        (1, 20),
        (2, 1),
    ]
    assert values(
        store.read(),
        "month",
        "revenue_idr",
        "customer_count",
        "first_batch",
        "last_batch",
    ) == [
        (date(2025, 1, 1), 11, 1, 1, 2),
        (date(2025, 2, 1), 20, 1, 1, 1),
    ]
    assert values(store.current.changes.read([2]), "month") == [date(2025, 1, 1)]
    assert store.history.batches() == [1, 2]


def test_summary_recovers_partially_applied_batch(spark, tmp_path):
    store = SalesStore(spark, str(tmp_path))
    apply_and_crash_before_upsert(
        store, export(spark, SALES, {"inv_date": "2025-01-05", "total_idr": 1})
    )
    assert store.read().collect() == []

    restarted = SalesStore(spark, str(tmp_path))
    restarted.apply(
        export(
            spark,
            SALES,
            {"inv_date": "2025-02-05", "total_idr": 2, "load_date": date(2025, 7, 1)},
        )
    )
    assert values(restarted.read(), "revenue_idr", "last_batch") == [(1, 1), (2, 2)]


def list_files_recursively(directory):
    return sorted(directory.rglob("*"))


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path):
    def load_and_refresh(total, load_date):
        write_export_file(
            tmp_path,
            SALES,
            [{"inv_date": "2025-01-05", "total_idr": total, "load_date": load_date}],
        )
        summary_df = incremental.incremental_sales_refresh(
            spark, str(tmp_path), str(tmp_path / "store")
        )
        return values(
            summary_df, "revenue_idr", "invoice_line_count", "first_batch", "last_batch"
        )

    assert load_and_refresh(1, date(2025, 3, 1)) == [(1, 1, 1, 1)]
    assert load_and_refresh(10, date(2025, 9, 1)) == [(11, 2, 1, 2)]
    assert load_and_refresh(100, date(2026, 2, 1)) == [(111, 3, 1, 3)]
    assert load_and_refresh(1000, date(2025, 4, 1)) == [(1111, 4, 1, 3)]
    files_before = list_files_recursively(tmp_path / "store")
    assert load_and_refresh(10, date(2026, 3, 1)) == [(1111, 4, 1, 3)]
    assert list_files_recursively(tmp_path / "store") == files_before


def test_later_run_updates_order_line_delivery_status(spark, tmp_path):
    def load_and_upsert(**overrides):
        line = {
            "company": "A",
            "po_number": 1,
            "item_code": "X",
            "doc_date": "2025-02-01",
        }
        write_export_file(
            tmp_path,
            PURCHASES,
            [line | {"expected_deliv_date": "2025-02-10"} | overrides],
        )
        lines_df = incremental.purchase_line_upsert(
            spark, str(tmp_path), str(tmp_path / "store")
        )
        return values(lines_df, "status", "version_count")

    assert load_and_upsert(load_date=date(2025, 3, 1)) == [("open", 1)]
    assert load_and_upsert(
        load_date=date(2025, 9, 1), actual_deliv_date="2025-08-20"
    ) == [("late", 2)]


@pytest.mark.parametrize("merge_first", [False, True])
def test_refresh_and_merge_share_one_store(spark, concurrently, tmp_path, merge_first):
    def check(merge_first):
        data_dir = tmp_path / str(merge_first)
        job_dirs = str(data_dir), str(data_dir / "store")
        loads = {1: date(2025, 3, 1), 10: date(2025, 9, 1)}
        write_export_file(
            data_dir,
            SALES,
            [
                {"inv_date": 45662, "total_idr": n, "load_date": day}
                for n, day in loads.items()
            ],
        )
        csv_text = "InvDate,Quantity,TotalIDR,MovingAvgCost\n2025-01-05,,500,\n05/01/2025,,500,\n2025-01-05,,10,\n,,7,"
        pq.write_table(
            build_file_table([("sales", csv_text)]), data_dir / "export_files.parquet"
        )

        def merge_and_verify():
            merged_df = incremental.merge_sales_files(spark, *job_dirs)
            assert values(merged_df) == [
                (None, date(2025, 1, 1), 2, 1, 0, 511),
                (None, None, 0, 1, 0, 7),
            ]

        def refresh_revenue():
            return values(
                incremental.incremental_sales_refresh(spark, *job_dirs), "revenue_idr"
            )

        assert merge_first or refresh_revenue() == [11]
        merge_and_verify()
        files_before = list_files_recursively(data_dir)
        assert refresh_revenue() == [511]
        merge_and_verify()
        assert list_files_recursively(data_dir) == files_before

    concurrently(check)


ORDER_LINE = {"company": "A", "po_number": 1, "item_code": "X"}
# For each store, its dataset and two rows that belong to different partitions.
CROSS_PARTITION_CASES = {
    SalesStore: (SALES, {"inv_date": "2024-01-01"}, {"inv_date": "2025-01-01"}),
    MonthlyProductStore: (
        SALES,
        {"inv_date": "2024-01-01"},
        {"inv_date": "2025-01-01"},
    ),
    OrderLineStore: (
        PURCHASES,
        ORDER_LINE | {"doc_date": "2024-01-01"},
        ORDER_LINE | {"doc_date": "2025-01-01"},
    ),
    ProductStore: (PRODUCTS, {"item_code": "X"}, {"item_code": "Y"}),
    StockStore: (
        INVENTORY,
        {"item_code": "X", "movement_date": 45000},
        {"item_code": "Y", "movement_date": 45400},
    ),
}


@pytest.mark.parametrize("kind", CROSS_PARTITION_CASES)
def test_batch_reads_only_affected_partitions(spark, concurrently, tmp_path, kind):
    def check(kind):
        dataset, existing_row, new_row = CROSS_PARTITION_CASES[kind]
        store = kind(spark, str(tmp_path / kind.__name__))
        store.apply(export(spark, dataset, existing_row))
        # Temporarily corrupt the first batch's files so that any attempt to read them fails.
        backups = {
            path: path.read_bytes()
            for path in (tmp_path / kind.__name__).rglob("*.parquet")
        }
        for path in backups:
            path.write_bytes(b"unreadable")
        store.apply(export(spark, dataset, new_row))
        store.apply(export(spark, dataset, new_row, new_row | {"item_name": "revised"}))
        for path, content in backups.items():
            path.write_bytes(content)
        assert (store.history.read().count(), store.read().count()) == (3, 2)

    concurrently(check)


def test_product_upsert_requires_src_order(spark, tmp_path):
    (tmp_path / "raw_products.csv").write_text("ItemCode\nX\n")
    with pytest.raises(ExportSchemaError, match="raw_products lacks src_order"):
        incremental.product_master_upsert(spark, str(tmp_path))


def test_string_src_order_is_sorted_numerically(spark, tmp_path):
    (tmp_path / "raw_products.csv").write_text("SrcOrder,ItemName\n10,New\n9,Old\n")
    assert values(
        incremental.product_master_upsert(spark, str(tmp_path), batch_count=1),
        "item_name",
    ) == ["New"]


def test_product_table_stays_readable_after_crash(spark, tmp_path):
    old = {"item_name": "Old", "avg_cost": 5}
    new = {"item_name": "New"}
    store = ProductStore(spark, str(tmp_path))
    store.apply(export(spark, PRODUCTS, old | {"src_order": 1}))
    update_df = export(spark, PRODUCTS, new | {"src_order": 2})
    apply_and_crash_before_upsert(store, update_df)
    assert values(store.read(), "item_name") == ["Old"]

    restarted = ProductStore(spark, str(tmp_path))
    restarted.apply(update_df)
    restarted.apply(update_df)
    restarted.apply(export(spark, PRODUCTS, old | {"src_order": 3}))
    assert values(
        restarted.read(), "item_name", "avg_cost", "src_order", "version_count"
    ) == [("New", None, 2, 2)]


def test_late_arriving_open_record_does_not_reopen_order_line(spark, tmp_path):
    line = {
        "company": "A",
        "po_number": 1,
        "item_code": "X",
        "doc_date": "2025-01-01",
        "quantity": 5,
    }
    delivered = line | {
        "expected_deliv_date": "2025-01-10",
        "actual_deliv_date": "2025-01-12",
    }
    bad_key = line | {"po_number": "1.5"}
    late_df = export(
        spark,
        PURCHASES,
        *[row | {"load_date": date(2025, 9, 1)} for row in (line, delivered, bad_key)]
    )
    store = OrderLineStore(spark, str(tmp_path))
    store.apply(export(spark, PURCHASES, delivered, bad_key))
    apply_and_crash_before_upsert(store, late_df)
    store.apply(late_df)

    assert values(
        to_output_types(store.read()), "status", "quantity", "version_count"
    ) == [("late", 5, 2)]
    assert values(store.review.read(), "po_number", "item_code") == [(None, "X")]


@pytest.mark.parametrize(
    "job",
    [
        incremental.load_export_files,
        incremental.merge_sales_files,
        incremental.incremental_sales_refresh,
        incremental.product_master_upsert,
        incremental.purchase_line_upsert,
    ],
)
def test_job_is_idempotent(spark, concurrently, odd_dir, tmp_path, job):
    def check(job):
        output_dir = str(tmp_path / job.__name__)
        job(spark, odd_dir, output_dir)
        assert_matches_sql(
            job(spark, odd_dir, output_dir), odd_dir, statement(job.__name__)
        )

    concurrently(check)


@pytest.mark.parametrize("batch_count", [1, 5])
def test_product_upsert_is_independent_of_batch_count(spark, odd_dir, batch_count):
    products_df = incremental.product_master_upsert(
        spark, odd_dir, batch_count=batch_count
    )
    assert_matches_sql(products_df, odd_dir, statement("product_master_upsert"))

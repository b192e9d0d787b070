"""Test the CLI, published files and SQL views."""

import csv
import os
import shutil
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.functions.aging import BUCKETS
from tallyhouse.plans import sql_views
from tallyhouse.plans.publishing import REPORT_SHEETS
from tallyhouse.queries import catalog, publishing
from tallyhouse.queries.cross_checks import statement
from tallyhouse.sources.datasets import INVENTORY, PURCHASES, SALES
from tests.building import write_export_file, export, values
from tests.comparing import TABLES, assert_matches_sql, connect
from tests.odd_exports import generate_rows


def copy_exports(source, target, leaving_out=None):
    target.mkdir(parents=True)
    for table in set(TABLES) - {leaving_out}:
        path = f"{source}/{table}.parquet"
        (shutil.copytree if os.path.isdir(path) else shutil.copyfile)(
            path, target / f"{table}.parquet"
        )


def read_records(dataset_dir):
    """Read a dataset's CSV part files in filename order, as a downstream tool would."""
    rows = []
    for part in sorted(dataset_dir.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_output_datasets(output_dir):
    return {
        dataset_dir: sorted(map(str, read_records(dataset_dir)))
        for dataset_dir in output_dir.glob("*/*")
    }


def run_refresh(root, *options):
    return main(
        [
            "refresh",
            "--input-root",
            str(root / "data"),
            "--output-root",
            str(root / "out"),
            *options,
        ]
    )


@pytest.fixture(scope="module")
def root(spark, odd_dir, tmp_path_factory):
    """Run a refresh on the sample data and return the project directory."""
    project_dir = tmp_path_factory.mktemp("project")
    copy_exports(odd_dir, project_dir / "data" / "sample")
    assert run_refresh(project_dir, "--sample") == 0
    return project_dir


def test_refresh_writes_all_outputs_under_mode_directory(root):
    assert os.listdir(root / "out") == ["sample"]
    counts = {
        subdir.name: len(os.listdir(subdir))
        for subdir in (root / "out" / "sample").iterdir()
    }
    assert counts == {"processed": 6, "tables": 15, "dashboard": 9, "charts": 7}


def test_rerun_overwrites_output_and_stale_files_from_interrupted_run(root, capsys):
    output_dir = root / "out" / "sample"
    before = read_output_datasets(output_dir)
    (output_dir / "processed" / "fact_ar" / "_temporary").mkdir()
    (output_dir / "processed" / "fact_ar" / "part-99999.csv").write_text(
        "company\nleft over\n"
    )
    assert run_refresh(root, "--sample") == 0
    assert read_output_datasets(output_dir) == before
    assert sorted(capsys.readouterr().out.split()) == sorted(map(str, before))


def test_refresh_reports_missing_export_and_fails_before_writing(root, odd_dir, capsys):
    copy_exports(odd_dir, root / "data" / "raw", leaving_out="raw_ap")
    assert run_refresh(root) == 1
    assert "raw_ap is missing" in capsys.readouterr().err
    assert not (root / "out" / "private").exists()


def blanks_last_key(value):
    return value == "", value


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("monthly_sales_summary", lambda row: row["month"]),
        ("monthly_product_sales", lambda row: (row["month"], row["product_line"])),
        (
            "product_line_performance",
            lambda row: (int(row["revenue_rank"]), row["product_line"]),
        ),
        ("customer_performance", lambda row: -float(row["revenue_idr"])),
        (
            "purchase_supplier_product",
            lambda row: (
                -int(row["late_delivery_count"]),
                -float(row["purchase_quantity"]),
            ),
        ),
        ("purchase_price_trend", lambda row: (row["product_line"], row["month"])),
        (
            "late_delivery_categories",
            lambda row: (
                -int(row["late_delivery_count"]),
                -float(row["avg_delay_days"]),
            ),
        ),
        (
            "monthly_inventory_summary",
            lambda row: (
                row["month"],
                row["product_line"],
                blanks_last_key(row["warehouse"]),
            ),
        ),
        ("top_customers_overdue_ar", lambda row: -float(row["overdue_amount"])),
        ("top_suppliers_overdue_ap", lambda row: -float(row["overdue_amount"])),
        ("forecast_results", lambda row: (row["product_line"], row["forecast_month"])),
    ],
)
def test_reports_are_sorted_by_company_then_report_sort_key(root, name, order):
    keys = [
        (blanks_last_key(row["company"]), order(row))
        for row in read_records(root / "out/sample/tables" / name)
    ]
    assert len(keys) > 3 and keys == sorted(keys)


def test_aging_is_sorted_by_bucket_and_quality_report_by_status(root):
    aging = read_records(root / "out/sample/tables/ar_aging_summary")
    keys = [
        (
            [*BUCKETS, row["aging_bucket"]].index(row["aging_bucket"]),
            blanks_last_key(row["company"]),
        )
        for row in aging
    ]
    assert keys == sorted(keys)
    findings = read_records(root / "out/sample/tables/data_quality_report")
    keys = [(row["status"], row["table_name"], row["check_name"]) for row in findings]
    assert keys == sorted(keys)


def test_dashboard_and_charts_match_published_reports(root):
    output_dir = root / "out" / "sample"
    (kpis,) = read_records(output_dir / "tables/working_capital_kpis")
    summary = {
        row["metric"]: row["value"]
        for row in read_records(output_dir / "dashboard/Executive_Summary")
    }
    assert summary["Cash Conversion Cycle"] == kpis["cash_conversion_cycle_days"]
    assert (
        summary["Revenue IDR"]
        == kpis["revenue_idr"]
        == f"{Decimal(kpis['revenue_idr']):.4f}"
    )
    assert summary["Estimated COGS IDR"] == kpis["cogs_idr"]
    for sheet, report in REPORT_SHEETS.items():
        assert read_records(output_dir / "dashboard" / sheet) == read_records(
            output_dir / "tables" / report
        )
    forecast_rows = read_records(output_dir / "tables/forecast_results")
    chart_rows = read_records(output_dir / "charts/forecast_product_lines")
    assert [row["upper_bound"] for row in chart_rows] == [
        row["upper_bound"] for row in forecast_rows
    ]


def test_cli_run_sql_and_watch_commands(spark, small_dir, tmp_path, capsys):
    data_args = ["--data-dir", small_dir]
    assert (
        main(
            [
                "run",
                "reage_open_items",
                *data_args,
                "--as-of",
                "2040-01-01",
                "--csv",
                str(tmp_path / "aged"),
            ]
        )
        == 0
    )
    assert {row["new_bucket"] for row in read_records(tmp_path / "aged")} - {
        "Unknown"
    } == {"90+"}
    assert (
        main(["sql", "SELECT `table` || '!' FROM ap_aging_summary_sql", *data_args])
        == 0
    )
    assert "AP!" in capsys.readouterr().out
    assert (
        main(
            [
                "watch",
                "late_delivery_alerts",
                *data_args,
                "--output-dir",
                str(tmp_path / "alerts"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "alerts" / "table")).count() > 0
    assert main(["run", "clean_ar", *data_args, "--as-of", "2040-01-01"]) == 1
    assert "takes no --as-of" in capsys.readouterr().err


def test_cli_list_prints_every_entry_point(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(catalog())


def test_views_reflect_staging_table_updates(spark):
    def query_revenue():
        return values(
            session.sql(
                "SELECT revenue_idr, revenue_rank FROM product_line_performance_sql"
            )
        )

    session = spark.newSession()
    sql_views.define_views(session)
    assert query_revenue() == []
    sql_views.define_staging(session, {SALES: export(session, SALES, {"total_idr": 5})})
    assert query_revenue() == [(5, 1)]
    sales_df = export(
        session,
        SALES,
        {"total_idr": 1, "parent_name": "A"},
        {"total_idr": 2, "parent_name": "B"},
    )
    sql_views.define_staging(session, {SALES: sales_df})
    assert query_revenue() == [(1, 2), (2, 1)]

    with pytest.raises(Exception, match="made to fail"):
        sql_views.define_staging(
            session,
            {SALES: sales_df.withColumn("company", F.raise_error("made to fail"))},
        )
    assert query_revenue() == [(1, 2), (2, 1)]
    assert (
        "Exchange"
        not in session.table("fact_sales_sql")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_control_totals_match_source_rows_for_each_load(
    spark, odd_dir, empty_dir, tmp_path
):
    early_dir = tmp_path / "early"
    copy_exports(empty_dir, early_dir)
    for dataset in (SALES, PURCHASES, INVENTORY):
        write_export_file(
            early_dir,
            dataset,
            [
                row
                for row in generate_rows(dataset, 400)
                if row["load_date"] < date(2025, 7, 1)
            ],
        )
    totals_df = publishing.sql_views_follow_staging(spark.newSession(), odd_dir)
    for load_number, data_dir in enumerate([str(early_dir), odd_dir], start=1):
        load_totals_df = totals_df.filter(f"load_number = {load_number}").drop(
            "load_number"
        )
        assert_matches_sql(load_totals_df, data_dir, statement("sql_reporting_views"))

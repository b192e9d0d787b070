"""Tests for batch and streaming reads of exports with schema drift between files."""

import json

import pyarrow as pa
import pytest
from pyarrow import csv, orc, parquet

from tallyhouse.queries.cleaning import clean_sales
from tallyhouse.queries.streams import stream_clean_sales
from tallyhouse.sources.datasets import SALES
from tallyhouse.sources.exports import stream_export
from tallyhouse.streaming import jobs
from tests.building import write_export_file, values

REQUIRED = {"quantity": "1", "total_idr": "5", "moving_avg_cost": "2"}
WRITERS = {
    "parquet": parquet.write_table,
    "orc": orc.write_table,
    "csv": csv.write_csv,
    "json": lambda table, path: path.write_text(
        "\n".join(map(json.dumps, table.to_pylist()))
    ),
}
READERS = [(clean_sales, name) for name in WRITERS] + [
    (stream_clean_sales, name) for name in WRITERS if name != "csv"
]


def add_files(data_dir, file_format, *files):
    export_dir = data_dir / f"raw_sales.{file_format}"
    export_dir.mkdir(parents=True, exist_ok=True)
    for rows in files:
        name = f"day {len(list(export_dir.iterdir()))}.{file_format}"
        schema = pa.schema(dict.fromkeys(rows[0], pa.string()))
        WRITERS[file_format](
            pa.Table.from_pylist(rows, schema), export_dir / f"_{name}"
        )
        (export_dir / f"_{name}").rename(export_dir / name)
    return str(data_dir)


@pytest.mark.parametrize("order", [1, -1])
@pytest.mark.parametrize(("query", "file_format"), READERS)
def test_reads_files_with_missing_optional_columns_and_header_variants(
    spark, concurrently, tmp_path, query, file_format, order
):
    def check(query, file_format, order):
        alt_header_row = {
            "CustName": "B",
            "quantity": None,
            "TotalIDR": "6",
            "moving_avg_cost": "2",
        }
        files = [[REQUIRED], [REQUIRED | {"cust_name": "A"}], [alt_header_row]][::order]
        data_dir = add_files(
            tmp_path / f"{query.__name__} {file_format} {order}", file_format, *files
        )
        assert values(query(spark, data_dir), "cust_name", "total_idr") == [
            ("A", 5),
            ("B", 6),
            (None, 5),
        ]

    concurrently(check)


@pytest.mark.parametrize(
    ("query", "file_format"), [reader for reader in READERS if reader[1] != "json"]
)
def test_missing_required_column_raises_with_file_and_column_name(
    spark, concurrently, tmp_path, query, file_format
):
    def check(query, file_format):
        files = [REQUIRED], [{"quantity": "1", "moving_avg_cost": "2"}]
        data_dir = add_files(
            tmp_path / f"{query.__name__}-{file_format}", file_format, *files
        )
        with pytest.raises(Exception, match=f"1.{file_format} lacks .*total_idr"):
            query(spark, data_dir).collect()

    concurrently(check)


def test_duplicate_column_raises_with_file_and_column_name(spark, tmp_path):
    data_dir = add_files(
        tmp_path, "parquet", [REQUIRED], [REQUIRED | {"TotalIDR": "5"}]
    )
    with pytest.raises(
        Exception, match="1.parquet has more than one column for total_idr"
    ):
        clean_sales(spark, data_dir).collect()


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_stream_starts_on_empty_directory(spark, tmp_path, file_format):
    job = jobs.sales_facts(
        stream_export(spark, add_files(tmp_path, file_format), SALES),
        str(tmp_path / "output"),
    )
    query = job.start("100 milliseconds")
    try:
        full_row = (
            dict.fromkeys([*SALES.cells, "load_date"]) | REQUIRED | {"cust_name": "A"}
        )
        add_files(
            tmp_path,
            file_format,
            [full_row if file_format == "csv" else REQUIRED | {"CustName": "A"}],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.read(), "cust_name", "total_idr") == [("A", 5)]


def test_stream_partition_count_is_independent_of_initial_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.minPartitionNum": "8"})
    write_export_file(
        tmp_path, SALES, [{"item_name": f"{i**9:x}"} for i in range(60_000)]
    )
    early_stream = stream_export(spark, str(tmp_path), SALES)
    partition_counts = []
    for _ in range(23):
        write_export_file(tmp_path, SALES, [REQUIRED])
    for name, stream in {
        "early": early_stream,
        "late": stream_export(spark, str(tmp_path), SALES),
    }.items():
        writer = stream.writeStream.foreachBatch(
            lambda df, _: partition_counts.append(df.rdd.getNumPartitions())
        )
        writer.option("checkpointLocation", str(tmp_path / name)).trigger(
            availableNow=True
        ).start().awaitTermination()
    assert partition_counts[0] == partition_counts[1] > 4

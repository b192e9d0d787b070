"""Builders for small test exports. All companies, people and amounts in the tests are fictional."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.operators.cleaning import clean

FILE_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "dataset": pa.string(),
        "load_date": pa.date32(),
        "csv_text": pa.string(),
    }
)


def build_export_table(dataset, rows):
    """Build an export with all columns. Omitted values are null, except that the arrival column has a default."""
    columns = {
        name: pa.array(
            [None if row.get(name) is None else str(row[name]) for row in rows],
            pa.string(),
        )
        for name in dataset.cells
    }
    if dataset.arrival == "load_date":
        columns["load_date"] = pa.array(
            [row.get("load_date", date(2025, 1, 1)) for row in rows], pa.date32()
        )
    if dataset.arrival == "src_order":
        columns["src_order"] = pa.array(
            [row.get("src_order", idx) for idx, row in enumerate(rows)], pa.int64()
        )
    return pa.table(
        {
            "oustanding" if name == "outstanding" else name: array
            for name, array in columns.items()
        }
    )


def export(spark, dataset, *rows):
    return spark.createDataFrame(build_export_table(dataset, rows))


def facts(spark, dataset, *rows):
    return clean(export(spark, dataset, *rows), dataset)


def write_export_file(data_dir, dataset, rows):
    """Write a new Parquet file to the export's directory."""
    export_dir = data_dir / f"{dataset.export}.parquet"
    export_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(export_dir.iterdir()))}.parquet"
    # Write under a hidden name, then rename, so a running stream never sees a partial file.
    pq.write_table(build_export_table(dataset, rows), export_dir / f"_{file_name}")
    (export_dir / f"_{file_name}").rename(export_dir / file_name)


def build_file_table(files, first_id=1):
    """Build an ``export_files`` table from (dataset, CSV text) pairs."""
    rows = [
        dict(
            zip(
                FILE_SCHEMA.names,
                (file_id, f"{file_id}.csv", dataset, date(2026, 2, 1), csv_text),
            )
        )
        for file_id, (dataset, csv_text) in enumerate(files, start=first_id)
    ]
    return pa.Table.from_pylist(rows, FILE_SCHEMA)


def values(df, *columns):
    """Collect rows as tuples in ascending order, nulls last. Return scalars if a single column is requested."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows

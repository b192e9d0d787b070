"""Tests for export readers, CSV round trips, stored tables and work folders."""

import csv
import json
import os
from datetime import date
from decimal import Decimal
from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhouse.plans.loading import load
from tallyhouse.sources import storage
from tallyhouse.sources.datasets import AR, PRODUCTS
from tallyhouse.sources.export_files import MissingExportError
from tallyhouse.sources.exports import read_export
from tallyhouse.sources.outputs import write_dataset
from tallyhouse.sources.stored_tables import BatchTable, KeyedTable
from tests.building import values

PRODUCT_VERSIONS = [
    {"ItemCode": "007", " Item Name ": "Old", "AVGCOST": "1,000"},
    {"ItemCode": "007", " Item Name ": 'New, "better"\nblend \\', "AVGCOST": "2 000.5"},
    {"ItemCode": "007", " Item Name ": "Old", "AVGCOST": "1,000"},
]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_exports_are_read_in_any_format_and_in_file_order(spark, tmp_path, file_format):
    path = tmp_path / f"raw_products.{file_format}"
    if file_format == "csv":
        with path.open("w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file).writerows(
                [PRODUCT_VERSIONS[0], *[row.values() for row in PRODUCT_VERSIONS]]
            )
    elif file_format == "json":
        path.write_text("\n".join(map(json.dumps, PRODUCT_VERSIONS)))
    else:
        spark.createDataFrame(pa.Table.from_pylist(PRODUCT_VERSIONS)).write.save(
            str(path), format=file_format
        )
    products_df = load(spark, str(tmp_path), PRODUCTS)
    assert values(products_df, "item_code", "item_name", "avg_cost") == [
        ("007", 'New, "better"\nblend \\', 2000.5)
    ]


def test_missing_export_error_includes_export_name(spark, tmp_path):
    with pytest.raises(MissingExportError, match="raw_ar"):
        read_export(spark, str(tmp_path), AR)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    special_tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        " ",
        "\t",
        "'",
        "\x00",
        "化",
        "\N{BOM}",
        "null",
    ]
    texts = [f"{a}{b}x{c}" for a, b, c in product(special_tokens, repeat=3)] + [
        "text",
        '""',
        "y" * 100_000,
        None,
    ]
    rows = [
        (text, (i - 9) * 1e9 / 7, date(1678 + i % 500, 2, 3), i % 2 == 0, text)
        for i, text in enumerate(texts)
    ]
    rows.append((None,) * 5)
    df = spark.createDataFrame(
        rows, "text string, amount double, day date, flag boolean, last string"
    )
    assert (
        write_dataset(df.coalesce(1), str(tmp_path / "new" / "table")).collect() == rows
    )

    (part_file,) = (tmp_path / "new" / "table").glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert header == df.columns
    assert [record[0] for record in records[:-2]] == texts[:-1]
    assert (records[0][2], records[-1]) == ("1678-02-03", [""] * 5)


def test_amounts_are_written_exactly_without_scientific_notation(spark, tmp_path):
    amount_strings = ["0.00000000", "-0.00000001", "12345678901234567890.12345678"]
    amounts_df = spark.createDataFrame(
        [(Decimal(text),) for text in amount_strings], "amount decimal(38,8)"
    ).coalesce(1)
    assert (
        write_dataset(amounts_df, str(tmp_path / "amounts")).collect()
        == amounts_df.collect()
    )
    assert next(tmp_path.glob("amounts/*.csv")).read_text().split() == [
        "amount",
        *amount_strings,
    ]


@pytest.mark.parametrize("name", ["plain", "odd [1] {a,b}"])
def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path, name):
    notes_path = tmp_path / name / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_dataset(spark.range(1), str(notes_path.parent), replace=True)
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_dataset(spark.range(1), str(notes_path), replace=True)
    assert notes_path.read_text() == "keep me"


def test_dataset_is_overwritten_only_when_replace_is_set(spark, tmp_path):
    folder = str(tmp_path / "odd [1]")
    write_dataset(spark.range(5), folder)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_dataset(spark.range(2), folder)
    assert values(
        write_dataset(spark.range(2), folder, "parquet", replace=True), "id"
    ) == [0, 1]


def test_uncommitted_batch_is_ignored_and_rewritten_on_retry(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert table.read().collect() == []
    table.append(1, spark.range(2))
    table.append(2, spark.range(50, 60))
    next(tmp_path.glob("batch=2/*/_SUCCESS")).unlink()
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert (table.batches(), values(table.read(), "id")) == ([1], [0, 1])

    table.append(table.next_batch(), spark.range(2, 3))
    table.append(2, spark.range(99))
    assert values(table.read()) == [(0, 1), (1, 1), (2, 2)]


def test_reader_discovers_new_batches_without_relisting_known_batches(
    spark, tmp_path, monkeypatch
):
    writer, reader = (BatchTable(spark, str(tmp_path), "id bigint") for _ in range(2))
    writer.append(1, spark.range(1))
    assert reader.batches() == [1]
    patterns, original_matching = [], storage.matching
    monkeypatch.setattr(
        storage,
        "matching",
        lambda *args: patterns.append(args[-1]) or original_matching(*args),
    )
    writer.append(2, spark.range(1))
    assert reader.batches() == [1, 2] and not any(
        "=*" in pattern for pattern in patterns
    )


def test_batch_ids_must_increase(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(10, spark.range(1))
    with pytest.raises(ValueError, match="Batch 9"):
        table.append(9, spark.range(1))


def test_snapshots_preserve_keyed_table_contents(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key bigint, value int", ["key"], snapshot_every=2
    )
    expected = {}
    for batch_id in range(5):
        keys_df = spark.range(batch_id, 8, batch_id + 1).select(
            F.nullif("id", F.lit(5)).alias("key")
        )
        table.upsert(batch_id, keys_df.withColumn("value", F.lit(-batch_id)))
        expected |= dict.fromkeys(values(keys_df, "key"), -batch_id)
        assert sorted(table.read().collect(), key=str) == sorted(
            expected.items(), key=str
        )
    assert not any("changes/batch=3" in file for file in table.read().inputFiles())


def test_scratch_folder_is_under_shared_folder_and_cleanup_preserves_siblings(spark):
    sibling_df = storage.store(spark.range(2), storage.new_work_folder(spark, "test"))
    with storage.scratch_folder(spark, "test") as folder:
        assert os.path.dirname(folder) == storage.get_shared_folder(spark)
        assert storage.store(spark.range(3), f"{folder}/table").count() == 3
    assert not storage.exists(spark, folder)
    assert sibling_df.count() == 2


def test_cluster_work_folder_requires_shared_storage():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_work_folder(cluster_session, "test")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///work/"
    assert storage.new_work_folder(cluster_session, "test").startswith(
        "hdfs:///work/tallyhouse-test-"
    )

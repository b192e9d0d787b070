"""Synthetic exports with deliberately dirty data: nulls in every column, malformed values, ties and duplicates.

Values are sampled from small pools so that keys collide and sums tie or cancel out. A third of each table
consists of duplicates of a single row.
"""

import csv
import io
import random
from datetime import date

import pyarrow.parquet as pq

from tallyhouse.sources.datasets import AP, AR, DATASETS, PAYMENTS, ColumnKind
from tests.building import write_export_file, build_file_table

BLANKS = [None, "", " nan ", "None"]
NAMES = ["Alfa", " Alfa\N{NBSP}", "alfa", 'B, "b" \\', "Line\nbreak"]
NAMES += ["\N{IDEOGRAPHIC SPACE}化学\t", "\U0001f9ea", "\uff21", "Unknown"]
LABELS = [
    "Not Due",
    "1 - 30 DAYS",
    "31\N{EN DASH}60",
    "61 To 90",
    "> 90",
    "Disputed",
    "disputed",
]
NUMBERS = [
    "0",
    "1",
    "-1",
    "1,000",
    "1000",
    " 1e3 ",
    "-1 000",
    "30",
    "30.5",
    "91",
    ".00005",
    "inf",
    "(450)",
    "1e14",
]
DATES = [
    *[f"2025-{month:02}-15" for month in (1, 2, 3, 5, 8, 9)],
    *[
        "45672",
        "45672.75",
        "15/01/2025",
        "2025/09/30",
        " 2025-09-30 23:59:59",
        "2024-12-31",
    ],
    *["2025-02-30", "9999-12-31", "TBA"],
]
LOAD_DATES = [date(2025, 6, 30), date(2025, 7, 1), date(2025, 12, 31), date(2026, 1, 1)]


def generate_rows(dataset, num_rows, seed=0):
    """Generate ``num_rows`` rows of dirty data for a dataset."""
    rng = random.Random(f"{dataset.name}{seed}")

    def sample_value(column):
        candidates = {ColumnKind.TEXT: NAMES, ColumnKind.DATE: DATES}.get(
            dataset.cells[column], NUMBERS
        )
        candidates = {"company": NAMES[:3], "aging_bucket": LABELS}.get(
            column, candidates
        )
        return rng.choice(BLANKS if rng.random() < 0.15 else candidates)

    rows = []
    for index in range(num_rows):
        if index % 3 == 0:
            row = {column: sample_value(column) for column in dataset.cells}
        elif index % 3 == 1:
            row = rows[0]
        else:
            changed_column = rng.choice(list(dataset.cells))
            row = rng.choice(rows) | {changed_column: sample_value(changed_column)}
        rows.append(
            row | {"load_date": rng.choice(LOAD_DATES), "src_order": 7 * index - 50}
        )
    return rows


def write(data_dir, rows):
    """Write all tables, splitting each export in ``DATASETS`` into two files, and return the directory path."""
    files = []
    for dataset in DATASETS:
        records = generate_rows(dataset, rows)
        write_export_file(data_dir, dataset, records[::2])
        write_export_file(data_dir, dataset, records[1::2])
        if records:
            files += _build_export_files(
                dataset, records[:30] + generate_rows(dataset, 30, seed=1)
            )
    write_export_file(data_dir, PAYMENTS, _generate_transfers(rows))
    pq.write_table(build_file_table(files), data_dir / "export_files.parquet")
    return str(data_dir)


def _generate_transfers(num_rows):
    """Generate dirty transfer rows, most of which reference an instalment in the generated AR and AP ledgers."""
    rng = random.Random(0)
    transfers = generate_rows(PAYMENTS, num_rows)
    matched_transfers = [
        rng.choice(transfers)
        | row
        | {"ledger": ledger.name.upper(), "payment_date": row["payment_date_1"]}
        for ledger in (AR, AP)
        for row in generate_rows(ledger, num_rows)[: num_rows // 2]
    ]
    return transfers + matched_transfers


def _build_export_files(dataset, rows):
    def to_csv(columns, line_terminator="\n"):
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_terminator)
        writer.writerow([column.title().replace("_", " ") for column in columns])
        writer.writerows([row.get(column) for column in columns] for row in rows)
        return buffer.getvalue()

    columns = list(dataset.cells)
    contents = [
        to_csv(columns),
        "\N{BOM} \t\r\n"
        + to_csv(columns[::-1] + ["remark"], "\r\n")
        + "\r\nEnd of report",
        to_csv(columns[1:])[:-40],
        to_csv(columns + ["company"]),
        to_csv(columns[:2]),
        '"' + to_csv(columns),
        None,
        " \n",
    ]
    return [(dataset.name, content) for content in contents] + [
        (dataset.name.upper(), contents[0]),
        (None, None),
    ]

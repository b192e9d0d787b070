"""Test column expressions against explicit cases and Python reference implementations."""

import csv
import io
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import aging, cells, csv_text
from tallyhouse.functions.currency import format_compact_amount
from tallyhouse.functions.headers import normalize_header, standard_name_of
from tallyhouse.functions.measures import is_mismatch, safe_divide
from tallyhouse.functions.months import month_number, month_from_number

WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, expression, inputs):
    """Load the inputs into a ``cell`` column and return a mapping from each input to the expression's result."""
    df = spark.createDataFrame(
        pa.table({"cell": pa.array(list(inputs), pa.string())})
    ).repartition(1)
    return dict(df.select("cell", expression).collect())


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_text_trims_whitespace_and_normalizes_nulls(spark, either_ansi_mode):
    expected = {
        "a": "a",
        "\t a  b\n": "a  b",
        "\N{NBSP}é\N{IDEOGRAPHIC SPACE}": "é",
        "à": "à",
        "~x~": "~x~",
        "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
        WHITE_SPACE + "x" + WHITE_SPACE: "x",
        "NaN": "NaN",
        "none": "none",
        **dict.fromkeys([None, "", " ", "nan", " None ", WHITE_SPACE]),
    }
    assert evaluate(spark, cells.text("cell"), expected) == expected


def test_text_preserves_long_internal_whitespace(spark):
    inner = "a" + " " * 200_000 + "b"
    assert list(evaluate(spark, cells.text("cell"), [f" {inner} "]).values()) == [inner]


@few_large_examples
@given(
    st.lists(
        st.text(WHITE_SPACE + "nanNoeà化\x1c~", max_size=6), min_size=100, max_size=200
    )
)
def test_text_matches_python_reference(spark, inputs):
    trimmed = {cell: cell.strip(WHITE_SPACE) for cell in inputs}
    expected = {
        cell: None if text in ("", "nan", "None") else text
        for cell, text in trimmed.items()
    }
    assert evaluate(spark, cells.text("cell"), inputs) == expected


def test_number_parsing(spark, either_ansi_mode):
    valid_cases = {
        "1,234.5": "1234.5",
        "\t7\N{NBSP}": "7",
        "- 1 000": "-1000",
        "+.5": "0.5",
        "5.": "5",
        "2E+03": "2000",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.000049999999999999999": "0",
        "99999999999999.9999": "99999999999999.9999",
        "0" * 50 + "1": "1",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid = [
        None,
        "",
        "nan",
        "NaN",
        "inf",
        "1d",
        "1.5f",
        "(450)",
        "250-",
        "1.2.3",
        "-",
        ".",
        "1e",
        "0x10",
    ]
    invalid += [
        "1\t2",
        "1\N{NBSP}000",
        "١٢",
        "1e14",
        "99999999999999.99995",
        "1e999999999999",
        "9" * 60,
    ]
    expected = {
        cell: Decimal(value) for cell, value in valid_cases.items()
    } | dict.fromkeys(invalid)
    assert evaluate(spark, cells.number("cell"), expected) == expected


@few_large_examples
@given(st.lists(st.text("0123459 ,.+-eE\t", max_size=7), min_size=100, max_size=200))
def test_number_parsing_matches_python_reference(spark, inputs):
    def parse_number(cell):
        cleaned = re.sub("[, ]", "", cell.strip())
        if (
            not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned)
            or abs(float(cleaned)) >= 1e14
        ):
            return None
        return Decimal(cleaned).quantize(
            Decimal("0.0001"), ROUND_HALF_UP, Context(prec=40)
        )

    assert evaluate(spark, cells.number("cell"), inputs) == {
        cell: parse_number(cell) for cell in inputs
    }


def test_whole_number_parsing(spark, either_ansi_mode):
    expected = {
        "7000001": 7000001,
        "7,000,001.0": 7000001,
        "-3": -3,
        "1e3": 1000,
        "7.00001": 7,
    }
    expected |= dict.fromkeys(["7.5", "x", None, "1" + "0" * 14])
    assert evaluate(spark, cells.whole_number("cell"), expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_date_parsing(spark, configure, either_ansi_mode, zone):
    configure({"spark.sql.session.timeZone": zone})
    expected = {
        **dict.fromkeys(
            ["45000", "45000.75", " +45000\t", "4.5e4", "45000.99999999999999999"],
            date(2023, 3, 15),
        ),
        **dict.fromkeys(
            ["2024-01-05", "2024-01-05 23:59:59", "2024/01/05"], date(2024, 1, 5)
        ),
        "\N{IDEOGRAPHIC SPACE}05/01/2024 ": date(2024, 1, 5),
        "2024": date(1905, 7, 16),
        "1": date(1899, 12, 31),
        "80000": date(2119, 1, 11),
        "1678-01-01": date(1678, 1, 1),
        "31/12/2261": date(2261, 12, 31),
        "2011-12-30 12:00:00": date(2011, 12, 30),
        **dict.fromkeys(
            [
                None,
                "",
                "TBA",
                "0",
                "0.999",
                "-1",
                "80000.01",
                "45,000",
                "20240315",
                "1e-999999999",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-02-30",
                "2024-1-5",
                "2024-01",
                "01/13/2024",
                "1677-12-31",
                "2262-01-01",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-05T10:00:00",
                "2024-01-05 24:00:00",
                "2024-01-05 10:00",
                "2024/01/05 10:00:00",
            ]
        ),
    }
    assert evaluate(spark, cells.date("cell"), expected) == expected


def test_serial_dates_round_trip(spark):
    serials_df = spark.range(1, 80001).withColumn("cell", F.col("id").cast("string"))
    assert (
        serials_df.filter(
            cells.to_serial_date(cells.date("cell")) == F.col("id")
        ).count()
        == 80000
    )


def test_date_parsing_accepts_only_supported_years(spark):
    parsed = evaluate(
        spark, cells.date("cell"), [f"{year:04}-06-01" for year in range(10000)]
    )
    assert sorted(day.year for day in parsed.values() if day) == list(range(1678, 2262))


def test_month_numbers_are_consecutive_across_years(spark):
    next_month = month_from_number(month_number(cells.date("cell")) + 1)
    expected = {
        "2024-11-30": date(2024, 12, 1),
        "2024-12-31": date(2025, 1, 1),
        None: None,
    }
    assert evaluate(spark, next_month, expected) == expected


def test_header_normalization_matches_in_python_and_spark(spark):
    expected = {
        "PriceUSD": "price_usd",
        " Price (USD) ": "price_usd",
        "PaymentDate.1": "payment_date_1",
        "PONumber": "po_number",
        "MAPCOST": "map_cost",
        "AVGCOST": "avg_cost",
        "Oustanding": "outstanding",
        "OldOustanding": "old_oustanding",
        "U_Remark2Text": "u_remark2_text",
        "Réf. No": "r_f_no",
        "#": "",
    }
    assert {header: normalize_header(header) for header in expected} == expected
    assert evaluate(spark, standard_name_of(F.col("cell")), expected) == expected
    assert all(normalize_header(name) == name for name in expected.values())


def test_buckets_from_days(spark):
    expected = {
        "-3": "Current",
        "0": "Current",
        "0.5": "1-30",
        "30": "1-30",
        "30.5": "31-60",
        "60": "31-60",
    }
    expected |= {"90": "61-90", "90.0001": "90+", None: None}
    assert (
        evaluate(spark, aging.bucket_from_days(cells.number("cell")), expected)
        == expected
    )


def test_buckets_from_labels(spark):
    expected = {
        "Not Due": ("Current", 0),
        "1 - 30 DAYS": ("1-30", 1),
        "31 to 60 days": ("31-60", 2),
        "61-90": ("61-90", 3),
        "> 90": ("90+", 4),
        "31\N{EN DASH}60": ("31\N{EN DASH}60", 5),
        "Disputed": ("Disputed", 5),
        None: ("Unknown", 5),
    }
    bucket = aging.bucket_from_label(F.col("cell"))
    assert (
        evaluate(spark, F.struct(bucket, aging.bucket_order(bucket)), expected)
        == expected
    )


def test_compact_amount_formatting(spark):
    expected = {
        "2400000000": "2.4B IDR",
        "-15000000": "-15.0M IDR",
        "1250000": "1.2M IDR",
        "1350000": "1.4M IDR",
        "1250000000.0001": "1.3B IDR",
        "99000000000000": "99000.0B IDR",
        "999990": "1000.0K IDR",
        "1000": "1.0K IDR",
        "999.7": "1,000 IDR",
        "2.5": "2 IDR",
        "-0.2": "-0 IDR",
        "0": "0 IDR",
        None: None,
    }
    assert (
        evaluate(spark, format_compact_amount(cells.number("cell")), expected)
        == expected
    )


def test_safe_divide_by_zero_returns_null(spark, either_ansi_mode):
    expected = {"0": None, None: None, "4": 0.25}
    assert (
        evaluate(spark, safe_divide(F.lit(1), cells.number("cell")), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("expected_amount", "verdicts"),
    [
        ("10", {"11": False, "11.0001": True, "8.9999": True, None: False}),
        ("-1000", {"-1020": False, "-1020.0001": True, "-980": False}),
        ("1e27", {"5": True}),
        (None, {"5": False}),
    ],
)
def test_mismatch_requires_exceeding_both_tolerances(spark, expected_amount, verdicts):
    mismatch = is_mismatch(
        cells.number("cell"), F.lit(expected_amount).cast("decimal(37,8)"), allowance=1
    )
    assert evaluate(spark, mismatch, verdicts) == verdicts


def test_csv_field_parsing(spark):
    long_field = 'x"' * 50_000
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",\\,""': ["a,b", 'say "hi"', "\\", ""],
        '"' + long_field.replace('"', '""') + '"': [long_field],
        **dict.fromkeys(['"open,b', 'a"b,c', '"a"b,c', ' "a",b', None]),
    }
    assert evaluate(spark, csv_text.parse_fields(F.col("cell")), expected) == expected


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=4), min_size=1, max_size=4),
        min_size=30,
        max_size=60,
    )
)
def test_csv_fields_round_trip_with_stdlib_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = dict(zip(buffer.getvalue().splitlines(), records))
    assert evaluate(spark, csv_text.parse_fields(F.col("cell")), expected) == expected


def test_header_is_first_non_blank_line(spark):
    expected = {
        "\N{BOM} \t\r\n\n a,b\r\n1,2": " a,b",
        "a": "a",
        **dict.fromkeys([None, "", "\N{BOM}", " \n\t"]),
    }
    assert evaluate(spark, csv_text.header_line(F.col("cell")), expected) == expected

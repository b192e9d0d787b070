"""Test bucketed ranking, running totals and percentiles against Python reference implementations."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import ranking
from tests.building import values

SCHEMA = pa.schema(
    {"team": pa.string(), "name": pa.string(), "amount": pa.decimal128(38, 8)}
)
TINY = Decimal("1e-8")


def make_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


@pytest.fixture(scope="module")
def rows():
    """Generate rows where a third of the amounts tie, a third differ beyond double precision and a third vary widely."""
    rng = random.Random(1)
    amounts = [Decimal(25)] * 200 + [
        10**15 + rng.randrange(50) * TINY for _ in range(200)
    ]
    amounts += [
        Decimal(rng.randint(-999, 999)).scaleb(rng.randint(-8, 12)) for _ in range(200)
    ]
    return [
        (rng.choice(["a", "a", "b", None]), f"n{i:03}", amount)
        for i, amount in enumerate(amounts)
    ]


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_dense_ranks(spark, rows):
    ranked_df = ranking.with_dense_ranks(make_df(spark, rows), ["team"], rank="amount")
    expected = [
        (
            name,
            len(
                {other for group, _, other in rows if group == team and other >= amount}
            ),
        )
        for team, name, amount in rows
    ]
    assert values(ranked_df, "name", "rank") == expected


def test_running_totals(spark, rows):
    order = [F.desc("amount"), F.asc("name")]
    totals_df = ranking.with_running_totals(
        make_df(spark, rows), ["team"], order, place=F.lit(1), sum=F.col("amount")
    )
    expected = []
    for team in ("a", "b", None):
        team_rows = sorted(
            (row for row in rows if row[0] == team), key=lambda row: (-row[2], row[1])
        )
        sums = list(accumulate(amount for _, _, amount in team_rows))
        expected += [
            (name, i + 1, sums[i], sums[-1]) for i, (_, name, _) in enumerate(team_rows)
        ]
    assert values(totals_df, "name", "place", "sum", "sum_overall") == sorted(expected)


@pytest.mark.parametrize("fraction", ["0", "0.2", "0.8", "1"])
@pytest.mark.parametrize("every", [1, 100, 600])
def test_compare_to_percentile(spark, rows, fraction, every):
    amounts = sorted(Fraction(amount) for _, _, amount in rows[::every])
    index, weight = divmod(Fraction(fraction) * (len(amounts) - 1), 1)
    threshold = amounts[index] + (
        weight and weight * (amounts[index + 1] - amounts[index])
    )

    percentile = ranking.exact_percentiles(
        make_df(spark, rows[::every]), amount=Decimal(fraction)
    ).scalar()
    df = make_df(spark, rows).withColumn("percentile", percentile)
    result_df = df.withColumn(
        "side", ranking.compare_to_percentile(F.col("amount"), F.col("percentile"))
    )
    assert values(result_df, "name", "side") == [
        (name, (amount > threshold) - (amount < threshold)) for _, name, amount in rows
    ]


def test_compare_to_percentile_handles_amounts_too_large_for_exact_arithmetic(spark):
    df = make_df(
        spark, [("a", str(power), Decimal(10) ** power) for power in (25, 26, 27)]
    )
    percentile = ranking.exact_percentiles(df, amount=Decimal("0.5")).scalar()
    comparison = ranking.compare_to_percentile(F.col("amount"), F.col("percentile"))
    assert values(
        df.withColumn("percentile", percentile).withColumn("side", comparison), "side"
    ) == [-1, 0, 1]


def test_top_rows_break_ties_by_code_point(spark):
    df = make_df(
        spark, [("a", name, Decimal(1)) for name in ("\U0001f9ea", "\uff21", "b", "B")]
    )
    top_df = ranking.top_rows(df, [-F.col("amount"), "name"], 3)
    assert values(top_df, "place", "name") == [(1, "B"), (2, "b"), (3, "\uff21")]

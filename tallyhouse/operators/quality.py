"""Data quality checks on the cleaned tables. Checks only report issues; they never fail a job or drop rows.

Each table is scanned once, regardless of the number of checks. The scan counts rows per combination of check
results and per business key, and all findings are aggregated from these counts.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import is_mismatch, or_zero, safe_divide, sum_or_zero
from tallyhouse.operators.frames import null_safe_join, summarize, union_all
from tallyhouse.operators.ranking import top_rows
from tallyhouse.sources.datasets import (
    AP,
    AR,
    INVENTORY,
    PRODUCTS,
    PURCHASES,
    SALES,
    Dataset,
)

# Columns that should uniquely identify a row.
BUSINESS_KEYS = {
    SALES: ("company", "inv_date", "cust_name", "item_code", "quantity", "total_idr"),
    PURCHASES: ("company", "po_number", "item_code", "doc_date"),
    INVENTORY: ("company", "movement_date", "item_code", "warehouse"),
    AR: ("company", "inv_number", "card_name"),
    AP: ("company", "inv_number", "card_name"),
    PRODUCTS: ("company", "item_code"),
}

# Date columns that reports depend on.
REPORTING_DATES = {
    SALES: ("inv_date",),
    PURCHASES: ("doc_date", "expected_deliv_date", "actual_deliv_date"),
    INVENTORY: ("movement_date",),
    AR: ("inv_date", "inv_due_date"),
    AP: ("inv_date", "inv_due_date"),
}

# Columns whose negative values are flagged for review.
NEGATIVE_CHECK_COLUMNS = {
    SALES: ("quantity", "total_usd", "total_idr"),
    PURCHASES: ("quantity", "price_usd"),
    INVENTORY: ("on_hand_qty", "inventory_value_idr"),
    AR: ("doc_total", "paid_to_date", "outstanding"),
    AP: ("doc_total", "paid_to_date", "outstanding"),
}

# Differences up to these amounts are treated as rounding errors.
CURRENCY_TOLERANCES = {"usd": 1, "idr": 1000}

_KEY_CHECK = "duplicate_key_check"
_CHECK_METADATA_SCHEMA = "array<struct<table: string, name: string, details: string, severity: string, quiet: boolean>>"


@dataclass(frozen=True)
class Check:
    """A row-level check. ``{count}`` in ``details`` is a placeholder for the number of issues.

    Any issue sets the status to WARN, or FAIL if the severity is ``high``. A ``quiet`` check is reported only
    if it has issues.
    """

    name: str
    is_issue: Column
    details: str
    severity: str = "medium"
    quiet: bool = False


Rule = Callable[[Dataset, DataFrame], list[Check]]


def missing_values(dataset: Dataset, table: DataFrame) -> list[Check]:
    """Build a null check for each column. Columns without nulls are omitted from the report."""
    return [
        Check(
            f"missing_values:{name}",
            F.isnull(name),
            f"{{count}} missing values in {name}",
            quiet=True,
        )
        for name in table.columns
    ]


def invalid_dates(dataset: Dataset, table: DataFrame) -> list[Check]:
    """Build checks for missing or unparseable values in the reporting date columns."""
    return [
        Check(
            f"invalid_or_missing_date:{name}",
            F.isnull(name),
            f"Null dates after parsing in {name}",
        )
        for name in REPORTING_DATES.get(dataset, ())
        if name in table.columns
    ]


def negative_values(dataset: Dataset, table: DataFrame) -> list[Check]:
    """Build checks for negative quantities, prices and balances."""
    return [
        Check(f"negative_values:{name}", F.col(name) < 0, f"Negative values in {name}")
        for name in NEGATIVE_CHECK_COLUMNS.get(dataset, ())
        if name in table.columns
    ]


def reconciliations(dataset: Dataset, table: DataFrame) -> list[Check]:
    """Build checks that sales totals match quantity times price, and balances match document total less payments."""
    if dataset is SALES:
        return [
            Check(
                f"sales_total_{currency}_reconciliation",
                is_total_mismatch(currency),
                f"total_{currency} should approximately equal quantity * price_{currency}",
            )
            for currency in CURRENCY_TOLERANCES
        ]
    if dataset in (AR, AP):
        expected_outstanding = F.col("doc_total") - F.col("paid_to_date")
        return [
            Check(
                "outstanding_reconciliation",
                is_mismatch(
                    F.col("outstanding"),
                    expected_outstanding,
                    CURRENCY_TOLERANCES["idr"],
                ),
                "outstanding should approximately equal doc_total - paid_to_date",
            )
        ]
    return []


STANDARD_RULES = (missing_values, invalid_dates, negative_values, reconciliations)


def is_total_mismatch(currency: str) -> Column:
    """Flag sales lines whose ``usd`` or ``idr`` total differs from quantity times price beyond the tolerance."""
    expected = F.col("quantity") * F.col(f"price_{currency}")
    return is_mismatch(
        F.col(f"total_{currency}"), expected, CURRENCY_TOLERANCES[currency]
    )


def quality_report(
    tables: Mapping[Dataset, DataFrame],
    rules: Sequence[Rule] = STANDARD_RULES,
    check_keys: bool = True,
) -> DataFrame:
    """Return one row per table and check, or a placeholder row if no checks apply. Runs the full suite by default.

    The duplicate key check counts all rows that share a business key, including the first occurrence.
    """
    table_checks, count_dfs = [], []
    for dataset, table in tables.items():
        checks = [check for rule in rules for check in rule(dataset, table)]
        keys = [
            name
            for name in BUSINESS_KEYS.get(dataset, ())
            if check_keys and name in table.columns
        ]
        if check_keys and not keys:
            checks.append(
                Check(
                    _KEY_CHECK,
                    F.lit(False),
                    "The table has none of its key columns.",
                    "low",
                )
            )
        key_check = Check(
            _KEY_CHECK, F.col("count") > 1, f"Duplicate rows on keys: {', '.join(keys)}"
        )
        if checks or keys:
            count_dfs.append(
                _count_check_results(
                    table, checks, keys, key_check, first_number=len(table_checks)
                )
            )
        table_checks += [
            (dataset.table, check)
            for check in ([*checks, key_check] if keys else checks)
        ]
    if not table_checks:
        table_checks = [
            (
                "all_tables",
                Check(
                    "validation_suite",
                    F.lit(False),
                    "No rule applies to these tables.",
                    "low",
                ),
            )
        ]

    spark = next(iter(tables.values())).sparkSession
    # Seed every check with a zero count so that checks on empty tables still appear in the report.
    zero_counts = spark.range(0, len(table_checks), 1, 1).selectExpr(
        "int(id) AS number", "false AS is_issue", "0L AS count"
    )
    counts = summarize(
        union_all([zero_counts, *count_dfs]),
        ["number"],
        records_checked=sum_or_zero("count"),
        issue_count=sum_or_zero(F.when(F.col("is_issue"), F.col("count"))),
    )
    return _add_check_metadata(counts, table_checks)


def run_row_checks(
    tables: Mapping[Dataset, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Build the quality report for the given rules, without duplicate key checks."""
    return quality_report(tables, rules, check_keys=False)


def run_duplicate_key_checks(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Build the quality report for duplicate business keys only."""
    return quality_report(tables, rules=())


def prioritize_findings(report: DataFrame, limit: int = 25) -> DataFrame:
    """Return the top findings for triage, ordered by status and then by descending issue count."""
    return top_rows(
        report, ["status", -F.col("issue_count"), "table_name", "check_name"], limit
    )


def sales_exceptions(sales: DataFrame) -> DataFrame:
    """Return the sales lines that triggered warnings, with all their columns and comma-separated ``reasons``.

    Duplicate keys are aggregated and joined back because Spark can split a skewed join key across tasks.
    A window would send all rows with that key to one task.
    """
    keys = BUSINESS_KEYS[SALES]
    duplicate_keys = summarize(sales, keys, _is_shared=F.count("*") > 1).filter(
        "_is_shared"
    )
    reason_conditions = {
        "missing_date": F.isnull("inv_date"),
        "negative_value": F.least(*NEGATIVE_CHECK_COLUMNS[SALES]) < 0,
        "duplicate_key": F.col("_is_shared"),
        "usd_mismatch": is_total_mismatch("usd"),
        "idr_mismatch": is_total_mismatch("idr"),
    }
    reasons = F.concat_ws(
        ",",
        *[F.when(condition, reason) for reason, condition in reason_conditions.items()],
    )
    flagged_df = null_safe_join(sales, duplicate_keys, keys, "left").select(
        *sales.columns, reasons.alias("reasons")
    )
    return flagged_df.filter("reasons != ''")


def _count_check_results(
    table: DataFrame,
    checks: Sequence[Check],
    keys: Sequence[str],
    key_check: Check,
    first_number: int,
) -> DataFrame:
    """Return rows of a check's ``number``, its result ``is_issue``, and the ``count`` of records with that result.

    The duplicate key check is numbered last. Groups with null ``verdicts`` belong to the business key grouping set.
    """
    issue_flags = F.array(*[check.is_issue for check in checks]).cast("array<boolean>")
    grouping_sets = [
        grouping_set
        for grouping_set, needed in ((["verdicts"], checks), (keys, keys))
        if needed
    ]
    group_counts = (
        table.select(*keys, issue_flags.alias("verdicts"))
        .groupingSets(grouping_sets, *keys, "verdicts")
        .count()
    )
    return group_counts.select(
        F.when(F.isnull("verdicts"), first_number + len(checks))
        .otherwise(first_number)
        .alias("first"),
        F.posexplode(F.coalesce("verdicts", F.array(key_check.is_issue))).alias(
            "offset", "is_issue"
        ),
        "count",
    ).selectExpr("first + offset AS number", "is_issue", "count")


def _add_check_metadata(
    counts: DataFrame, table_checks: Sequence[tuple[str, Check]]
) -> DataFrame:
    metadata = [
        {
            "table": table,
            "name": check.name,
            "details": check.details,
            "severity": check.severity,
            "quiet": check.quiet,
        }
        for table, check in table_checks
    ]
    check = F.from_json(F.lit(json.dumps(metadata)), _CHECK_METADATA_SCHEMA)[
        F.col("number")
    ]
    issue_count = F.col("issue_count")
    severity = F.col("check.severity")
    return (
        counts.withColumn("check", check)
        .filter("issue_count > 0 OR NOT check.quiet")
        .select(
            F.col("check.table").alias("table_name"),
            F.col("check.name").alias("check_name"),
            severity,
            F.when(issue_count == 0, "PASS")
            .when(severity == "high", "FAIL")
            .otherwise("WARN")
            .alias("status"),
            "records_checked",
            issue_count,
            or_zero(safe_divide(issue_count, "records_checked")).alias("issue_rate"),
            F.replace(
                "check.details", F.lit("{count}"), issue_count.cast("string")
            ).alias("details"),
        )
    )

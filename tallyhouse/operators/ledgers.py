"""Aging reports for receivables (AR) and payables (AP). Both ledgers share the same schema."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.aging import (
    UNKNOWN,
    bucket_from_days,
    bucket_from_label,
    bucket_order,
)
from tallyhouse.functions.measures import null_as_false, safe_divide, sum_or_zero
from tallyhouse.operators.frames import full_outer_join_all, summarize
from tallyhouse.operators.ranking import top_n_per_group


def union_ledgers(receivables: DataFrame, payables: DataFrame) -> DataFrame:
    """Union receivables and payables, adding a ``ledger`` column that identifies the source."""
    ar_df = receivables.withColumn("ledger", F.lit("AR"))
    return ar_df.unionByName(payables.withColumn("ledger", F.lit("AP")))


def aging_summary(ledger: DataFrame, label: str) -> DataFrame:
    """Aggregate balances by company and aging bucket. Document and counterparty counts include only open items."""
    is_open = F.col("outstanding") > 0
    return summarize(
        ledger,
        ["company", "aging_bucket"],
        **{
            name: sum_or_zero(name)
            for name in ("outstanding", "overdue_amount", "current_or_future_amount")
        },
        document_count=F.count_distinct(F.when(is_open, F.col("inv_number"))),
        counterparty_count=F.count_distinct(F.when(is_open, F.col("card_name"))),
        record_count=F.count("*"),
    ).withColumn("table", F.lit(label))


def overdue_counterparties(ledger: DataFrame, role: str) -> DataFrame:
    """Aggregate positive overdue balances by company and counterparty. ``role`` names the counterparty column."""
    return summarize(
        _filter_overdue(ledger),
        ["company", F.col("card_name").alias(role)],
        overdue_amount=sum_or_zero("outstanding"),
        outstanding=sum_or_zero("outstanding"),
        max_days_overdue=F.max("days_overdue"),
        overdue_documents=F.count_distinct("inv_number"),
    )


def counterparty_balances(ledger: DataFrame) -> DataFrame:
    """Sum outstanding and overdue balances, including negative ones, by company and non-null counterparty."""
    return summarize(
        ledger.filter("card_name IS NOT NULL"),
        ["company", "card_name"],
        outstanding=sum_or_zero("outstanding"),
        overdue_amount=sum_or_zero("overdue_amount"),
    )


def bucket_totals(ledgers: DataFrame) -> DataFrame:
    """Sum balances by ``ledger`` and aging bucket across all companies, and add each bucket's sort order."""
    totals = summarize(
        ledgers, ["ledger", "aging_bucket"], outstanding=sum_or_zero("outstanding")
    )
    sort_order = bucket_order(F.col("aging_bucket")).alias("bucket_order")
    return totals.select("ledger", "aging_bucket", sort_order, "outstanding")


def label_mapping(typed_ledgers: DataFrame) -> DataFrame:
    """Return each source label in the uncleaned ``union_ledgers`` output, with its aging bucket and row count."""
    keys = ["ledger", F.col("aging_bucket").alias("source_label")]
    label_counts = summarize(typed_ledgers, keys, row_count=F.count("*"))
    bucket = bucket_from_label(F.col("source_label"))
    return label_counts.select(
        "ledger",
        "source_label",
        bucket.alias("aging_bucket"),
        bucket_order(bucket).alias("bucket_order"),
        "row_count",
    )


def bucket_audit(ledgers: DataFrame) -> DataFrame:
    """Compare the ERP's aging labels with buckets derived from days overdue. A conflict indicates a stale label."""
    keys = [
        "ledger",
        bucket_from_label(F.col("source_aging_bucket")).alias("label_bucket"),
        bucket_from_days(F.col("days_overdue")).alias("days_bucket"),
    ]
    bucket_pairs = summarize(
        ledgers, keys, record_count=F.count("*"), outstanding=sum_or_zero("outstanding")
    )
    return bucket_pairs.withColumn(
        "is_conflict", null_as_false(F.col("days_bucket") != F.col("label_bucket"))
    )


def reage_open_items(ledgers: DataFrame, as_of: date) -> DataFrame:
    """Summarize how open balances move between aging buckets by ``as_of``, assuming no further payments."""
    days_overdue = F.datediff(F.lit(as_of.isoformat()).cast("date"), "inv_due_date")
    keys = [
        "ledger",
        "company",
        F.col("aging_bucket").alias("old_bucket"),
        F.coalesce(bucket_from_days(days_overdue), F.lit(UNKNOWN)).alias("new_bucket"),
    ]
    return summarize(
        ledgers.filter("outstanding > 0"),
        keys,
        record_count=F.count("*"),
        outstanding=sum_or_zero("outstanding"),
        max_days_overdue=F.max(days_overdue),
    )


def overdue_concentration(ledgers: DataFrame) -> DataFrame:
    """Return the share of overdue balances held by the largest and top ten counterparties, per ledger and company."""
    keys = ["ledger", "company"]
    overdue_items = _filter_overdue(ledgers).filter("card_name IS NOT NULL")
    exposures = summarize(
        overdue_items, [*keys, "card_name"], exposure=sum_or_zero("outstanding")
    )
    totals = summarize(
        exposures,
        keys,
        overdue_amount=sum_or_zero("exposure"),
        counterparty_count=F.count("*"),
    )
    top_exposures = summarize(
        top_n_per_group(exposures, keys, [F.desc("exposure"), F.asc("card_name")], 10),
        keys,
        largest_counterparty=F.min(F.struct(-F.col("exposure"), "card_name"))[
            "card_name"
        ],
        largest=F.max("exposure"),
        top_ten=F.sum("exposure"),
    )
    return full_outer_join_all([totals, top_exposures], keys).select(
        *totals.columns,
        "largest_counterparty",
        safe_divide("largest", "overdue_amount").alias("largest_share"),
        safe_divide("top_ten", "overdue_amount").alias("top_ten_share"),
    )


def cash_due_schedule(ledgers: DataFrame) -> DataFrame:
    """Sum receivables and payables by company and due month, with a cumulative net over non-null months."""

    def sum_outstanding(ledger: str) -> Column:
        return sum_or_zero(F.when(F.col("ledger") == ledger, F.col("outstanding")))

    monthly_totals = summarize(
        ledgers.filter("outstanding != 0"),
        ["company", "due_month"],
        receivable_idr=sum_outstanding("AR"),
        payable_idr=sum_outstanding("AP"),
        net_idr=sum_outstanding("AR") - sum_outstanding("AP"),
    )
    company_window = Window.partitionBy("company").orderBy(
        F.asc_nulls_last("due_month")
    )
    running_net = F.when(
        F.isnotnull("due_month"), F.sum("net_idr").over(company_window)
    )
    return monthly_totals.withColumn("cumulative_net_idr", running_net)


def _filter_overdue(ledger: DataFrame) -> DataFrame:
    return ledger.filter("days_overdue > 0 AND outstanding > 0")

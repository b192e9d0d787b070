"""Queries for accounts receivable (AR), accounts payable (AP) and working capital."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import ledgers, payments, working_capital
from tallyhouse.operators.frames import to_output_types
from tallyhouse.plans.loading import load, load_all
from tallyhouse.sources import storage
from tallyhouse.sources.datasets import AP, AR, INVENTORY, PAYMENTS, SALES
from tallyhouse.sources.outputs import write_dataset


def ar_aging_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize receivables by company and aging bucket, with open document and customer counts."""
    return to_output_types(ledgers.aging_summary(load(spark, data_dir, AR), "AR"))


def ap_aging_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payables by company and aging bucket, with open document and supplier counts."""
    return to_output_types(ledgers.aging_summary(load(spark, data_dir, AP), "AP"))


def top_customers_overdue_ar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with overdue receivables, for collections."""
    return to_output_types(
        ledgers.overdue_counterparties(load(spark, data_dir, AR), "customer")
    )


def top_suppliers_overdue_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all suppliers with overdue payables, for payment planning."""
    return to_output_types(
        ledgers.overdue_counterparties(load(spark, data_dir, AP), "supplier")
    )


def aging_bucket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return group-wide receivables and payables totals by aging bucket."""
    return to_output_types(ledgers.bucket_totals(_load_both_ledgers(spark, data_dir)))


def aging_bucket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ERP's aging labels with buckets derived from days overdue to detect stale labels."""
    return to_output_types(ledgers.bucket_audit(_load_both_ledgers(spark, data_dir)))


def reage_open_items(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 2, 28)
) -> DataFrame:
    """Project how open balances move between aging buckets, assuming no payments until ``as_of``."""
    return to_output_types(
        ledgers.reage_open_items(_load_both_ledgers(spark, data_dir), as_of)
    )


def overdue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the customer and supplier concentration of each company's overdue balances."""
    return to_output_types(
        ledgers.overdue_concentration(_load_both_ledgers(spark, data_dir))
    )


def cash_due_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's receivables and payables by due month to identify potential cash shortfalls."""
    return to_output_types(
        ledgers.cash_due_schedule(_load_both_ledgers(spark, data_dir))
    )


def payment_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile bank transfers with the amounts booked as paid and write discrepancies to a review table."""
    transfers_df = load(spark, data_dir, PAYMENTS)
    instalments_df = storage.checkpoint(
        payments.reconcile_payments(_load_both_ledgers(spark, data_dir), transfers_df)
    )
    review_dir = f"{output_dir or storage.new_work_folder(spark, 'payments')}/review/payment_findings"
    write_dataset(
        instalments_df.filter(F.col("status").isin(*payments.STATUSES_TO_REVIEW)),
        review_dir,
        replace=True,
    )
    return to_output_types(instalments_df)


def payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unweighted and amount-weighted days from due date to payment per customer and supplier."""
    return to_output_types(
        payments.payment_behaviour(
            _load_both_ledgers(spark, data_dir), load(spark, data_dir, PAYMENTS)
        )
    )


def month_end_ledger_history(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 31)
) -> DataFrame:
    """Rebuild month-end snapshots of open AR and AP by aging bucket from invoices and bank transfers."""
    return to_output_types(
        payments.month_end_history(
            _load_both_ledgers(spark, data_dir), load(spark, data_dir, PAYMENTS), as_of
        )
    )


def receivable_days_trend(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 31)
) -> DataFrame:
    """Return month-end DSO and overdue receivables per company to track collection performance."""
    history_df = payments.month_end_history(
        _load_both_ledgers(spark, data_dir), load(spark, data_dir, PAYMENTS), as_of
    )
    return to_output_types(
        payments.receivable_days_trend(history_df, load(spark, data_dir, SALES))
    )


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize actual customer receipts and supplier payments by company and month."""
    return to_output_types(payments.monthly_cash_flow(load(spark, data_dir, PAYMENTS)))


def customer_credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare open and overdue receivables with sales per customer to assess credit risk."""
    tables = load_all(spark, data_dir, [SALES, AR])
    return to_output_types(
        working_capital.customer_credit_exposure(tables[SALES], tables[AR])
    )


def working_capital_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with group-wide DSO, DPO, DIO, cash conversion cycle and the underlying amounts."""
    return to_output_types(
        working_capital.group_indicators(*_load_working_capital_tables(spark, data_dir))
    )


def working_capital_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DSO, DPO, DIO and cash conversion cycle per company to show where capital is tied up."""
    return to_output_types(
        working_capital.company_indicators(
            *_load_working_capital_tables(spark, data_dir)
        )
    )


def working_capital_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot group-wide DSO, DPO, DIO and cash conversion cycle into four rows for a bar chart."""
    return to_output_types(
        working_capital.day_indicators(working_capital_kpis(spark, data_dir))
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's ten headline KPIs as rows of metric, value and unit."""
    return working_capital.executive_summary(working_capital_kpis(spark, data_dir))


def _load_both_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.union_ledgers(*load_all(spark, data_dir, [AR, AP]).values())


def _load_working_capital_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(load_all(spark, data_dir, [SALES, INVENTORY, AR, AP]).values())

"""Reports that reconcile bank transfers with the receivables and payables from ``union_ledgers``.

Each transfer references an *instalment*, identified by ledger, company, counterparty, document and due date. The
tables are unioned and aggregated on this key, which avoids join fan-out and skewed tasks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.aging import bucket_from_days
from tallyhouse.functions.measures import (
    null_as_false,
    is_mismatch,
    mean,
    or_zero,
    safe_divide,
    sum_or_zero,
)
from tallyhouse.functions.months import (
    last_complete_month,
    month_ends,
    month_number,
    month_start,
)
from tallyhouse.operators.frames import (
    filter_dated_rows,
    full_outer_join_all,
    summarize,
    union_all,
)
from tallyhouse.operators.quality import CURRENCY_TOLERANCES

INSTALMENT_KEY = ["ledger", "company", "card_name", "inv_number", "inv_due_date"]
STATUSES_TO_REVIEW = ("incomplete_key", "unknown_document", "mismatch")


def reconcile_payments(ledgers: DataFrame, transfers: DataFrame) -> DataFrame:
    """Compare booked payments with transferred amounts for each instalment and assign a ``status``.

    Every row of either table contributes to exactly one output row, even if its instalment key contains nulls.
    """
    entries = [
        ledgers.selectExpr(*INSTALMENT_KEY, "true AS is_booking", "paid_to_date"),
        transfers.selectExpr(*INSTALMENT_KEY, "true AS is_transfer", "amount"),
    ]
    status = (
        F.when(F.greatest(*map(F.isnull, INSTALMENT_KEY)), "incomplete_key")
        .when(F.col("ledger_rows") == 0, "unknown_document")
        .when(
            is_mismatch(
                F.col("transferred_idr"),
                F.col("booked_idr"),
                CURRENCY_TOLERANCES["idr"],
            ),
            "mismatch",
        )
        .when(F.col("transfer_count") == 0, "no_transfer")
        .otherwise("matched")
    )
    return summarize(
        union_all(entries),
        INSTALMENT_KEY,
        ledger_rows=F.count("is_booking"),
        booked_idr=sum_or_zero("paid_to_date"),
        transfer_count=F.count("is_transfer"),
        transferred_idr=sum_or_zero("amount"),
    ).withColumn("status", status)


def payment_behaviour(ledgers: DataFrame, transfers: DataFrame) -> DataFrame:
    """Summarize days from due date to payment per counterparty, both unweighted and weighted by amount paid.

    A payment is a distinct instalment and payment date recorded in a ledger, on or after the invoice date. Its
    weight is the total transferred for that instalment on that date, if positive.
    """
    payment_key = [*INSTALMENT_KEY, "payment_date"]
    booked = (
        ledgers.withColumn(
            "payment_date", F.explode(F.array("payment_date_1", "payment_date_2"))
        )
        .filter("payment_date >= inv_date AND inv_due_date IS NOT NULL")
        .selectExpr(*payment_key, "true AS is_booked")
    )
    entries = union_all(
        [booked, transfers.dropna(subset=payment_key).select(*payment_key, "amount")]
    )
    payments = summarize(
        entries, payment_key, is_booked=F.max("is_booked"), amount=F.sum("amount")
    ).filter("is_booked")
    delay = F.datediff("payment_date", "inv_due_date")
    weight = F.when(F.col("amount") > 0, F.col("amount"))
    return summarize(
        payments,
        ["ledger", "company", "card_name"],
        payment_count=F.count("*"),
        late_payment_count=F.count_if(delay > 0),
        avg_delay_days=mean(delay),
        max_delay_days=F.max(delay),
        weighted_payment_count=F.count(weight),
        paid_idr=sum_or_zero(weight),
        weighted_delay_days=safe_divide(F.sum(weight * delay), F.sum(weight)),
    )


def month_end_history(
    ledgers: DataFrame, transfers: DataFrame, as_of: date
) -> DataFrame:
    """Sum positive instalment balances at each month end up to ``as_of``, by ledger, company and aging bucket.

    Instalments with incomplete keys are excluded. A balance is the cumulative amount invoiced minus transferred. It
    carries forward until the next month with activity, so the window processes one row per active month. Balances
    with the same validity interval are aggregated before the intervals are exploded into months.
    """
    month = F.col("month")
    invoiced = ledgers.selectExpr(
        *INSTALMENT_KEY, "inv_date AS day", "doc_total AS change", "true AS is_invoiced"
    )
    paid = transfers.selectExpr(
        *INSTALMENT_KEY, "payment_date AS day", "-amount AS change"
    )
    monthly_changes = summarize(
        union_all([invoiced, paid]).dropna(subset=[*INSTALMENT_KEY, "day"]),
        [*INSTALMENT_KEY, month_number("day").alias("month")],
        change=sum_or_zero("change"),
        is_invoiced=F.max("is_invoiced"),
    ).filter(month <= last_complete_month(as_of))

    instalment_window = Window.partitionBy(*INSTALMENT_KEY).orderBy(month)
    balances = monthly_changes.withColumns(
        {
            "balance": F.sum("change").over(instalment_window),
            "is_invoiced": F.max("is_invoiced").over(instalment_window),
            "until": F.coalesce(
                F.lead(month).over(instalment_window) - 1,
                F.lit(last_complete_month(as_of)),
            ),
        }
    )
    intervals = summarize(
        balances.filter("is_invoiced AND balance > 0"),
        ["ledger", "company", "inv_due_date", "month", "until"],
        outstanding=F.sum("balance"),
        instalment_count=F.count("*"),
    )
    bucket = bucket_from_days(F.datediff("month_end", "inv_due_date")).alias(
        "aging_bucket"
    )
    return summarize(
        intervals.withColumn("month_end", F.explode(month_ends(month, F.col("until")))),
        ["ledger", "company", "month_end", bucket],
        **{name: F.sum(name) for name in ("outstanding", "instalment_count")},
    )


def receivable_days_trend(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute days sales outstanding (DSO) for each company and month end with receivables in ``month_end_history``.

    DSO is based on revenue for that month and the previous two, and is null unless that revenue is positive.
    """
    keys = ["company", "month_end"]
    overdue = F.when(F.col("aging_bucket") != "Current", F.col("outstanding"))
    receivables = history.filter("ledger = 'AR'")
    monthly_totals = [
        summarize(
            receivables,
            keys,
            outstanding=sum_or_zero("outstanding"),
            overdue_amount=sum_or_zero(overdue),
        ),
        summarize(
            filter_dated_rows(sales),
            ["company", F.last_day("month").alias("month_end")],
            revenue=sum_or_zero("total_idr"),
        ),
    ]
    trailing_window = (
        Window.partitionBy("company")
        .orderBy(month_number("month_end"))
        .rangeBetween(-2, 0)
    )
    revenue = F.col("revenue_3m_idr")
    period_days = F.datediff("month_end", F.last_day(F.add_months("month_end", -3)))
    return (
        full_outer_join_all(monthly_totals, keys)
        .withColumn("revenue_3m_idr", or_zero(F.sum("revenue").over(trailing_window)))
        .filter("outstanding IS NOT NULL")
        .withColumn(
            "dso_days",
            F.when(revenue > 0, safe_divide("outstanding", revenue) * period_days),
        )
        .drop("revenue")
    )


def monthly_cash_flow(transfers: DataFrame) -> DataFrame:
    """Sum cash received and paid by company and month, with a cumulative net over non-null months.

    Refunds count as negative amounts. Transfers in neither ledger are reported as unassigned and excluded from the net.
    """

    def sum_amount_if(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("amount")))

    ledger = F.col("ledger")
    monthly_totals = summarize(
        transfers,
        ["company", month_start("payment_date").alias("month")],
        transfer_count=F.count("*"),
        received_idr=sum_amount_if(ledger == "AR"),
        paid_idr=sum_amount_if(ledger == "AP"),
        unassigned_idr=sum_amount_if(~null_as_false(ledger.isin("AR", "AP"))),
    ).withColumn("net_idr", F.col("received_idr") - F.col("paid_idr"))
    company_window = Window.partitionBy("company").orderBy(F.asc_nulls_last("month"))
    return monthly_totals.withColumn(
        "cumulative_net_idr",
        F.when(F.isnotnull("month"), F.sum("net_idr").over(company_window)),
    )

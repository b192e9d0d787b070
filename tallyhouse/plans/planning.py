"""Planning cycle: forecast from the stored monthly table after each sales load, retaining every forecast version."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.demand import PRODUCT_LINE_KEY, TOP_LINES
from tallyhouse.operators.forecast import HORIZON_MONTHS, forecast_monthly_table
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.incremental import (
    BATCH_STARTS,
    MonthlyProductStore,
    load_batch_number,
    split_into_load_batches,
)
from tallyhouse.sources.datasets import SALES
from tallyhouse.sources.stored_tables import BATCH, BatchTable


class PlanningCycle:
    """Maintains monthly product sales under ``path`` and the forecast generated after each load batch.

    New rows for the latest non-empty load batch trigger a new forecast for it. Once a later batch has rows,
    the earlier batch's forecast is immutable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        batch_starts: Sequence[date] = BATCH_STARTS,
        count: int = TOP_LINES,
        horizon: int = HORIZON_MONTHS,
    ):
        self.monthly = MonthlyProductStore(spark, path)
        self._batch_starts = batch_starts
        self._count = count
        self._horizon = horizon
        schema = self._forecast().schema
        forecast_dir = f"{path}/forecasts/top_{count}_for_{horizon}_months"
        # Each load batch's forecasts are versioned by the monthly store's latest history batch at forecast time.
        self._forecasts = [
            BatchTable(spark, f"{forecast_dir}/load_{n + 1}", schema)
            for n in range(len(batch_starts) + 1)
        ]

    def run(self, raw_sales: DataFrame) -> None:
        """Apply an export batch by batch and forecast after each one, including empty batches."""
        history = self.monthly.history
        latest_batch = (
            history.read()
            .agg(F.max(load_batch_number(SALES, self._batch_starts)))
            .first()[0]
            or 1
        )
        for batch_number, rows in enumerate(
            split_into_load_batches(raw_sales, SALES, self._batch_starts), start=1
        ):
            self.monthly.apply(rows)
            if batch_number >= latest_batch:
                self._forecasts[batch_number - 1].append(
                    history.next_batch() - 1, self._forecast()
                )

    def revisions(self) -> DataFrame:
        """Return the latest forecast per load ``batch``, with ``revision_qty`` as the change from ``batch - 1``."""
        forecasts = union_all(
            table.read(table.batches()[-1:]).select(
                F.lit(batch_number).alias(BATCH), *table.columns
            )
            for batch_number, table in enumerate(self._forecasts, start=1)
        )
        window = Window.partitionBy(*PRODUCT_LINE_KEY, "forecast_month").orderBy(BATCH)
        change = F.col("forecast_quantity") - F.lag("forecast_quantity").over(window)
        return forecasts.withColumn(
            "revision_qty",
            F.when(F.lag(BATCH).over(window) == F.col(BATCH) - 1, change),
        )

    def _forecast(self) -> DataFrame:
        return forecast_monthly_table(self.monthly.read(), self._count, self._horizon)

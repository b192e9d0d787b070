"""Queries for three-month demand forecasts and purchase planning."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import demand, forecast, supply
from tallyhouse.operators.demand import (
    ITEM_KEY,
    PRODUCT_LINE_KEY,
    TOP_LINES,
    demand_series,
)
from tallyhouse.operators.frames import to_output_types
from tallyhouse.plans.loading import load, load_all
from tallyhouse.plans.planning import PlanningCycle
from tallyhouse.plans.publishing import Publisher
from tallyhouse.sources.datasets import INVENTORY, PURCHASES, SALES
from tallyhouse.sources.exports import read_export
from tallyhouse.sources.storage import new_work_folder


def forecast_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the product lines to forecast: each company's top five by revenue and top five by volume."""
    return to_output_types(demand.forecast_selection(load(spark, data_dir, SALES)))


def demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly demand per product line, with all series ending in the same month."""
    return to_output_types(demand.demand_history(load(spark, data_dir, SALES)))


def forecast_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast three months of demand for each company's top product lines; write and return the table."""
    tables = {SALES: load(spark, data_dir, SALES)}
    publisher = Publisher(
        spark, tables, output_dir or new_work_folder(spark, "forecast")
    )
    (report,) = publisher.reports(["forecast_results"])
    return to_output_types(report.rows)


def forecast_from_monthly_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = TOP_LINES,
    horizon: int = forecast.HORIZON_MONTHS,
) -> DataFrame:
    """Forecast from the stored monthly table after each sales batch and return the forecast revisions."""
    cycle = PlanningCycle(
        spark,
        output_dir or new_work_folder(spark, "planning"),
        count=count,
        horizon=horizon,
    )
    cycle.run(read_export(spark, data_dir, SALES))
    return to_output_types(cycle.revisions().drop("notes"))


def trailing_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product line's fallback forecast: its trailing three-month average, with bounds."""
    demand_df = demand_series(load(spark, data_dir, SALES), PRODUCT_LINE_KEY)
    return to_output_types(
        forecast.trailing_average_forecast(demand_df, PRODUCT_LINE_KEY)
    )


def arima_fit_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted ARIMA parameters of each product line with sufficient history, for review."""
    demand_df = demand_series(load(spark, data_dir, SALES), PRODUCT_LINE_KEY)
    return to_output_types(forecast.fitted_parameters(demand_df, PRODUCT_LINE_KEY))


def arima_forecast_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of demand for all product lines, regardless of rank."""
    demand_df = demand_series(load(spark, data_dir, SALES), PRODUCT_LINE_KEY)
    return to_output_types(forecast.forecast_series(demand_df, PRODUCT_LINE_KEY))


def item_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of demand per item, the grain at which purchase orders are placed."""
    demand_df = demand_series(load(spark, data_dir, SALES), ITEM_KEY).filter(
        "item_code IS NOT NULL"
    )
    return to_output_types(forecast.forecast_series(demand_df, ITEM_KEY))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on a three-month holdout against actual sales and a simple average baseline."""
    demand_df = demand_series(
        load(spark, data_dir, SALES), PRODUCT_LINE_KEY, forecast.HORIZON_MONTHS
    )
    return to_output_types(
        forecast.backtest(demand.select_top_lines(demand_df), PRODUCT_LINE_KEY).drop(
            "is_within_bounds"
        )
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forecast error across all product lines on a three-month holdout, by company and model."""
    demand_df = demand_series(
        load(spark, data_dir, SALES), PRODUCT_LINE_KEY, forecast.HORIZON_MONTHS
    )
    return to_output_types(
        forecast.summarize_backtest(forecast.backtest(demand_df, PRODUCT_LINE_KEY))
    )


def purchasing_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify top product lines whose forecast demand exceeds stock on hand plus open orders."""
    tables = load_all(spark, data_dir, [SALES, PURCHASES, INVENTORY])
    forecast_df = forecast.forecast_top_lines(tables[SALES])
    return to_output_types(
        supply.purchasing_review(forecast_df, tables[PURCHASES], tables[INVENTORY])
    )

"""Demand forecasting with ARIMA(1,1,1), falling back to a trailing average when a series cannot be fitted.

Only coefficient estimation runs in Python. Model selection, the fallback and the forecast itself are column
expressions. ARIMA bounds are an 80% prediction interval; fallback bounds are the trailing window's mean plus
or minus 1.96 standard deviations. Forecasts are clipped at 0.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import or_zero, safe_divide
from tallyhouse.functions.months import month_from_number
from tallyhouse.operators.arima import fit_arima
from tallyhouse.operators.demand import (
    PRODUCT_LINE_KEY,
    TOP_LINES,
    demand_series,
    select_top_lines,
    demand_series_from_monthly,
)
from tallyhouse.operators.frames import summarize

HORIZON_MONTHS = 3
MIN_TRAINING_MONTHS = 6
TRAILING_MONTHS = 3
TRAILING_Z_SCORE = 1.96
ARIMA_Z_SCORE = NormalDist().inv_cdf(0.9)

ARIMA = "ARIMA(1,1,1)"
TRAILING_AVERAGE = "trailing_3_month_average"

FORECAST_COLUMNS = (
    "forecast_month",
    "forecast_quantity",
    "lower_bound",
    "upper_bound",
    "model_used",
    "training_months",
)


def forecast_top_lines(
    sales: DataFrame, count: int = TOP_LINES, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast each company's top product lines, with ``notes`` explaining the model selection.

    Rows are sorted by company, product line and month, nulls last.
    """
    return _forecast_top_series(demand_series(sales), count, horizon)


def forecast_monthly_table(
    monthly: DataFrame, count: int = TOP_LINES, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Compute ``forecast_top_lines`` from a monthly product sales table, without scanning invoice lines."""
    return _forecast_top_series(demand_series_from_monthly(monthly), count, horizon)


def forecast_series(
    series: DataFrame, keys: Sequence[str], horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast each of the given ``demand_series``."""
    return _project_forecast(_with_fit(series, keys), horizon).select(
        *keys, *FORECAST_COLUMNS
    )


def trailing_average_forecast(
    series: DataFrame, keys: Sequence[str], horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast each of the given ``demand_series`` with the trailing-average fallback."""
    horizon_df = _explode_horizon(_with_statistics(series), horizon)
    forecast_columns = _forecast_with_bounds(
        F.col("trailing_mean"), F.col("trailing_margin")
    )
    return horizon_df.withColumns(
        forecast_columns | {"model_used": F.lit(TRAILING_AVERAGE)}
    ).select(*keys, *FORECAST_COLUMNS)


def fitted_parameters(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the estimated ARIMA parameters of the ``demand_series`` that are eligible for fitting."""
    eligible_series = _with_statistics(_repartition_series(series, keys)).filter(
        "obstacle IS NULL"
    )
    return eligible_series.withColumn("fit", fit_arima(F.col("changes"))).select(
        *keys,
        "training_months",
        "fit.ar_coef",
        "fit.ma_coef",
        "fit.sigma2",
        "fit.log_likelihood",
    )


def backtest(
    series: DataFrame, keys: Sequence[str], horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Compare the forecast and trailing-average baseline with actuals, for ``demand_series`` with holdout months."""
    forecasts = _project_forecast(_with_fit(series, keys), horizon)
    holdout_quantity = F.try_element_at(
        F.map_from_entries("held_out"), F.col("last_month") + F.col("step")
    )
    actual = or_zero(holdout_quantity).cast("double")
    return forecasts.select(
        *keys,
        "forecast_month",
        "model_used",
        "training_months",
        "forecast_quantity",
        F.col("trailing_mean").alias("baseline_quantity"),
        actual.alias("actual_quantity"),
        F.abs(F.col("forecast_quantity") - actual).alias("forecast_error"),
        F.abs(F.col("trailing_mean") - actual).alias("baseline_error"),
        actual.between(F.col("lower_bound"), F.col("upper_bound")).alias(
            "is_within_bounds"
        ),
    )


def summarize_backtest(results: DataFrame) -> DataFrame:
    """Aggregate ``backtest`` results by company and model, dividing summed errors by total absolute actuals."""
    total_actual = F.sum(F.abs("actual_quantity"))
    return summarize(
        results,
        ["company", "model_used"],
        forecast_count=F.count("*"),
        forecast_error_share=safe_divide(F.sum("forecast_error"), total_actual),
        baseline_error_share=safe_divide(F.sum("baseline_error"), total_actual),
        bias_share=safe_divide(
            F.sum(F.col("forecast_quantity") - F.col("actual_quantity")), total_actual
        ),
        within_bounds_share=safe_divide(F.count_if("is_within_bounds"), F.count("*")),
    )


def _forecast_top_series(series: DataFrame, count: int, horizon: int) -> DataFrame:
    fitted = _with_fit(select_top_lines(series, count), PRODUCT_LINE_KEY)
    return _project_forecast(fitted, horizon).select(
        *PRODUCT_LINE_KEY, *FORECAST_COLUMNS, "notes"
    )


def _repartition_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort the series by key, with one partition per core.

    Fitting is CPU-heavy on little data, so adaptive query execution (AQE) would coalesce it into too few tasks.
    Sorting comes first because range partitioning samples its input, which would run an upstream fit twice.
    """
    sort_order = [F.asc_nulls_last(key) for key in keys]
    num_partitions = series.sparkSession.sparkContext.defaultParallelism
    return series.repartitionByRange(num_partitions, *sort_order).sortWithinPartitions(
        *sort_order
    )


def _with_statistics(series: DataFrame) -> DataFrame:
    """Add first differences (``changes``), trailing statistics and any reason to skip fitting (``obstacle``)."""
    num_months = F.size("levels")
    diffs = F.zip_with(
        F.slice("levels", 2, num_months),
        F.slice("levels", 1, num_months - 1),
        lambda curr, prev: curr - prev,
    )
    window_size = F.least(num_months, F.lit(TRAILING_MONTHS))
    window_values = F.slice("levels", -window_size, window_size).cast("array<double>")
    window_mean = _array_sum(window_values) / window_size
    window_variance = (
        _array_sum(F.transform(window_values, lambda x: (x - window_mean) ** 2))
        / window_size
    )
    skip_reason = (
        F.when(
            num_months < MIN_TRAINING_MONTHS,
            f"the history is under {MIN_TRAINING_MONTHS} months",
        )
        .when(
            F.col("quantity_sold") <= 0, "net demand over the history is not positive"
        )
        .when(
            F.array_min("changes") == F.array_max("changes"),
            "demand changes equally every month",
        )
    )
    return (
        series.withColumn("levels", F.transform("history", or_zero))
        .withColumn("changes", diffs)
        .withColumns(
            {
                "training_months": num_months,
                "obstacle": skip_reason,
                "trailing_mean": F.greatest(window_mean, F.lit(0.0)),
                "trailing_margin": TRAILING_Z_SCORE * F.sqrt(window_variance),
                "last_level": F.element_at("levels", -1).cast("double"),
            }
        )
    )


def _with_fit(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    eligible_diffs = F.when(F.isnull("obstacle"), F.col("changes"))
    return _with_statistics(_repartition_series(series, keys)).withColumn(
        "fit", fit_arima(eligible_diffs)
    )


def _project_forecast(fitted: DataFrame, horizon: int) -> DataFrame:
    """Return one row per series and forecast month, using the ARIMA fit or falling back to the trailing average."""
    ar = F.col("fit.ar_coef")
    ma = F.col("fit.ma_coef")
    step = F.col("step")

    def sum_ar_powers(num_months: Column) -> Column:
        """Return the cumulative effect of a unit change on the level after ``num_months``."""
        return (1 - ar**num_months) / (1 - ar)

    psi_squared = F.transform(
        F.sequence(F.lit(0), step - 1),
        lambda lag: (1 + (ar + ma) * sum_ar_powers(lag)) ** 2,
    )
    last_shock_variance = (ma * sum_ar_powers(step)) ** 2 * F.col(
        "fit.last_shock_doubt"
    )
    margin = ARIMA_Z_SCORE * F.sqrt(
        F.col("fit.sigma2") * (_array_sum(psi_squared) + last_shock_variance)
    )
    level = F.col("last_level") + F.col("fit.next_change") * sum_ar_powers(step)

    has_fit = F.isnotnull("fit")
    fallback_reason = F.coalesce("obstacle", F.lit("the model could not be fitted"))
    return _explode_horizon(fitted, horizon).withColumns(
        {
            **_forecast_with_bounds(
                F.coalesce(level, "trailing_mean"),
                F.coalesce(margin, "trailing_margin"),
            ),
            "model_used": F.when(has_fit, ARIMA).otherwise(TRAILING_AVERAGE),
            "notes": F.when(
                has_fit, "Fitted to the whole history; months without sales count as 0."
            ).otherwise(
                F.format_string("Trailing average, because %s.", fallback_reason)
            ),
        }
    )


def _explode_horizon(series: DataFrame, horizon: int) -> DataFrame:
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one month, not {horizon}")
    steps = series.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.withColumn(
        "forecast_month", month_from_number(F.col("last_month") + F.col("step"))
    )


def _forecast_with_bounds(level: Column, margin: Column) -> dict[str, Column]:
    values = {
        "forecast_quantity": level,
        "lower_bound": level - margin,
        "upper_bound": level + margin,
    }
    return {name: F.greatest(value, F.lit(0.0)) for name, value in values.items()}


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

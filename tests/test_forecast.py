"""Tests of demand series and forecasts against a brute-force reference, known coefficients and held-out months."""

from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import demand, forecast, supply
from tallyhouse.operators.arima import fit_arima
from tallyhouse.operators.demand import PRODUCT_LINE_KEY, demand_series
from tallyhouse.plans import publishing
from tallyhouse.plans.loading import load
from tallyhouse.queries import forecasting, streams
from tallyhouse.queries.cross_checks import statement
from tallyhouse.sources.datasets import INVENTORY, PURCHASES, SALES
from tests import arima_by_matrices as brute_force
from tests.building import write_export_file, facts, values
from tests.comparing import assert_same_rows, connect

BOUNDS = ("forecast_quantity", "lower_bound", "upper_bound")
WAVE = [5, 9, 4, 12, 7, 15, 6, 11, 13]


def make_sales_df(spark, **histories):
    """Build sales facts from monthly quantities per product line, ending in December 2025. ``None`` skips a month."""
    rows = [
        {
            "parent_name": product_line,
            "inv_date": date(2025 - lag // 12, 12 - lag % 12, 9),
            "quantity": quantity,
        }
        for product_line, history in histories.items()
        for lag, quantity in enumerate(reversed(history))
        if quantity is not None
    ]
    return facts(spark, SALES, *rows)


def exact_histories(data_dir, key_column):
    """Return each series' monthly quantities as decimals, computed from the DuckDB sales facts."""
    with connect(data_dir) as connection:
        sales = connection.sql(statement("fact_sales")).filter("month IS NOT NULL")
        rows = sales.project(
            f"company, {key_column}, 12 * year(month) + month(month), coalesce(quantity, 0)"
        ).fetchall()
    monthly_totals = defaultdict(lambda: defaultdict(int))
    for company, name, month, quantity in rows:
        monthly_totals[company, name][month] += quantity
    last_month = max(month for _, _, month, _ in rows)
    return {
        series_key: [
            quantities[month] for month in range(min(quantities), last_month + 1)
        ]
        for series_key, quantities in monthly_totals.items()
        if series_key[1] is not None
    }


def is_fittable(history):
    return len(history) >= 6 and sum(history) > 0 and len(set(np.diff(history))) > 1


def fit_arima_models(spark, series):
    diffs_df = spark.createDataFrame(
        pa.table({"changes": pa.array(series, pa.list_(pa.float64()))})
    )
    return [
        row.fit
        for row in diffs_df.coalesce(1)
        .select(fit_arima(F.col("changes")).alias("fit"))
        .collect()
    ]


def test_demand_history_fills_gaps_through_latest_month(spark):
    history_df = demand.demand_history(
        make_sales_df(spark, stopped=[4, None, 0, None], new=[7])
    )
    assert values(
        history_df, "product_line", "month", "quantity_sold", "is_filled"
    ) == [
        ("new", date(2025, 12, 1), 7, False),
        ("stopped", date(2025, 9, 1), 4, False),
        ("stopped", date(2025, 10, 1), 0, True),
        ("stopped", date(2025, 11, 1), 0, False),
        ("stopped", date(2025, 12, 1), 0, True),
    ]


def test_trailing_average_forecast(spark):
    series_df = demand_series(
        make_sales_df(spark, rising=[50, 0, None, 9], single=[4], returned=[-1, -3])
    )
    forecast_df = forecast.trailing_average_forecast(
        series_df, PRODUCT_LINE_KEY, horizon=1
    )
    assert values(
        forecast_df, "product_line", "forecast_month", *BOUNDS, "training_months"
    ) == [
        ("returned", date(2026, 1, 1), 0, 0, 1.96, 2),
        ("rising", date(2026, 1, 1), 3, 0, pytest.approx(11.3156, abs=1e-4), 4),
        ("single", date(2026, 1, 1), 4, 4, 4, 1),
    ]


def test_unfittable_series_fall_back_to_trailing_average_with_reason(spark):
    sales_df = make_sales_df(
        spark,
        fitted=WAVE[:6],
        short=WAVE[:5],
        cancelled=["0.1", "0.2", "-0.3", 0, 0, 0],
        straight=["0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "0.7"],
    )
    rows = {
        row.product_line: row for row in forecast.forecast_top_lines(sales_df).collect()
    }
    assert rows.pop("fitted").model_used == forecast.ARIMA
    assert {row.model_used for row in rows.values()} == {forecast.TRAILING_AVERAGE}
    assert "under 6 months" in rows["short"].notes
    assert "not positive" in rows["cancelled"].notes
    assert "changes equally" in rows["straight"].notes


def test_unfittable_series_returns_null_without_affecting_rest_of_batch(spark):
    diffs = list(np.diff(WAVE).astype(float))
    fits = fit_arima_models(
        spark,
        [None, [], [0.0] * 8, [1e200, -1e200] * 4, [1.0, float("nan"), 2.0], diffs],
    )
    assert fits[:-1] == [None] * 5
    assert fits[-1] == fit_arima_models(spark, [diffs])[0]


def test_failed_fit_falls_back_to_trailing_average(spark, monkeypatch):
    monkeypatch.setattr(
        forecast,
        "fit_arima",
        lambda diffs: fit_arima(F.transform(diffs, lambda _: F.lit(0))),
    )
    row = forecast.forecast_top_lines(make_sales_df(spark, line=WAVE)).first()
    assert (row.model_used, row.forecast_quantity) == (forecast.TRAILING_AVERAGE, 10)
    assert "could not be fitted" in row.notes


def test_known_coefficients_are_recovered(spark):
    true_coefs = [(0.6, 0.3), (-0.5, -0.4), (0.2, -0.9)]
    series = []
    for ar, ma in true_coefs:
        shocks = np.random.default_rng(3).normal(0, 2, 5000)
        diffs = [0.0]
        for prev_shock, shock in zip(shocks, shocks[1:]):
            diffs.append(ar * diffs[-1] + shock + ma * prev_shock)
        series.append(diffs)
    for fit, expected in zip(fit_arima_models(spark, series), true_coefs):
        assert (fit.ar_coef, fit.ma_coef) == pytest.approx(expected, abs=0.05)
        assert fit.sigma2 == pytest.approx(4, rel=0.05)


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_parameters_maximize_the_exact_likelihood(request, spark, data):
    data_dir = request.getfixturevalue(data)
    histories = {
        key: history
        for key, history in exact_histories(data_dir, "product_line").items()
        if is_fittable(history)
    }
    fits = forecasting.arima_fit_parameters(spark, data_dir).collect()
    assert len(fits) == len(histories) > 10
    for fit in fits:
        diffs = np.diff(histories[fit.company, fit.product_line]).astype(float)
        log_likelihood, _ = brute_force.log_density(
            diffs, fit.ar_coef, fit.ma_coef, fit.sigma2
        )
        assert max(abs(fit.ar_coef), abs(fit.ma_coef)) < 1
        assert fit.training_months == len(diffs) + 1
        assert fit.log_likelihood == pytest.approx(log_likelihood, abs=1e-6)
        assert fit.log_likelihood >= brute_force.fit_by_grid_search(diffs)[3] - 0.01


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "key"),
    [
        (forecasting.arima_forecast_all_lines, "product_line"),
        (forecasting.item_demand_forecast, "item_code"),
    ],
)
def test_forecasts_agree_with_brute_force(request, spark, data, query, key):
    data_dir = request.getfixturevalue(data)
    histories = exact_histories(data_dir, key)
    forecasts = defaultdict(list)
    for row in query(spark, data_dir).orderBy("forecast_month").collect():
        forecasts[row.company, row[key]].append(row)
    assert forecasts.keys() == histories.keys()

    is_close = []
    for series_key, rows in forecasts.items():
        history = np.array(histories[series_key], float)
        actual = np.array([[row[name] for name in BOUNDS] for row in rows])
        model = (
            forecast.ARIMA
            if is_fittable(histories[series_key])
            else forecast.TRAILING_AVERAGE
        )
        assert [(row.model_used, row.training_months) for row in rows] == [
            (model, len(history))
        ] * 3
        assert all(
            0 <= lower <= level <= upper < np.inf for level, lower, upper in actual
        )
        if model == forecast.ARIMA:
            expected, std_errors = brute_force.predict(
                history,
                *brute_force.fit_by_grid_search(np.diff(history))[:3],
                horizon=3,
            )
            is_close += list(np.abs(actual - expected).max(axis=1) <= 0.05 * std_errors)
        else:
            level, margin = max(0, history[-3:].mean()), 1.96 * history[-3:].std()
            assert actual == pytest.approx(
                np.array([[level, max(0, level - margin), level + margin]] * 3)
            )
    # Allow a few mismatches: the two searches can converge to different optima with near-equal likelihoods.
    assert np.mean(is_close) >= 0.97


def test_long_horizon_forecast_is_consistent_with_fitted_parameters(spark):
    series_df = demand_series(make_sales_df(spark, line=WAVE))
    fit = forecast.fitted_parameters(series_df, PRODUCT_LINE_KEY).first()
    actual = values(
        forecast.forecast_series(series_df, PRODUCT_LINE_KEY, horizon=14),
        "forecast_month",
        *BOUNDS,
    )
    expected, _ = brute_force.predict(
        np.array(WAVE, float), fit.ar_coef, fit.ma_coef, fit.sigma2, horizon=14
    )
    assert actual[-1][0] == date(2027, 2, 1)
    assert np.array([row[1:] for row in actual]) == pytest.approx(expected)


def test_held_out_months_do_not_leak_into_selection_or_forecast(spark):
    def run_backtest(**histories):
        series_df = demand_series(make_sales_df(spark, **histories), held_out_months=3)
        return (
            forecast.backtest(
                demand.select_top_lines(series_df, count=1), PRODUCT_LINE_KEY
            )
            .orderBy("forecast_month")
            .collect()
        )

    stable_rows = run_backtest(big=WAVE + [8, None, 9], small=[1] * 12)
    outlier_rows = run_backtest(
        big=WAVE + [0, 900, -5], small=[1] * 9 + [9999] * 3, too_new=[99999] * 3
    )
    train_only_rows = (
        forecast.forecast_top_lines(make_sales_df(spark, big=WAVE))
        .orderBy("forecast_month")
        .collect()
    )

    assert [row[:7] for row in stable_rows] == [row[:7] for row in outlier_rows]
    assert [row.forecast_quantity for row in stable_rows] == [
        row.forecast_quantity for row in train_only_rows
    ]
    assert [
        (row.forecast_month.month, row.actual_quantity, row.baseline_error)
        for row in stable_rows
    ] == [
        (10, 8, 2),
        (11, 0, 10),
        (12, 9, 1),
    ]
    assert all(
        row.forecast_error == abs(row.forecast_quantity - row.actual_quantity)
        for row in outlier_rows
    )


def test_backtest_training_window_extends_to_start_of_holdout(spark):
    series_df = demand_series(
        make_sales_df(spark, line=[6, None, None, None, None, 1]), held_out_months=3
    )
    assert set(
        values(
            forecast.backtest(series_df, PRODUCT_LINE_KEY),
            "training_months",
            "baseline_quantity",
        )
    ) == {(3, 2)}


def test_backtest_and_accuracy_on_dirty_data(spark, odd_dir):
    histories = {
        key: history
        for key, history in exact_histories(odd_dir, "product_line").items()
        if len(history) > 3
    }
    backtest_rows = forecasting.forecast_backtest(spark, odd_dir).collect()
    months = sorted({row.forecast_month for row in backtest_rows})
    assert len(months) == 3
    for row in backtest_rows:
        history = np.array(histories[row.company, row.product_line], float)
        assert row.actual_quantity == history[-3:][months.index(row.forecast_month)]
        assert row.baseline_quantity == pytest.approx(max(0, history[:-3][-3:].mean()))

    for row in forecasting.forecast_accuracy(spark, odd_dir).collect():
        group = [
            np.array(quantities, float)
            for (company, _), quantities in histories.items()
            if company == row.company
            and is_fittable(quantities[:-3]) == (row.model_used == forecast.ARIMA)
        ]
        total_abs_demand = sum(np.abs(history[-3:]).sum() for history in group)
        total_abs_error = sum(
            np.abs(history[-3:] - max(0, history[:-3][-3:].mean())).sum()
            for history in group
        )
        assert row.forecast_count == 3 * len(group)
        assert row.baseline_error_share == (
            pytest.approx(total_abs_error / total_abs_demand)
            if total_abs_demand
            else None
        )


def test_prediction_interval_coverage_is_close_to_nominal(spark):
    noise = np.random.default_rng(5).normal(0, 10, (150, 48))
    demand_by_line = (1000 + noise + 0.5 * noise.cumsum(axis=1)).round(2)
    sales_df = make_sales_df(
        spark,
        **{f"line {i}": list(history) for i, history in enumerate(demand_by_line)},
    )
    (row,) = forecast.summarize_backtest(
        forecast.backtest(demand_series(sales_df, held_out_months=3), PRODUCT_LINE_KEY)
    ).collect()
    assert 0.72 <= row.within_bounds_share <= 0.88
    assert row.forecast_error_share < row.baseline_error_share * 1.1
    assert abs(row.bias_share) < 0.005


def test_purchasing_review(spark):
    order = {"parent_name": "short", "item_code": "X", "doc_date": "2025-11-01"}
    purchases_df = facts(
        spark,
        PURCHASES,
        order | {"po_number": 1, "quantity": 4},
        order | {"quantity": 1},
        order | {"po_number": 2, "quantity": 500},
        order
        | {
            "po_number": 2,
            "quantity": 500,
            "actual_deliv_date": "2025-12-01",
            "parent_name": "renamed",
        },
        order | {"po_number": 3, "quantity": 9, "parent_name": "never sold"},
    )
    inventory_df = facts(
        spark,
        INVENTORY,
        {"parent_name": "short", "movement_date": "2025-11-30", "on_hand_qty": 999},
        {"parent_name": "short", "movement_date": "2025-12-01", "on_hand_qty": 2},
        {"parent_name": "short", "movement_date": "2025-12-31", "on_hand_qty": 3},
        {"parent_name": "covered", "movement_date": "2025-12-31", "on_hand_qty": 70},
    )
    forecast_df = forecast.forecast_top_lines(
        make_sales_df(spark, short=[10], covered=[20])
    )
    assert values(
        supply.purchasing_review(forecast_df, purchases_df, inventory_df).drop(
            "model_used"
        )
    ) == [
        (None, "covered", 60, 70, 0, 0),
        (None, "short", 30, 5, 5, 20),
    ]


def test_purchasing_review_on_dirty_data(spark, odd_dir):
    with connect(odd_dir) as connection:
        stock = connection.sql(
            f"""SELECT (company, product_line), coalesce(sum(on_hand_qty), 0)::DOUBLE
            FROM (FROM ({statement("fact_inventory")}) QUALIFY month = max(month) OVER ()) GROUP BY ALL"""
        ).fetchall()
        open_orders = connection.sql(
            f"""SELECT (company, product_line), coalesce(sum(quantity), 0)::DOUBLE
            FROM (
                FROM ({statement("fact_purchases")})
                QUALIFY count(actual_deliv_date) OVER (PARTITION BY company, po_number, item_code, doc_date) = 0
            ) GROUP BY ALL"""
        ).fetchall()
    forecast_totals = defaultdict(float)
    for row in forecasting.forecast_results(spark, odd_dir).collect():
        forecast_totals[
            row.company, row.product_line, row.model_used
        ] += row.forecast_quantity
    expected = []
    for key, quantity in forecast_totals.items():
        on_hand = dict(stock).get(key[:2], 0.0)
        on_order = dict(open_orders).get(key[:2], 0.0)
        expected.append(
            (*key, quantity, on_hand, on_order, max(0.0, quantity - on_hand - on_order))
        )
    assert_same_rows(forecasting.purchasing_review(spark, odd_dir).collect(), expected)


def test_forecast_from_streamed_monthly_table_matches_batch_forecast(spark, small_dir):
    streamed_forecast_df = forecast.forecast_monthly_table(
        streams.stream_monthly_product_sales(spark, small_dir), 3, 4
    )
    batch_rows = forecast.forecast_top_lines(
        load(spark, small_dir, SALES), 3, 4
    ).collect()
    assert len(batch_rows) > 50
    for actual, expected in zip(
        streamed_forecast_df.collect(), batch_rows, strict=True
    ):
        assert actual.asDict() == expected.asDict() | {
            name: pytest.approx(expected[name]) for name in BOUNDS
        }


def test_published_forecast_is_fitted_after_last_shuffle(spark, small_dir, monkeypatch):
    def capture_plan_and_write(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_dataset(df, *args, **kwargs)

    plans = []
    write_dataset = publishing.write_dataset
    monkeypatch.setattr(publishing, "write_dataset", capture_plan_and_write)
    forecasting.forecast_results(spark, small_dir)
    (plan,) = plans
    assert plan.count("ArrowEvalPython") == 1 and plan.index(
        "ArrowEvalPython"
    ) < plan.index("Exchange")


def test_item_forecasts_are_distributed_across_partitions(spark, small_dir):
    forecast_df = forecasting.item_demand_forecast(spark, small_dir).select(
        F.spark_partition_id(), "forecast_quantity"
    )
    assert len({partition_id for partition_id, _ in forecast_df.collect()}) >= min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_incremental_load_revises_forecast_and_preserves_earlier_batches(
    spark, tmp_path
):
    def load_and_forecast(month, quantity, load_date):
        write_export_file(
            tmp_path,
            SALES,
            [
                {
                    "inv_date": date(2025, month, 9),
                    "quantity": quantity,
                    "load_date": load_date,
                }
            ],
        )
        stored_df = forecasting.forecast_from_monthly_table(
            spark, str(tmp_path), str(tmp_path / "store"), horizon=2
        )
        return values(
            stored_df.selectExpr(
                "batch", "month(forecast_month)", "forecast_quantity", "revision_qty"
            )
        )

    batch_1 = [(1, 7, 10, None), (1, 8, 10, None)]
    batch_2 = [(2, 8, 15, 5), (2, 9, 15, None)]
    unrevised = [(batch, month, 10, 0) for batch in (2, 3) for month in (7, 8)]
    assert load_and_forecast(6, 10, date(2025, 6, 30)) == batch_1 + unrevised
    assert load_and_forecast(7, 20, date(2025, 7, 1)) == batch_1 + batch_2 + [
        (3, 8, 15, 0),
        (3, 9, 15, 0),
    ]
    for _ in range(2):
        assert load_and_forecast(6, 4, date(2026, 1, 1)) == batch_1 + batch_2 + [
            (3, 8, 17, 2),
            (3, 9, 17, 2),
        ]


def test_latest_planning_forecast_matches_published_forecast(
    spark, small_dir, empty_dir
):
    latest_df = (
        forecasting.forecast_from_monthly_table(spark, small_dir)
        .filter("batch = 3")
        .drop("batch", "revision_qty")
    )
    assert_same_rows(
        latest_df.collect(),
        forecasting.forecast_results(spark, small_dir).drop("notes").collect(),
    )
    assert forecasting.forecast_from_monthly_table(spark, empty_dir).collect() == []

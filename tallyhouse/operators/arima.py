"""Exact Gaussian maximum likelihood estimation of ARIMA(1,1,1), vectorized over an Arrow batch of series.

The monthly first differences follow ``w[t] = ar * w[t-1] + e[t] + ma * e[t-1]``. The pre-sample history enters
through one unknown initial state, whose variance is ``(ar + ma)^2 / (1 - ar^2)`` times the innovation variance.
Integrating it out leaves a likelihood that depends on the data through six sums, which depend only on ``ma``.
Each ``ma`` candidate therefore costs one pass over the series, while each ``ar`` candidate takes constant time.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# next_change is the one-step-ahead forecast of the differenced series. last_shock_doubt is the posterior
# variance of the last innovation, as a multiple of sigma2.
FIELDS = (
    "ar_coef",
    "ma_coef",
    "sigma2",
    "log_likelihood",
    "next_change",
    "last_shock_doubt",
)

COEFFICIENT_LIMIT = 0.9999
_GRID_POINTS = 25
_REFINEMENT_STEPS = 8
_SERIES_PER_CHUNK = 128


def fit_arima(changes: Column) -> Column:
    """Fit an array of monthly differences. Return a struct of ``FIELDS``, or null for null input or a failed fit."""
    fields = ", ".join(f"{name}: double" for name in FIELDS)
    return F.arrow_udf(_fit_batch, f"struct<{fields}>")(changes.cast("array<double>"))


def _fit_batch(changes: pa.Array) -> pa.Array:
    """Fit series of similar length together, as rows of a matrix left-padded with zeros."""
    lengths = changes.value_lengths().fill_null(0).to_numpy()
    values = changes.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    fits = np.full((len(FIELDS), len(lengths)), np.nan)
    rows_by_length = np.argsort(lengths)[np.count_nonzero(lengths == 0) :]
    for chunk_start in range(0, len(rows_by_length), _SERIES_PER_CHUNK):
        rows = rows_by_length[chunk_start : chunk_start + _SERIES_PER_CHUNK]
        lags = np.arange(lengths[rows].max(), 0, -1)
        gathered = values.take(ends[rows, None] - lags, mode="clip")
        with np.errstate(all="ignore"):
            fits[:, rows] = _fit(
                np.where(lags <= lengths[rows, None], gathered, 0), lengths[rows]
            )
    return pa.StructArray.from_arrays(
        list(fits), FIELDS, mask=pa.array(~np.isfinite(fits).all(axis=0))
    )


def _fit(changes: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Estimate ``FIELDS`` for each series. Leading axes index candidate coefficients; the last axis indexes series."""

    def optimize_ar(ma: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _minimize(_ArLikelihood(changes, lengths, ma).deviance, ma.ndim)

    ma, _ = _minimize(lambda candidates: optimize_ar(candidates)[1], 1)
    ar, deviance = optimize_ar(ma)
    model = _ArLikelihood(changes, lengths, ma)
    sum_squares, _, initial_state, posterior_variance = model.solve(ar)
    last_innovation = model.last - ar * model.previous - model.last_echo * initial_state
    log_likelihood = -0.5 * (deviance + lengths * (np.log(2 * np.pi / lengths) + 1))
    next_change = ar * changes[:, -1] + ma * last_innovation
    return [
        ar,
        ma,
        sum_squares / lengths,
        log_likelihood,
        next_change,
        model.last_echo**2 * posterior_variance,
    ]


class _ArLikelihood:
    """The likelihood as a function of ``ar``, for a fixed ``ma``.

    Let ``x`` be the differenced series after inverse MA filtering. Each innovation is ``x[t] - ar * x[t-1]``
    minus the initial state weighted by its impulse response ``(-ma)^t`` (``echo`` in the attribute names).
    """

    def __init__(self, changes: np.ndarray, lengths: np.ndarray, ma: np.ndarray):
        x = prev_x = impulse = sum_squares = sum_lag_products = sum_impulse_x = (
            sum_impulse_sq
        ) = 0.0
        for months_left, change in zip(range(changes.shape[1], 0, -1), changes.T):
            x, prev_x = change - ma * x, x
            impulse = (lengths == months_left) - ma * impulse
            sum_squares = sum_squares + x * x
            sum_lag_products = sum_lag_products + x * prev_x
            sum_impulse_x = sum_impulse_x + impulse * x
            sum_impulse_sq = sum_impulse_sq + impulse * impulse
        self.ma, self.lengths = ma, lengths
        self.last = x
        self.previous = prev_x
        self.last_echo = impulse
        self.squares = sum_squares
        self.lagged = sum_lag_products
        self.earlier_squares = sum_squares - x * x
        self.echoes = sum_impulse_sq
        self.echoed = sum_impulse_x
        self.echoed_lag = -ma * (sum_impulse_x - impulse * x)

    def solve(self, ar: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the sum of squares, covariance determinant, and posterior mean and variance of the initial state."""
        prior_variance = (ar + self.ma) ** 2 / (1 - ar * ar)
        determinant = 1 + prior_variance * self.echoes
        posterior_variance = prior_variance / determinant
        cross_term = self.echoed - ar * self.echoed_lag
        initial_state = posterior_variance * cross_term
        sum_squares = (
            self.squares
            + ar * (ar * self.earlier_squares - 2 * self.lagged)
            - initial_state * cross_term
        )
        return sum_squares, determinant, initial_state, posterior_variance

    def deviance(self, ar: np.ndarray) -> np.ndarray:
        """Return -2 times the log-likelihood with the innovation variance profiled out, up to a constant."""
        sum_squares, determinant, _, _ = self.solve(ar)
        return self.lengths * np.log(sum_squares) + np.log(determinant)


def _minimize(
    cost_fn: Callable[[np.ndarray], np.ndarray], ndim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best coefficient and its cost for each problem in an ``ndim``-dimensional array.

    A grid search finds the best starting point, which is refined by step halving. Both operate on the arcsine
    of the coefficient, giving the finest resolution near -1 and 1, where the minima are narrow.
    """

    def select_best(angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        costs = cost_fn(COEFFICIENT_LIMIT * np.sin(angles))
        return np.take_along_axis(angles, costs.argmin(axis=0)[None], axis=0)[
            0
        ], costs.min(axis=0)

    grid, step = np.linspace(-np.pi / 2, np.pi / 2, _GRID_POINTS, retstep=True)
    angle, min_cost = select_best(grid.reshape(-1, *[1] * ndim))
    for _ in range(_REFINEMENT_STEPS):
        step /= 2
        neighbour, neighbour_cost = select_best(np.stack([angle - step, angle + step]))
        angle = np.where(neighbour_cost < min_cost, neighbour, angle)
        min_cost = np.fmin(neighbour_cost, min_cost)
    return COEFFICIENT_LIMIT * np.sin(angle), min_cost

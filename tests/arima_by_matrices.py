"""Brute-force ARIMA(1,1,1) reference implementation using full covariance matrices and a dense grid search."""

from statistics import NormalDist

import numpy as np


def covariance(ar, ma, size):
    """Return the covariance matrix of ``size`` differences at unit innovation variance for each (ar, ma) pair."""
    ar, ma = (np.asarray(coef, float)[..., None] for coef in (ar, ma))
    variance = (1 + 2 * ar * ma + ma**2) / (1 - ar**2)
    autocovariances = (
        (1 + ar * ma) * (ar + ma) / (1 - ar**2) * ar ** np.arange(size - 1)
    )
    lags = np.abs(np.subtract.outer(np.arange(size), np.arange(size)))
    return np.concatenate([variance, autocovariances], axis=-1)[..., lags]


def log_density(diffs, ar, ma, sigma2=None):
    """Return the log-likelihood of ``diffs`` and the innovation variance (``sigma2`` if given, else its MLE)."""
    cov = covariance(ar, ma, len(diffs))
    size = len(diffs)
    quad_form = np.linalg.solve(cov, diffs) @ diffs
    sigma2 = quad_form / size if sigma2 is None else sigma2
    return (
        -0.5
        * (
            size * np.log(2 * np.pi * sigma2)
            + np.linalg.slogdet(cov)[1]
            + quad_form / sigma2
        ),
        sigma2,
    )


def fit_by_grid_search(diffs):
    """Return the best (ar, ma, sigma2, log-likelihood) found by a coarse-to-fine grid search."""
    centre = np.zeros(2)
    radius = np.pi / 2
    num_points = 41
    for _ in range(6):
        offsets = np.linspace(-radius, radius, num_points)
        angles = centre[:, None] + np.reshape(np.meshgrid(offsets, offsets), (2, -1))
        ar, ma = 0.9999 * np.sin(angles)
        log_likelihoods, variances = log_density(diffs, ar, ma)
        best_idx = log_likelihoods.argmax()
        centre = angles[:, best_idx]
        radius = 3 * radius / (num_points - 1)
        num_points = 11
    return ar[best_idx], ma[best_idx], variances[best_idx], log_likelihoods[best_idx]


def predict(history, ar, ma, sigma2, horizon):
    """Return forecast rows of (mean, lower bound, upper bound), floored at 0, and the standard errors."""
    diffs = np.diff(history)
    n_obs = len(diffs)
    cov = sigma2 * covariance(ar, ma, n_obs + horizon)
    weights = np.linalg.solve(cov[:n_obs, :n_obs], cov[:n_obs, n_obs:]).T
    cumsum_op = np.tril(np.ones((horizon, horizon)))
    mean = history[-1] + cumsum_op @ weights @ diffs
    std_errors = np.sqrt(
        np.diag(
            cumsum_op
            @ (cov[n_obs:, n_obs:] - weights @ cov[:n_obs, n_obs:])
            @ cumsum_op.T
        )
    )
    margin = NormalDist().inv_cdf(0.9) * std_errors
    return (
        np.maximum(0, np.column_stack([mean, mean - margin, mean + margin])),
        std_errors,
    )

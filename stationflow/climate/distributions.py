"""Maximum-likelihood distribution fitting for small samples, such as one value per year of a station's record."""

import math
from collections.abc import Callable

import numpy as np

# Enough iterations to narrow any interval to double precision.
BISECTION_ITERATIONS = 60

# At or above this value, the asymptotic series of the digamma function is accurate to about twelve digits.
ASYMPTOTIC_THRESHOLD = 16


def fit_gumbel(maxima: np.ndarray) -> tuple[float, float]:
    """Fit a Gumbel distribution to `maxima` and return (location, scale). Values must not all be equal."""
    excess = maxima - maxima.min()
    mean = excess.mean()

    def likelihood_equation(scale: float) -> float:
        weights = np.exp(-excess / scale)
        return scale - mean + weights @ excess / weights.sum()

    scale = _find_root(likelihood_equation, 0, mean)
    return maxima.min() - scale * math.log(np.exp(-excess / scale).mean()), scale


def fit_gamma(amounts: np.ndarray) -> tuple[float, float]:
    """Fit a gamma distribution and return (shape, scale). Values must be positive and not all equal."""
    log_mean_ratio = -np.log(amounts / amounts.mean()).mean()
    shape = _find_root(
        lambda shape: log_mean_ratio - _log_minus_digamma(shape),
        0.5 / log_mean_ratio,
        1 / log_mean_ratio,
    )
    return shape, amounts.mean() / shape


def gamma_cdf(shape: float, x: float) -> float:
    """Evaluate the unit-scale gamma CDF by its power series. Terms decay rapidly beyond index `x - shape`."""
    if x <= 0:
        return 0.0
    indices = np.arange(1, max(x - shape, 0) + 10 * math.sqrt(x) + 40)
    log_terms = np.cumsum(
        np.append(
            shape * math.log(x) - x - math.lgamma(shape + 1),
            np.log(x / (shape + indices)),
        )
    )
    return min(np.exp(log_terms).sum(), 1.0)


def _log_minus_digamma(x: float) -> float:
    n_steps = max(math.ceil(ASYMPTOTIC_THRESHOLD - x), 0)
    shifted_x = x + n_steps
    series = (
        1 / (2 * shifted_x)
        + 1 / (12 * shifted_x**2)
        - 1 / (120 * shifted_x**4)
        + 1 / (252 * shifted_x**6)
    )
    return (
        series
        + math.log(x / shifted_x)
        + sum(1 / (x + step) for step in range(n_steps))
    )


def _find_root(
    increasing_fn: Callable[[float], float], low: float, high: float
) -> float:
    for _ in range(BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (mid, high) if increasing_fn(mid) < 0 else (low, mid)
    return (low + high) / 2

"""Estimate the inactivity threshold that separates within-session pauses from between-session pauses.

Fits a two-component Gaussian mixture to the log pause durations (Halfaker et al., 2015). Spark
aggregates the pauses into narrow bins with a count, mean and variance. No pause exceeds 10,000 years,
so there are fewer than 7,000 bins regardless of input size, and the fit needs only those statistics.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.pauses import find_pauses
from clickloom.sources.scratch import create_small_dataframe

MIN_PAUSES = 100
MIN_DEVIATION = 0.25
BINS_PER_UNIT = 256

MAX_ITERATIONS = 2000
TOLERANCE = 1e-13
STARTING_QUANTILES = np.linspace(0.05, 0.95, 10)

RESULT_SCHEMA = (
    "pauses bigint, short_weight double, short_mean double, short_sd double, "
    "long_mean double, long_sd double, boundary double"
)


class Bins(NamedTuple):
    share: np.ndarray
    mean: np.ndarray
    variance: np.ndarray


class Mixture(NamedTuple):
    """Gaussian mixture parameters. Each field is a column vector with one row per component."""

    weight: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    def log_densities(
        self, mean: np.ndarray | float, variance: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return each component's weighted log density, up to a constant, averaged within bins with these moments."""
        return np.log(self.weight / self.deviation) - (
            (mean - self.mean) ** 2 + variance
        ) / (2 * self.deviation**2)


def fit_session_gap(events: DataFrame) -> DataFrame:
    """Fit the mixture and return one row with both components and their decision `boundary`.

    The result is empty if there are fewer than 100 pauses. Durations are in natural log seconds,
    so exp(`boundary`) is the suggested session gap.
    """
    log_pause = F.log("seconds")
    bin_stats = (
        find_pauses(events)
        .filter(F.col("seconds") > 0)
        .groupBy(F.floor(log_pause * BINS_PER_UNIT))
        .agg(F.count("*"), F.avg(log_pause), F.var_pop(log_pause))
    )
    _, counts, means, variances = (
        np.array(sorted(bin_stats.collect()), dtype=float).reshape(-1, 4).T
    )
    pause_count = int(counts.sum())
    rows = []
    if pause_count >= MIN_PAUSES:
        rows.append(
            (
                pause_count,
                *_summarize_mixture(
                    fit_best_mixture(Bins(counts / pause_count, means, variances))
                ),
            )
        )
    return create_small_dataframe(events.sparkSession, rows, RESULT_SCHEMA)


def fit_best_mixture(bins: Bins) -> Mixture:
    """Return the highest-likelihood EM fit, initializing with both a split and a narrow peak at each decile."""
    points = bins.mean[np.searchsorted(np.cumsum(bins.share), STARTING_QUANTILES)]
    masks = [bins.mean <= point for point in points] + [
        abs(bins.mean - point) <= MIN_DEVIATION for point in points
    ]
    return max(
        (_expectation_maximization(bins, mask) for mask in masks),
        key=lambda fit: fit[0],
    )[1]


def _expectation_maximization(
    bins: Bins, initial_mask: np.ndarray
) -> tuple[float, Mixture]:
    posteriors = np.array([initial_mask, ~initial_mask], dtype=float)
    log_likelihood = -np.inf
    for _ in range(MAX_ITERATIONS):
        mass = np.maximum(posteriors, 1e-200) * bins.share
        weight = mass.sum(axis=1, keepdims=True)
        mean = (mass * bins.mean).sum(axis=1, keepdims=True) / weight
        variance = (mass * ((bins.mean - mean) ** 2 + bins.variance)).sum(
            axis=1, keepdims=True
        ) / weight
        mixture = Mixture(weight, mean, np.maximum(np.sqrt(variance), MIN_DEVIATION))
        log_prob = mixture.log_densities(bins.mean, bins.variance)
        log_norm = np.logaddexp(*log_prob)
        posteriors = np.exp(log_prob - log_norm)
        previous = log_likelihood
        log_likelihood = float((log_norm * bins.share).sum())
        if log_likelihood - previous < TOLERANCE:
            break
    return log_likelihood, mixture


def _summarize_mixture(mixture: Mixture) -> list[float | None]:
    by_mean = np.argsort(mixture.mean[:, 0])
    mixture = Mixture(*(field[by_mean] for field in mixture))
    (short_weight, _), (short_mean, long_mean), (short_sd, long_sd) = (
        field[:, 0].tolist() for field in mixture
    )
    return [
        short_weight,
        short_mean,
        short_sd,
        long_mean,
        long_sd,
        _find_decision_boundary(mixture, short_mean, long_mean),
    ]


def _find_decision_boundary(mixture: Mixture, low: float, high: float) -> float | None:
    """Use bisection to find the point between `low` and `high` where both components are equally likely."""

    def is_short_more_likely(point: float) -> bool:
        short_log_prob, long_log_prob = mixture.log_densities(point)[:, 0]
        return short_log_prob > long_log_prob

    if not is_short_more_likely(low) or is_short_more_likely(high):
        return None
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (middle, high) if is_short_more_likely(middle) else (low, middle)
    return low

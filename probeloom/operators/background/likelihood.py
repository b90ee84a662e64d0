"""Fit the background model by maximum likelihood, avoiding the bias of mode-based estimates.

Spark aggregates each array into a few thousand bins, a single task maximizes the likelihood of
those bins, and Spark then evaluates the fit on all of the array's values.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.functions.normal import SQRT_TWO_PI, scaled_tail, scaled_tail_numpy
from probeloom.functions.numeric import is_finite
from probeloom.operators.groups import sizes_from_counts
from probeloom.sources.scratch import materialize

MIN_DISTINCT_VALUES = 10

# Bins are log-spaced from the array's minimum. The density has high curvature only near the
# minimum; further out its logarithm is linear or quadratic, so a bin's mean and variance suffice.
_BINS_PER_OCTAVE = 64
_OCTAVES = 60

_MAX_HALVINGS = 40

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def fit_background(readings: DataFrame) -> DataFrame:
    """Return n_values, the fitted mu, sigma and alpha, and the mean log-likelihood per `cel_path`.

    For arrays with too few distinct finite intensities, only `n_values` is populated.
    """
    count = F.col("count")
    histogram = materialize(
        readings.filter(is_finite("intensity")).groupBy("cel_path", "intensity").count()
    )
    array_stats = materialize(
        histogram.groupBy("cel_path").agg(
            F.sum(count).alias("n_values"),
            F.count("*").alias("n_distinct"),
            F.min("intensity").alias("low"),
            (F.max("intensity") - F.min("intensity")).alias("span"),
        )
    )
    sizes = sizes_from_counts(array_stats, ["cel_path"], "n_distinct")
    eligible_arrays = sizes.broadcast(
        array_stats.filter(F.col("n_distinct") >= MIN_DISTINCT_VALUES)
    )

    scaled_value = (F.col("intensity") - F.col("low")) / F.col("span")
    bin_index = F.floor(
        F.greatest(F.log2(scaled_value), F.lit(-_OCTAVES)) * _BINS_PER_OCTAVE
    )
    parameters = (
        histogram.join(eligible_arrays, "cel_path")
        .groupBy("cel_path", "low", "span", bin_index.alias("bin"))
        .agg(
            *(
                F.sum(count * scaled_value**power).alias(f"moment_{power}")
                for power in range(3)
            )
        )
        .repartition(sizes.tasks, "cel_path")
        .groupBy("cel_path")
        .applyInArrow(
            _fit_bins, "cel_path string, mu double, sigma double, alpha double"
        )
    )
    scored_df = (
        _with_log_density(histogram.join(sizes.broadcast(parameters), "cel_path"))
        .groupBy("cel_path", "mu", "sigma", "alpha")
        .agg(
            (F.sum(count * F.col("log_density")) / F.sum(count)).alias(
                "mean_log_likelihood"
            )
        )
    )
    return array_stats.select("cel_path", "n_values").join(
        scored_df, "cel_path", "left"
    )


def _with_log_density(df: DataFrame) -> DataFrame:
    u = F.col("u")
    rate = F.col("rate")
    z = F.col("z")
    tail = F.col("tail")
    lower = F.log(tail) - u * u / 2
    upper = F.log1p(-tail * F.exp(-z * z / 2)) - rate * (u - rate / 2)
    return (
        df.withColumn("u", (F.col("intensity") - F.col("mu")) / F.col("sigma"))
        .withColumn("rate", F.col("alpha") * F.col("sigma"))
        .withColumn("z", u - rate)
        .withColumn("tail", scaled_tail(F.abs(z)))
        .withColumn(
            "log_density", F.log("alpha") + F.when(z < 0, lower).otherwise(upper)
        )
    )


def _build_log_likelihood(values: np.ndarray, weights: np.ndarray) -> Objective:
    """Build a function mapping (mu, log sigma, log alpha) to mean log-likelihood and gradient."""

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        mu = params[0]
        sigma = np.exp(params[1])
        rate = np.exp(params[1] + params[2])
        u = (values - mu) / sigma
        z = u - rate
        tail = scaled_tail_numpy(np.abs(z))
        gaussian = np.exp(-z * z / 2)
        lower = np.log(tail) - u * u / 2
        upper = np.log1p(-tail * gaussian) - rate * (u - rate / 2)
        hazard = (
            np.where(z < 0, 1 / tail, gaussian / (1 - tail * gaussian)) / SQRT_TWO_PI
        )
        grads = [
            (rate - hazard) / sigma,
            rate**2 - hazard * (u + rate),
            1 - rate * (z + hazard),
        ]
        return params[2] + weights @ np.where(z < 0, lower, upper), np.dot(
            grads, weights
        )

    return evaluate


def _maximize_bfgs(
    objective: Objective, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Maximize the objective with BFGS from `params`, returning the final value and parameters."""
    value, grad = objective(params)
    inv_hessian = np.diag([np.exp(2 * params[1]), 1.0, 1.0])
    while True:
        step = inv_hessian @ grad
        step /= max(1.0, np.abs(step[1:]).max())
        for _ in range(_MAX_HALVINGS):
            new_value, new_grad = objective(params + step)
            if new_value >= value + 1e-4 * (grad @ step):
                break
            step /= 2
        if not new_value > value + 1e-10:
            break
        grad_diff = grad - new_grad
        if grad_diff @ step > 0:
            proj = np.eye(3) - np.outer(step, grad_diff) / (grad_diff @ step)
            inv_hessian = proj @ inv_hessian @ proj.T + np.outer(step, step) / (
                grad_diff @ step
            )
        params = params + step
        value = new_value
        grad = new_grad
    return value, params


def _fit_bins(bins: pa.Table) -> pa.Table:
    bins = bins.sort_by("bin")
    counts, sums, sum_squares = (
        bins[f"moment_{power}"].to_numpy() for power in range(3)
    )
    means = sums / counts
    stddevs = np.sqrt(np.maximum(sum_squares / counts - means**2, 0))
    weights = counts / counts.sum()
    objective = _build_log_likelihood(
        np.r_[means - stddevs, means + stddevs], np.tile(weights, 2) / 2
    )

    mean = weights @ means
    stddev = math.sqrt(weights @ ((means - mean) ** 2 + stddevs**2))
    low_quantiles = means[np.searchsorted(np.cumsum(weights), [0.05, 0.4]).clip(min=1)]
    # Initial guesses are (mu, sigma, mean signal). The last two are near pure signal and pure noise.
    initial_guesses = [
        *(
            (quantile, quantile / 2, max(mean - quantile, mean / 4))
            for quantile in low_quantiles
        ),
        (mean - 0.7 * stddev, 0.7 * stddev, 0.7 * stddev),
        (-5e-6 * mean, 1e-6 * mean, mean),
        (mean - 0.01 * stddev, stddev, 0.01 * stddev),
    ]
    with np.errstate(all="ignore"):
        fits = [
            _maximize_bfgs(
                objective, np.array([mu, math.log(sigma), -math.log(signal)])
            )
            for mu, sigma, signal in initial_guesses
        ]
    mu, log_sigma, log_alpha = max(fits, key=lambda fit: fit[0])[1]
    low = bins["low"][0].as_py()
    span = bins["span"][0].as_py()
    return pa.table(
        {
            "cel_path": bins["cel_path"][:1],
            "mu": [low + span * mu],
            "sigma": [span * math.exp(log_sigma)],
            "alpha": [math.exp(log_alpha) / span],
        }
    )

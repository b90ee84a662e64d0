"""P-values for Student's t and Fisher's F distributions, which Spark does not provide."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_TERMS = 10_000
_TOLERANCE = 1e-14
_TINY = 1e-300


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) using Lentz's method."""
    value = np.ones_like(x)
    c = np.ones_like(x)
    d = np.zeros_like(x)
    for index in range(1, _MAX_TERMS):
        m = index // 2
        factor = -(a + m) * (a + b + m) if index % 2 else m * (b - m)
        term = factor * x / ((a + index - 1) * (a + index))
        c = 1 + term / c + _TINY
        d = 1 / (1 + term * d + _TINY)
        value *= c * d
        if index % 2 and not (np.abs(c * d - 1) > _TOLERANCE).any():
            break
    return 1 / value


def f_tail(
    f_statistic: np.ndarray, dof_between: np.ndarray, dof_within: np.ndarray
) -> np.ndarray:
    """Compute P(F >= f_statistic), preserving relative accuracy down to the smallest doubles."""
    a, b = dof_within / 2, dof_between / 2
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_beta = log_gamma(a) + log_gamma(b) - log_gamma(a + b)
    with np.errstate(divide="ignore", over="ignore"):
        odds = f_statistic * dof_between / dof_within
        log_x = -np.log1p(odds)
        log_1mx = -np.log1p(1 / odds)
    prefactor = np.exp(a * log_x + b * log_1mx - log_beta)
    # The continued fraction converges quickly below the beta mean; use the symmetry relation above it.
    use_direct = np.exp(log_x) < (a + 1) / (a + b + 2)
    shape_a = np.where(use_direct, a, b)
    shape_b = np.where(use_direct, b, a)
    beta_cdf = (
        prefactor
        / shape_a
        * _beta_continued_fraction(
            shape_a, shape_b, np.exp(np.where(use_direct, log_x, log_1mx))
        )
    )
    return np.where(use_direct, beta_cdf, 1 - beta_cdf)


def two_sided_tail(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Compute P(|T| >= |t|), using the fact that T^2 follows an F(1, dof) distribution."""
    with np.errstate(over="ignore"):
        return f_tail(t * t, np.ones(len(t)), dof)


def f_p_value(f_statistic: Column, dof_between: Column, dof_within: Column) -> Column:
    @F.pandas_udf("double")
    def p_value(
        statistics: pd.Series, dofs_between: pd.Series, dofs_within: pd.Series
    ) -> pd.Series:
        return pd.Series(
            f_tail(
                statistics.to_numpy(), dofs_between.to_numpy(), dofs_within.to_numpy()
            )
        )

    return p_value(f_statistic, dof_between, dof_within)


def two_sided_p_value(t: Column, dof: Column) -> Column:
    @F.pandas_udf("double")
    def p_value(statistics: pd.Series, dofs: pd.Series) -> pd.Series:
        return pd.Series(two_sided_tail(statistics.to_numpy(), dofs.to_numpy()))

    return p_value(t, dof)

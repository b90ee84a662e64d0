"""Standard normal tail functions built from native arithmetic expressions.

Spark has no error function. These approximations run in generated JVM code and are accurate to
about twelve digits far into both tails, where a direct PDF/CDF ratio would underflow.
"""

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_TWO_PI = math.sqrt(2 * math.pi)

# Rational approximation of P(Z > y) * exp(y^2 / 2), highest power first, after W. J. Cody,
# "Rational Chebyshev approximations for the error function" (1969).
_NUMERATOR = (
    1.0765576773720192e-8,
    0.39894151208813467,
    8.883149794388376,
    93.50665613217786,
    597.2702763948003,
    2494.5375852903727,
    6848.190450536282,
    11602.65143764735,
    9842.714838383978,
)
_DENOMINATOR = (
    1.0,
    22.266688044328116,
    235.387901782625,
    1519.3775994075548,
    6485.558298266761,
    18615.571640885098,
    34900.95272114598,
    38912.00328609327,
    19685.42967685999,
)

# Use Laplace's continued fraction beyond this many standard deviations from the mean.
_FAR_TAIL_THRESHOLD = 8.0
_CONTINUED_FRACTION_DEPTH = 12


def _scaled_near_tail(y):
    """Compute P(Z > y) * exp(y^2 / 2) for a Column or NumPy array y in [0, _FAR_TAIL_THRESHOLD]."""
    numerator = reduce(lambda acc, coeff: acc * y + coeff, _NUMERATOR)
    denominator = reduce(lambda acc, coeff: acc * y + coeff, _DENOMINATOR)
    return numerator / denominator


def _far_tail_mean_excess(y):
    """Compute E[Z - y | Z > y] for a Column or NumPy array y >= _FAR_TAIL_THRESHOLD."""
    return reduce(
        lambda acc, depth: depth / (y + acc),
        range(_CONTINUED_FRACTION_DEPTH, 0, -1),
        0.0,
    )


def scaled_tail(y: Column) -> Column:
    """Compute P(Z > y) * exp(y^2 / 2) for y >= 0."""
    return F.when(y < _FAR_TAIL_THRESHOLD, _scaled_near_tail(y)).otherwise(
        1 / (SQRT_TWO_PI * (y + _far_tail_mean_excess(y)))
    )


def scaled_tail_numpy(y: np.ndarray) -> np.ndarray:
    """Compute `scaled_tail` with NumPy, for use inside a task."""
    y_near = np.minimum(y, _FAR_TAIL_THRESHOLD)
    y_far = np.maximum(y, _FAR_TAIL_THRESHOLD)
    return np.where(
        y < _FAR_TAIL_THRESHOLD,
        _scaled_near_tail(y_near),
        1 / (SQRT_TWO_PI * (y_far + _far_tail_mean_excess(y_far))),
    )


def truncated_normal_mean(z: Column) -> Column:
    """Compute z + phi(z) / Phi(z), the mean of N(z, 1) truncated to positive values.

    Pass a plain column reference, because the argument is repeated many times in the expression.
    """
    abs_z = F.abs(z)
    tail = _scaled_near_tail(abs_z)
    scaled_cdf = F.when(z < 0, tail).otherwise(F.exp(z * z / 2) - tail)
    return (
        F.when(z >= _FAR_TAIL_THRESHOLD, z)
        .when(z <= -_FAR_TAIL_THRESHOLD, _far_tail_mean_excess(abs_z))
        .otherwise(z + 1 / (SQRT_TWO_PI * scaled_cdf))
    )

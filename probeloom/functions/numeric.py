"""Column expressions for intensities that may be null, NaN, infinite or non-positive."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitudes below this are floating-point noise on the log2 scale.
ZERO_TOLERANCE = 1e-9

# Maximum intensity reported by a 16-bit scanner.
SATURATION = 65535


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value) < math.inf


def is_finite_positive(col_name: str) -> Column:
    return (F.col(col_name) > 0) & (F.col(col_name) < math.inf)


def log2_or_null(col_name: str) -> Column:
    """Return the base-2 logarithm of finite, positive values, and null otherwise."""
    return F.when(is_finite_positive(col_name), F.log2(col_name))


def is_null_or_non_finite(col_name: str) -> Column:
    return F.isnull(col_name) | ~is_finite(col_name)


def is_saturated(col_name: str) -> Column:
    return is_finite(col_name) & (F.col(col_name) >= SATURATION)


def zero_small_values(*col_names: str) -> list[Column]:
    """Return the named columns with magnitudes below `ZERO_TOLERANCE` replaced by zero."""
    return [
        F.when(F.abs(name) < ZERO_TOLERANCE, 0.0).otherwise(F.col(name)).alias(name)
        for name in col_names
    ]


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that stays exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def interpolate(lower: Column, upper: Column, fraction: Column) -> Column:
    """Interpolate linearly from `lower` to `upper`, which may be null when `fraction` is 0."""
    return F.when(fraction == 0, lower).otherwise(lower + fraction * (upper - lower))

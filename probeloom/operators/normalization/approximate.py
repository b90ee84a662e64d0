"""Approximate quantiles and normalization using mergeable sketches.

Sketches avoid sorting or shuffling each array's rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeloom.functions.arrays import evenly_spaced_fractions
from probeloom.functions.numeric import interpolate, is_finite
from probeloom.operators.groups import sizes_from_counts
from probeloom.operators.normalization.ranks import conform_corrected
from probeloom.sources.scratch import materialize

# The rank error of a quantile is at most the array's length divided by this value.
_SKETCH_ACCURACY = 4000

# Each array is summarized by 2^9 evenly spaced quantiles, used as interpolation knots.
_SEARCH_STEPS = 9
_NUM_KNOTS = 2**_SEARCH_STEPS


def _sketch_quantiles(df: DataFrame, fractions: Column) -> DataFrame:
    quantiles = F.percentile_approx("intensity_value", fractions, _SKETCH_ACCURACY)
    return df.groupBy("sample").agg(
        F.count("*").alias("n_values"), F.sort_array(quantiles).alias("knots")
    )


def approximate_percentiles(corrected: DataFrame) -> DataFrame:
    """Return (sample, percent, n_values, intensity) for percentiles 1-99 of the finite values."""
    sketches = _sketch_quantiles(
        corrected.filter(is_finite("intensity_value")),
        evenly_spaced_fractions(1, 99, 100),
    )
    return sketches.select(
        "sample", "n_values", F.posexplode("knots").alias("index", "intensity")
    ).select("sample", (F.col("index") + 1).alias("percent"), "n_values", "intensity")


def approximate_normalize(corrected: DataFrame) -> DataFrame:
    """Normalize finite intensities by approximate quantile, within 0.3% rank error per array.

    Each intensity is located among its array's knots and mapped to the mean of all arrays at that
    quantile, which aligns arrays of unequal length. The mapping is non-decreasing and keeps ties.
    """
    df, target_col = conform_corrected(corrected)
    df = df.select("sample", "probe", target_col, "intensity_value")
    df = df.filter(is_finite("intensity_value"))
    sketches = materialize(
        _sketch_quantiles(
            df, evenly_spaced_fractions(0, _NUM_KNOTS - 1, _NUM_KNOTS - 1)
        )
    )
    mean_quantiles = (
        sketches.select(F.posexplode("knots"))
        .groupBy("pos")
        .agg(F.avg("col").alias("mean"))
        .agg(F.sort_array(F.collect_list("mean")))
        .scalar()
    )

    value = F.col("intensity_value")
    knots = F.col("knots")
    knot_idx = F.col("knot")
    first_equal_indices = F.transform(
        knots, lambda x: (F.array_position(knots, x) - 1).cast("int")
    )
    quantile_curves = sizes_from_counts(sketches, ["sample"], "n_values").broadcast(
        sketches.withColumns(
            {"first_equal": first_equal_indices, "means": mean_quantiles}
        ),
        20 * _NUM_KNOTS,
    )
    # Binary search for the last knot at or below the value, unrolled to allow code generation.
    indexed_df = df.join(quantile_curves, "sample").withColumn("knot", F.lit(0))
    for power in reversed(range(_SEARCH_STEPS)):
        next_idx = knot_idx + 2**power
        indexed_df = indexed_df.withColumn(
            "knot", F.when(knots[next_idx] <= value, next_idx).otherwise(knot_idx)
        )

    lower = F.get("means", knot_idx)
    upper = F.get("means", knot_idx + 1)
    fraction = (value - knots[knot_idx]) / (
        F.get(knots, knot_idx + 1) - knots[knot_idx]
    )
    tie_midpoint = ((F.get("first_equal", knot_idx) + knot_idx) / 2).cast("int")
    normalized_value = F.when(
        (value <= knots[knot_idx]) | (knot_idx == _NUM_KNOTS - 1),
        F.get("means", tie_midpoint),
    ).otherwise(F.least(interpolate(lower, upper, fraction), upper))
    return indexed_df.select(
        *df.columns, normalized_value.alias("normalized_intensity_value")
    )

"""Normalization to a stored reference distribution, so new arrays do not change earlier results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.functions.numeric import interpolate, is_finite
from probeloom.operators.groups import sizes_from_counts
from probeloom.operators.joins import broadcast_numeric_table
from probeloom.operators.normalization.ranks import (
    conform_corrected,
    compute_rank_totals,
)
from probeloom.operators.ordering import expand_ranges, with_position


def fit_reference_distribution(corrected: DataFrame) -> DataFrame:
    """Return the mean quantile curve of the arrays' finite intensities as (point, intensity).

    The curve has one evenly spaced point per value in the longest array, with a minimum of two.
    Shorter arrays are resampled by linear interpolation. Arrays of equal length are summed
    first, so resampling runs once per distinct length.
    """
    finite_df = conform_corrected(corrected)[0].filter(is_finite("intensity_value"))
    lengths = finite_df.groupBy("sample").agg(F.count("*").alias("length"))
    sizes = sizes_from_counts(lengths, ["sample"], "length")
    last_point = max(sizes.largest, 2) - 1
    rank_totals = compute_rank_totals(
        finite_df.join(sizes.broadcast(lengths), "sample"), ["length"], sizes
    )

    # Each rank contributes to the points between its neighbours; weight decreases with distance.
    index = (F.col("rank_no") - 1).cast("double")
    n_intervals = (F.col("length") - 1).cast("double")
    scale = last_point / F.greatest(n_intervals, F.lit(1))
    point_ranges = rank_totals.withColumns(
        {
            "first": F.greatest(F.ceil((index - 1) * scale), F.lit(0)),
            "last": F.least(F.floor((index + 1) * scale), F.lit(last_point)),
        }
    )
    weight = 1 - F.abs(F.col("point") * n_intervals / last_point - index)
    return (
        expand_ranges(point_ranges, "first", "last", "point", sizes.rows)
        .filter(weight > 0)
        .groupBy("point")
        .agg(
            F.try_divide(F.sum(weight * F.col("total")), F.lit(sizes.groups)).alias(
                "intensity"
            )
        )
    )


def normalize_to_reference(corrected: DataFrame, distribution: DataFrame) -> DataFrame:
    """Map each array's finite intensities to the matching quantiles of a reference distribution.

    Arrays are normalized independently. An empty distribution produces null values.
    """
    df, target_col = conform_corrected(corrected)
    n_points = distribution.count()
    ranked_df = with_position(
        df.filter(is_finite("intensity_value")),
        ["sample"],
        ["intensity_value", "probe", target_col],
    )
    last_point = float(max(n_points - 1, 0))
    scaled_rank = F.try_divide(
        (F.col("position") - 1) * last_point, F.col("group_size") - 1
    )
    scaled_df = ranked_df.withColumn(
        "place", F.coalesce(scaled_rank, F.lit(last_point / 2))
    )

    lower_point = F.floor("place")
    reference_df = broadcast_numeric_table(
        distribution.select("point", "intensity"), n_points
    )
    normalized_value = interpolate(
        F.col("lower.intensity"), F.col("upper.intensity"), F.col("place") - lower_point
    )
    return (
        scaled_df.join(
            reference_df.alias("lower"), F.col("lower.point") == lower_point, "left"
        )
        .join(
            reference_df.alias("upper"), F.col("upper.point") == lower_point + 1, "left"
        )
        .select(
            "sample",
            "probe",
            target_col,
            normalized_value.alias("normalized_intensity_value"),
        )
    )

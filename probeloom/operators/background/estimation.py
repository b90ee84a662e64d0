"""Estimate mode-based background parameters for each array (Irizarry et al. 2003).

`peak` is the mode of the intensities. The noise mean `mu` is the mode of those below the peak, and
the noise standard deviation `sigma` is computed from those below mu, mirrored around mu. The signal
rate `alpha` is the reciprocal of the mode of the excess above mu. A parameter that cannot be
estimated is null, as are any parameters derived from it.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.functions.numeric import is_finite
from probeloom.operators.background.density import (
    COARSE_POINTS_PER_BANDWIDTH,
    GRID_MARGIN,
    GRID_POINTS,
    KERNEL_RADIUS,
    RULE_EXPONENT,
    BANDWIDTH_FACTOR,
    RULE_IQR_DIVISOR,
    find_density_peak,
    estimate_histogram_mode,
    build_search_grid,
)
from probeloom.operators.groups import GroupSizes, compute_group_sizes
from probeloom.operators.joins import materialize_lookup
from probeloom.operators.quantiles import group_quantiles
from probeloom.sources.scratch import materialize

_SCHEMA = "cel_path string, n_values bigint, peak double, mu double, sigma double, alpha double"
_QUARTILES = {"q1": 0.25, "q3": 0.75}


def estimate_histogram_sizes(raw_df: DataFrame, array_sizes: GroupSizes) -> GroupSizes:
    """Return upper bounds on the number of distinct intensities per array.

    Large arrays require an extra scan, but the raw rows are not shuffled.
    """
    if array_sizes.fit_in_memory:
        return array_sizes
    return compute_group_sizes(
        raw_df.select("cel_path", "intensity").distinct(), ["cel_path"]
    )


def estimate_background(
    readings: DataFrame, approximate: bool = False, sizes: GroupSizes | None = None
) -> DataFrame:
    """Return one row of background parameters for each `cel_path` with a finite `intensity`.

    Readings are first aggregated into a histogram. For scanner data, it has at most 65,536 entries
    per array and is processed in a single task. Arrays with too many distinct values for one task
    fall back to distributed estimation.

    `approximate` searches a coarser grid. Pass `sizes` from `estimate_histogram_sizes` to skip
    materializing and measuring the histogram when each array's entries fit in memory.
    """
    finite_intensity = F.when(is_finite("intensity"), F.col("intensity"))
    values = readings.select("cel_path", finite_intensity.alias("intensity"))
    histogram = (
        values.groupBy("cel_path", "intensity")
        .agg(F.count("intensity").alias("count"))
        .where(F.col("count") > 0)
    )
    if sizes is None or not sizes.fit_in_memory:
        histogram = materialize(histogram)
        sizes = compute_group_sizes(histogram, ["cel_path"])

    def estimate_small_arrays(small_df: DataFrame) -> DataFrame:
        grouped = small_df.repartition(sizes.tasks, "cel_path").groupBy("cel_path")
        return grouped.applyInArrow(
            lambda table: _estimate_from_histogram(table, approximate), _SCHEMA
        )

    def estimate_large_arrays(large_df: DataFrame) -> DataFrame:
        array_keys = materialize_lookup(large_df.select("cel_path").distinct())
        array_values = materialize(
            values.dropna().join(array_keys, "cel_path", "left_semi")
        )
        return _estimate_distributed(array_values, approximate)

    return sizes.route(
        histogram, sizes.memory_limit, estimate_small_arrays, estimate_large_arrays
    )


def _estimate_from_histogram(histogram: pa.Table, approximate: bool) -> pa.Table:
    histogram = histogram.sort_by("intensity")
    values = histogram["intensity"].to_numpy()
    counts = histogram["count"].to_numpy()
    estimate_mode = partial(estimate_histogram_mode, approximate=approximate)

    peak = estimate_mode(values, counts)
    mu = estimate_mode(values[values < peak], counts[values < peak])
    is_noise, is_signal = values < mu, values > mu
    dof = counts[is_noise].sum() - 1
    sum_squares = np.dot(counts[is_noise], (values[is_noise] - mu) ** 2)
    signal_mode = estimate_mode(values[is_signal] - mu, counts[is_signal])
    parameters = {
        "peak": peak,
        "mu": mu,
        "sigma": math.sqrt(2 * sum_squares / dof) if dof > 0 else math.nan,
        "alpha": 1 / signal_mode if signal_mode > 0 else math.nan,
    }
    return pa.table(
        {"cel_path": histogram["cel_path"][:1], "n_values": [counts.sum()]}
        | {
            name: pa.array([x], pa.float64(), from_pandas=True)
            for name, x in parameters.items()
        }
    )


def _estimate_distributed(values: DataFrame, approximate: bool) -> DataFrame:
    sizes = compute_group_sizes(values, ["cel_path"])
    intensity, mu = F.col("intensity"), F.col("mu")

    def estimate_modes(df: DataFrame, output_col: str) -> DataFrame:
        modes = _estimate_modes_distributed(
            df.select("cel_path", "intensity"), approximate, sizes
        )
        return materialize(modes.withColumnRenamed("mode", output_col))

    peaks = estimate_modes(values, "peak")
    mus = estimate_modes(
        values.join(sizes.broadcast(peaks), "cel_path").where("intensity < peak"), "mu"
    )
    excess = values.join(sizes.broadcast(mus), "cel_path").withColumn(
        "intensity", intensity - mu
    )
    signal_modes = estimate_modes(excess.where(intensity > 0), "signal")
    variance = F.try_divide(2 * F.sum(intensity * intensity), F.count("*") - 1)
    sigmas = (
        excess.where(intensity < 0)
        .groupBy("cel_path")
        .agg(F.sqrt(variance).alias("sigma"))
    )

    parameters = values.groupBy("cel_path").agg(F.count("*").alias("n_values"))
    for estimates in (peaks, mus, sigmas, signal_modes):
        parameters = parameters.join(estimates, "cel_path", "left")
    alpha = F.when(F.col("signal") > 0, 1 / F.col("signal"))
    return parameters.withColumn("alpha", alpha).drop("signal")


def _compute_bandwidths(values: DataFrame, sizes: GroupSizes) -> DataFrame:
    """Return (cel_path, low, high, bandwidth) for each array with a positive bandwidth."""
    agg_exprs = (
        F.min("intensity").alias("low"),
        F.max("intensity").alias("high"),
        F.stddev_samp("intensity").alias("deviation"),
    )
    stats = group_quantiles(
        values, ["cel_path"], "intensity", _QUARTILES, *agg_exprs, sizes=sizes
    )
    scale = F.least("deviation", (F.col("q3") - F.col("q1")) / RULE_IQR_DIVISOR)
    bandwidth = BANDWIDTH_FACTOR * scale * F.pow("n_values", RULE_EXPONENT)
    return stats.select("cel_path", "low", "high", bandwidth.alias("bandwidth")).where(
        "bandwidth > 0"
    )


def _estimate_modes_distributed(
    values: DataFrame, approximate: bool, sizes: GroupSizes
) -> DataFrame:
    """Estimate each array's mode by a grid search over binned values.

    Values whose kernels cover the same grid points share a bin, giving at most two bins per point.
    """
    bandwidth = F.col("bandwidth")
    start = F.col("low") - GRID_MARGIN * bandwidth
    end = F.col("high") + GRID_MARGIN * bandwidth
    step = (end - start) / (GRID_POINTS - 1)
    if approximate:
        step *= F.greatest(
            F.floor(bandwidth / COARSE_POINTS_PER_BANDWIDTH / step), F.lit(1)
        )
    offset = F.col("intensity") - start
    radius = KERNEL_RADIUS * bandwidth
    bin_index = F.floor((offset - radius) / step) + F.floor((offset + radius) / step)

    def find_mode(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("mean")
        low, high, bw = (bins[name][0].as_py() for name in ("low", "high", "bandwidth"))
        moments = (bins[name].to_numpy() for name in ("mean", "count", "variance"))
        mode = find_density_peak(
            build_search_grid(low, high, bw, approximate), bw, *moments
        )
        return pa.table({"cel_path": bins["cel_path"][:1], "mode": [mode]})

    grid_params = materialize(_compute_bandwidths(values, sizes))
    return (
        values.join(sizes.broadcast(grid_params), "cel_path")
        .groupBy(*grid_params.columns, bin_index.alias("cell"))
        .agg(
            F.avg("intensity").alias("mean"),
            F.count("*").alias("count"),
            F.var_pop("intensity").alias("variance"),
        )
        .groupBy("cel_path")
        .applyInArrow(find_mode, "cel_path string, mode double")
    )

"""Summarization with stored probe effects, so that each new array is processed independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.operators.groups import compute_group_sizes
from probeloom.operators.joins import broadcast_if_small
from probeloom.operators.quantiles import group_medians
from probeloom.operators.summarization.matrix import (
    to_log2_readings,
    compute_probe_means,
)
from probeloom.operators.summarization.options import PolishOptions, PolishTable
from probeloom.operators.summarization.polish import polish_readings
from probeloom.schema import Level, infer_level, resolve_level
from probeloom.sources.scratch import materialize


def fit_probe_effects(
    normalized: DataFrame, level: Level | str | None = None
) -> DataFrame:
    """Return (target, probe, probe_effect) from a median polish with one column per probe."""
    level = resolve_level(normalized, level)
    probe_means = materialize(compute_probe_means(to_log2_readings(normalized, level)))
    effects = polish_readings(
        probe_means, PolishTable.COLUMNS, PolishOptions(align="probe")
    )
    return effects.select(F.col("target").alias(level.column), "probe", "probe_effect")


def summarize_with_effects(
    normalized: DataFrame, stored_effects: DataFrame
) -> DataFrame:
    """Return (target, sample, n_probes, value) using stored probe effects.

    `value` is the median across probes of mean log2 intensity minus probe effect. Probes without
    a stored effect are excluded.
    """
    level = infer_level(stored_effects)
    effects = broadcast_if_small(
        stored_effects.withColumnRenamed(level.column, "target")
    )
    readings = to_log2_readings(normalized, level)
    group_cols = ["target", "sample"]
    sizes = compute_group_sizes(readings, group_cols)
    if sizes.fit_in_memory:
        # Repartition once so that the mean and median aggregations share a single shuffle.
        readings = readings.repartition(sizes.tasks, *group_cols)
    adjusted_df = (
        compute_probe_means(readings)
        .join(effects, ["target", "probe"])
        .select(*group_cols, (F.col("value") - F.col("probe_effect")).alias("value"))
    )
    return group_medians(adjusted_df, group_cols, "value", sizes).select(
        F.col("target").alias(level.column),
        "sample",
        F.col("n_values").alias("n_probes"),
        F.col("median").alias("value"),
    )

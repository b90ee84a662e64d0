"""Quality checks for summarized and released expression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.functions.numeric import zero_small_values
from probeloom.operators.expression import parse_releases
from probeloom.operators.groups import compute_group_sizes
from probeloom.operators.joins import broadcast_if_small
from probeloom.operators.ordering import with_position
from probeloom.operators.quantiles import (
    QUARTILES,
    group_quantiles,
    center_by_group_median,
)
from probeloom.sources.scratch import materialize


def summarize_relative_expression(expression: DataFrame) -> DataFrame:
    """Return the median and IQR of each array's deviations from the cluster medians."""
    values = materialize(expression)
    deviations = center_by_group_median(
        values, "transcript_cluster", "value", "deviation"
    )
    sizes = compute_group_sizes(values, ["sample"])
    return (
        group_quantiles(deviations, ["sample"], "deviation", QUARTILES, sizes=sizes)
        .withColumns(
            {"rle_median": F.col("median"), "rle_iqr": F.col("q3") - F.col("q1")}
        )
        .select(
            "sample",
            F.col("n_values").alias("n_clusters"),
            *zero_small_values("rle_median", "rle_iqr")
        )
    )


def measure_release_drift(archive: DataFrame) -> DataFrame:
    """Compare each release of a sample with its previous release."""
    releases = materialize(archive.select("sample", "released_at").distinct())
    numbered = with_position(releases, ["sample"], ["released_at"])
    previous = numbered.select(
        "sample",
        (F.col("position") + 1).alias("position"),
        F.col("released_at").alias("previous_released_at"),
    )
    pair_keys = ["sample", "released_at", "previous_released_at"]
    release_pairs = materialize(
        numbered.join(previous, ["sample", "position"]).select(*pair_keys)
    )

    # A release can be the newer side of one pair and the older side of the next. The join filters
    # out samples with only one release before any shuffle.
    pair_sides = broadcast_if_small(
        release_pairs.withColumn("side", F.explode(F.array(*pair_keys[1:])))
    )
    is_newer = F.col("side") == F.col("released_at")
    new, old = F.col("new"), F.col("old")
    return (
        parse_releases(archive)
        .withColumnRenamed("released_at", "side")
        .join(pair_sides, ["sample", "side"])
        .groupBy(*pair_keys, "transcript_cluster")
        .agg(
            F.max(F.when(is_newer, F.col("value"))).alias("new"),
            F.max(F.when(~is_newer, F.col("value"))).alias("old"),
        )
        .groupBy(*pair_keys)
        .agg(
            F.count(new - old).alias("n_shared"),
            F.count_if(new.isNotNull() & old.isNull()).alias("n_added"),
            F.count_if(new.isNull() & old.isNotNull()).alias("n_removed"),
            F.avg(F.abs(new - old)).alias("mean_abs_change"),
            F.max(F.abs(new - old)).alias("max_abs_change"),
        )
    )

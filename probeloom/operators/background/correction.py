"""Replace each reading with its expected signal under its array's background model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.functions.normal import truncated_normal_mean
from probeloom.functions.numeric import is_finite
from probeloom.operators.annotation import annotate
from probeloom.operators.background.estimation import (
    estimate_background,
    estimate_histogram_sizes,
)
from probeloom.operators.groups import GroupSizes, compute_group_sizes
from probeloom.operators.scans import deduplicate_readings, sample_name
from probeloom.schema import conform_schema, infer_level


def remove_background(readings: DataFrame, parameters: DataFrame) -> DataFrame:
    """Add `intensity_value`, given `mu`, `sigma` and `alpha` for each `cel_path`.

    The value is positive and rises with the intensity. It is null where the intensity is not
    finite or the array lacks a parameter.
    """
    mu = F.col("mu")
    sigma = F.col("sigma")
    alpha = F.col("alpha")
    shifted = F.when(
        is_finite("intensity"), F.col("intensity") - mu - alpha * sigma * sigma
    )
    return (
        readings.join(
            parameters.select("cel_path", mu, sigma, alpha), "cel_path", "left"
        )
        .withColumn("_score", F.try_divide(shifted, sigma))
        .withColumn("intensity_value", sigma * truncated_normal_mean(F.col("_score")))
        .select(*readings.columns, "intensity_value")
    )


def background_correct(
    raw_df: DataFrame, annotation: DataFrame, sizes: GroupSizes | None = None
) -> DataFrame:
    """Annotate raw scans and background-correct each array independently.

    Returns (cel_path, sample, probe, target, intensity_value), where the target column comes from
    the annotation. Pass `sizes` to reuse precomputed row counts per `cel_path`.
    """
    level = infer_level(annotation)
    raw_df = conform_schema(
        raw_df, cel_path="string", probe="bigint", intensity="double"
    )
    sizes = sizes or compute_group_sizes(raw_df, ["cel_path"])
    # Apply the same filter upstream of estimation and correction so that they reuse one shuffle.
    readings = annotate(
        deduplicate_readings(raw_df.filter(F.isnotnull("cel_path")), sizes), annotation
    )
    parameters = estimate_background(
        readings, sizes=estimate_histogram_sizes(raw_df, sizes)
    )
    return remove_background(readings, sizes.broadcast(parameters)).select(
        "cel_path", sample_name(), "probe", level.column, "intensity_value"
    )

"""Quantile normalization from Parquet to Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.functions.text import portable_file_name
from probeloom.operators.joins import broadcast_if_small
from probeloom.operators.normalization.exact import quantile_normalize
from probeloom.operators.samples import with_sample_metadata
from probeloom.schema import (
    HeaderError,
    Level,
    find_column,
    lower_case_headers,
    resolve_level,
    upper_case_headers,
)
from probeloom.sources.scratch import materialize, scratch_scope
from probeloom.sources.tables import require_absent, write_table

DEFAULT_OUTPUT = "quantile_normalized.parquet"

_STANDARD_COLUMNS = ("sample", "probe", "intensity_value", "output_name")


def read_corrected(
    spark: SparkSession, path: str, level: Level | str | None = None
) -> DataFrame:
    """Read corrected arrays of one level from a Parquet file or folder.

    Files without that level's targets must never be normalized along with the others. They are
    filtered out if `level` is given, and cause a `HeaderError` if it is inferred.
    """
    input_df = lower_case_headers(spark.read.parquet(path, mergeSchema=True))
    target = find_column(input_df, resolve_level(input_df, level).column)
    if not set(input_df.columns) - {*_STANDARD_COLUMNS, target}:
        return input_df
    df = input_df.drop(*(other.column for other in Level if other.column != target))
    df = df.withColumn("_file", F.input_file_name())
    target_counts_df = df.groupBy("_file").agg(F.count(target).alias("n_targets"))
    excluded_files_df = materialize(
        target_counts_df.filter("n_targets = 0").select("_file")
    )
    if (example := excluded_files_df.first()) is None:
        return df.drop("_file")
    if level is None:
        raise HeaderError(
            f"{example[0]} has no {target}, but other files have; name the level"
        )
    return df.join(broadcast_if_small(excluded_files_df), "_file", "left_anti").drop(
        "_file"
    )


def normalization_job(
    spark: SparkSession,
    input_path: str,
    output_path: str = DEFAULT_OUTPUT,
    ties: str = "first",
    level: Level | str | None = None,
) -> DataFrame:
    """Normalize the arrays that `read_corrected` finds at a path.

    The output columns are SAMPLE, PROBE, the target and NORMALIZED_INTENSITY_VALUE.
    """
    require_absent(spark, output_path)
    with scratch_scope(spark):
        normalized_df = quantile_normalize(
            read_corrected(spark, input_path, level), ties
        )
        return write_table(upper_case_headers(normalized_df), output_path)


def study_normalization_job(
    corrected_df: DataFrame, sample_sheet_df: DataFrame, output_path: str
) -> DataFrame:
    """Normalize each study independently, writing one `study_folder=` partition per study.

    Samples without a known study are normalized as a separate group.
    """
    spark = corrected_df.sparkSession
    require_absent(spark, output_path)
    with scratch_scope(spark):
        with_study_df = with_sample_metadata(corrected_df, sample_sheet_df, "study")
        normalized_df = quantile_normalize(with_study_df, within="study").withColumn(
            "study_folder",
            F.when(F.isnotnull("study"), portable_file_name(F.col("study"))),
        )
        normalized_df.write.parquet(output_path, partitionBy="study_folder")
    return (
        spark.read.schema(normalized_df.schema)
        .parquet(output_path)
        .drop("study_folder")
    )

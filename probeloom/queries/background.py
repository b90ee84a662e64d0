"""Queries for background estimation and correction of raw scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.operators.annotation import (
    Chip,
    annotate,
    build_annotation,
    get_perfect_match_probes,
)
from probeloom.operators.background.estimation import (
    estimate_background,
    estimate_histogram_sizes,
)
from probeloom.operators.background.likelihood import fit_background
from probeloom.operators.groups import compute_group_sizes
from probeloom.operators.joins import materialize_lookup
from probeloom.operators.samples import split_by_reference
from probeloom.operators.scans import deduplicate_readings, sample_name
from probeloom.plans.annotation import annotation_job
from probeloom.plans.correction import (
    TextFormat,
    correct_to_text,
    corrected_parquet_job,
    correction_job,
    read_corrected_text,
)
from probeloom.schema import Level
from probeloom.sources.scratch import scratch_path
from probeloom.sources.tables import load_table, table_path


def _estimate_parameters(
    spark: SparkSession, data_dir: str, approximate: bool
) -> DataFrame:
    raw_df = load_table(spark, data_dir, "raw_intensities")
    annotation = materialize_lookup(
        build_annotation(Chip.load(spark, data_dir), "tc").select("probe")
    )
    sizes = compute_group_sizes(raw_df, ["cel_path"])
    readings = annotate(deduplicate_readings(raw_df, sizes), annotation)
    return estimate_background(
        readings, approximate, estimate_histogram_sizes(raw_df, sizes)
    )


def background_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each array's noise mean, noise spread and signal rate from intensity modes."""
    return _estimate_parameters(spark, data_dir, approximate=False)


def approx_background_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each array's background parameters using a coarser mode search.

    The density at each approximate mode is at least 99% of the peak density.
    """
    return _estimate_parameters(spark, data_dir, approximate=True)


def background_model_likelihood_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each array's background model to its perfect-match probes by maximum likelihood."""
    probes = materialize_lookup(
        get_perfect_match_probes(load_table(spark, data_dir, "pmfeature"))
    )
    readings = deduplicate_readings(load_table(spark, data_dir, "raw_intensities"))
    return fit_background(annotate(readings, probes))


def _write_annotation(spark: SparkSession, data_dir: str, level: str) -> str:
    annotation_dir = scratch_path(spark, "annotation")
    annotation_job(Chip.load(spark, data_dir), annotation_dir, [Level(level)])
    return annotation_dir


def _run_correction(
    spark: SparkSession, data_dir: str, level: str, output_format: str
) -> DataFrame:
    scans_path = table_path(data_dir, "raw_intensities")
    output_dir = scratch_path(spark, "corrected")
    annotation_dir = _write_annotation(spark, data_dir, level)
    correction_job(spark, scans_path, output_dir, annotation_dir, level, output_format)
    return read_corrected_text(spark, output_dir, level).drop("output_name")


def background_correct_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct scans at cluster level, write one text output per scan, and return the rows."""
    return _run_correction(spark, data_dir, "tc", "text")


def background_correct_probeset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct scans at probeset level, write one gzip output per scan, and return the rows."""
    return _run_correction(spark, data_dir, "ps", "gzip")


def background_correct_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the `is_reference` arrays, then resume with all arrays in the same directory.

    Returns the second run's action for each array, with its output row count and mean intensity.
    """
    raw_df = load_table(spark, data_dir, "raw_intensities")
    sample_sheet = load_table(spark, data_dir, "sample_sheet")
    annotation = materialize_lookup(build_annotation(Chip.load(spark, data_dir), "tc"))
    output_dir = scratch_path(spark, "corrected")
    reference_df = split_by_reference(
        raw_df.withColumn("sample", sample_name()), sample_sheet
    )[0]
    correct_to_text(reference_df, annotation, output_dir, TextFormat.GZIP)
    actions = correct_to_text(raw_df, annotation, output_dir, TextFormat.GZIP)
    output_stats = (
        read_corrected_text(spark, output_dir, "tc")
        .groupBy("output_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("intensity_value").alias("mean_intensity"),
        )
    )
    return actions.join(output_stats, "output_name").drop("output_name")


def scans_to_corrected_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct all scans to text, convert them into one Parquet directory, and report each output."""
    work_dir = scratch_path(spark, "corrected")
    return corrected_parquet_job(
        spark,
        table_path(data_dir, "raw_intensities"),
        text_folder=f"{work_dir}/text",
        parquet_folder=f"{work_dir}/parquet",
        annotation_folder=_write_annotation(spark, data_dir, "tc"),
        level="tc",
    )

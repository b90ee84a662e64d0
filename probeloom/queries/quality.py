"""Quality reports on scans, corrected arrays, target matrices and released expression."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.operators.annotation import Chip
from probeloom.operators.expression import get_current_expression
from probeloom.quality import corrected, expression, scans, targets
from probeloom.sources.tables import load_table


def scan_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unreadable, saturated and duplicate cells for each scan."""
    raw_df = load_table(spark, data_dir, "raw_intensities")
    return scans.check_completeness(raw_df, load_table(spark, data_dir, "pmfeature"))


def array_intensity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each scan's log2 intensities."""
    return scans.intensity_box_plots(load_table(spark, data_dir, "raw_intensities"))


def array_intensity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each scan's perfect-match intensities in log2 steps of 0.25 for density plots."""
    raw_df = load_table(spark, data_dir, "raw_intensities")
    return scans.intensity_histograms(raw_df, load_table(spark, data_dir, "pmfeature"))


def spatial_artifact_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each scan's local intensity in tiles of 10x10 cells to detect spatial artifacts."""
    raw_df = load_table(spark, data_dir, "raw_intensities")
    return scans.spatial_deviations(raw_df, load_table(spark, data_dir, "pmfeature"))


def detection_above_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detection calls per scan and probeset against the chip's background controls."""
    raw_df = load_table(spark, data_dir, "raw_intensities")
    return scans.detection_calls(raw_df, Chip.load(spark, data_dir))


def validate_corrected_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each corrected array has the expected row count and only valid values."""
    return corrected.validate_arrays(
        load_table(spark, data_dir, "corrected_transcripts")
    )


def duplicate_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrays duplicated under different names, which the rank means would double-count."""
    return corrected.find_duplicate_arrays(
        load_table(spark, data_dir, "corrected_transcripts")
    )


def normalization_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much quantile normalization shifts each array's intensities."""
    arrays = load_table(spark, data_dir, "corrected_transcripts")
    return corrected.measure_normalization_shift(arrays)


def array_deviation_from_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each array's offset and intensity-dependent bias relative to the median array."""
    return corrected.compare_with_median_array(
        load_table(spark, data_dir, "corrected_probesets")
    )


def approx_input_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sample, probe, target and output row counts of each probe-level table."""
    estimates = (
        corrected.estimate_size(load_table(spark, data_dir, table_name)).select(
            F.lit(table_name).alias("input_table"), "*"
        )
        for table_name in (
            "corrected_transcripts",
            "corrected_probesets",
            "normalized_probes",
        )
    )
    return reduce(DataFrame.union, estimates)


def target_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each target's matrix size to identify targets that dominate summarization cost."""
    return targets.profile_target_sizes(
        load_table(spark, data_dir, "normalized_probes")
    )


def misaligned_target_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples whose probes differ from those of other samples for the same cluster."""
    return targets.find_misaligned_samples(
        load_table(spark, data_dir, "normalized_probes")
    )


def array_residual_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each array's median polish residuals to identify poor hybridizations."""
    return targets.score_residuals(load_table(spark, data_dir, "normalized_probes"))


def relative_log_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each array's current expression deviates from the cluster medians."""
    archive = load_table(spark, data_dir, "expression_archive")
    return expression.summarize_relative_expression(get_current_expression(archive))


def expression_release_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each sample's expression between consecutive releases."""
    return expression.measure_release_drift(
        load_table(spark, data_dir, "expression_archive")
    )

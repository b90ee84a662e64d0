"""Queries for exact, frozen and approximate quantile normalization of the corrected tables."""

from pyspark.sql import DataFrame, SparkSession

from probeloom.operators.normalization.approximate import (
    approximate_normalize,
    approximate_percentiles,
)
from probeloom.operators.normalization.exact import quantile_normalize
from probeloom.operators.normalization.frozen import (
    fit_reference_distribution,
    normalize_to_reference,
)
from probeloom.operators.normalization.ranks import (
    compute_rank_means,
    mean_intensity,
    with_ranks,
    drop_missing_intensities,
)
from probeloom.operators.samples import split_by_reference
from probeloom.plans.incremental import StoredRankTotals
from probeloom.plans.normalization import normalization_job, study_normalization_job
from probeloom.schema import lower_case_headers
from probeloom.sources.scratch import scratch_path
from probeloom.sources.tables import load_table, table_path, write_table


def _load_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "corrected_transcripts")


def _normalize_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    output_dir = scratch_path(spark, "normalized")
    return lower_case_headers(
        normalization_job(spark, table_path(data_dir, table_name), output_dir)
    )


def quantile_normalize_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile-normalize the cluster-level arrays, then write and return the result."""
    return _normalize_table(spark, data_dir, "corrected_transcripts")


def quantile_normalize_probeset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile-normalize the probeset-level arrays, then write and return the result."""
    return _normalize_table(spark, data_dir, "corrected_probesets")


def quantile_normalize_dense_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize with dense ranks, so tied intensities share the same rank and value."""
    return quantile_normalize(
        drop_missing_intensities(_load_transcripts(spark, data_dir)), ties="dense"
    )


def quantile_normalize_average_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize with average ranks for ties, as standard single-node tools do."""
    return quantile_normalize(
        drop_missing_intensities(_load_transcripts(spark, data_dir)), ties="average"
    )


def rank_within_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-missing intensity with its first, dense and average rank in its array."""
    return with_ranks(drop_missing_intensities(_load_transcripts(spark, data_dir)))


def rank_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean intensity at each rank, the target distribution for normalization."""
    return compute_rank_means(_load_transcripts(spark, data_dir))


def normalize_within_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize arrays within each study and write a separate output per study."""
    sample_sheet = load_table(spark, data_dir, "sample_sheet")
    output_dir = scratch_path(spark, "studies")
    return study_normalization_job(
        _load_transcripts(spark, data_dir), sample_sheet, output_dir
    )


def merge_rank_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `is_reference` arrays' stored rank means before and after merging in the rest."""
    reference_df, new_df = split_by_reference(
        load_table(spark, data_dir, "corrected_probesets"),
        load_table(spark, data_dir, "sample_sheet"),
    )
    totals = StoredRankTotals(spark, scratch_path(spark, "ranks"))

    def merge_batch(batch_df: DataFrame, suffix: str) -> DataFrame:
        totals.merge(batch_df)
        means = totals.read().select("rank_no", "n_values", mean_intensity())
        return means.toDF("rank_no", f"n_{suffix}", f"mean_{suffix}")

    before_df = merge_batch(reference_df, "before")
    after_df = merge_batch(new_df, "after")
    return before_df.join(after_df, "rank_no", "right").fillna(0, "n_before")


def frozen_quantile_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the `is_reference` arrays' distribution, then normalize the rest to it."""
    reference_df, new_df = split_by_reference(
        _load_transcripts(spark, data_dir), load_table(spark, data_dir, "sample_sheet")
    )
    distribution = write_table(
        fit_reference_distribution(reference_df), scratch_path(spark, "distribution")
    )
    return normalize_to_reference(new_df, distribution)


def approx_array_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per array as a compact profile for comparing large arrays."""
    return approximate_percentiles(_load_transcripts(spark, data_dir))


def approx_quantile_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize using approximate quantiles, without sorting or shuffling any array."""
    return approximate_normalize(_load_transcripts(spark, data_dir))

"""Queries that summarize normalized probes and expose the fitted model components."""

from pyspark.sql import DataFrame, SparkSession

from probeloom.analysis.splicing import compute_splicing_index, compare_tissues
from probeloom.functions.numeric import zero_small_values
from probeloom.operators.annotation import union_levels
from probeloom.operators.samples import split_by_reference
from probeloom.operators.summarization.frozen import (
    fit_probe_effects,
    summarize_with_effects,
)
from probeloom.operators.summarization.matrix import to_log2_readings, build_matrix_rows
from probeloom.operators.summarization.options import PolishOptions, PolishTable
from probeloom.operators.summarization.polish import median_polish, summarize
from probeloom.operators.summarization.robust import fit_robust_model
from probeloom.plans.summarization import summarization_job
from probeloom.schema import Level, lower_case_headers
from probeloom.sources.scratch import scratch_path
from probeloom.sources.tables import load_table, table_path, write_table


def _load_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "normalized_probes")


def summarize_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one log2 expression value per transcript cluster and sample."""
    probes_path = table_path(data_dir, "normalized_probes")
    output_dir = scratch_path(spark, "expression")
    return lower_case_headers(summarization_job(spark, probes_path, output_dir))


def summarize_probeset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one log2 expression value per probeset and sample."""
    probes_path = table_path(data_dir, "normalized_probes")
    output_dir = scratch_path(spark, "expression")
    expression = summarization_job(
        spark, probes_path, output_dir, ignore_columns=["transcript_cluster"]
    )
    return lower_case_headers(expression)


def summarize_probe_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize with columns matched by probe, so arrays with missing probes stay aligned."""
    expression = summarize(
        _load_probes(spark, data_dir), options=PolishOptions(align="probe")
    )
    return expression.dropna(subset="value")


def summarize_tight_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize with up to 25 iterations and a tolerance of 0.0001."""
    options = PolishOptions(max_iterations=25, tolerance=0.0001)
    return summarize(_load_probes(spark, data_dir), options=options)


def approx_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quantized values, so the largest clusters need only histograms."""
    options = PolishOptions(resolution=2**-12)
    samples = median_polish(
        _load_probes(spark, data_dir), PolishTable.SAMPLES, options=options
    )
    return samples.select("transcript_cluster", "sample", "n_values", "value")


def polish_sample_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample effect and grand effect that sum to each expression value."""
    samples = median_polish(_load_probes(spark, data_dir), PolishTable.SAMPLES)
    effect_cols = zero_small_values("sample_effect", "grand_effect")
    return samples.select("transcript_cluster", "sample", *effect_cols)


def polish_probe_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matrix column's effect to identify probes of unusually high or low intensity."""
    column_effects = median_polish(_load_probes(spark, data_dir), PolishTable.COLUMNS)
    return column_effects.select(
        "transcript_cluster",
        "column_no",
        "probe",
        "n_values",
        *zero_small_values("probe_effect")
    )


def polish_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted value and residual for each measurement."""
    cells = median_polish(_load_probes(spark, data_dir), PolishTable.CELLS)
    return cells.select(
        "transcript_cluster",
        "sample",
        "column_no",
        "probe",
        *zero_small_values("fitted", "residual")
    )


def polish_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the iteration count and convergence status of each target at both levels."""
    probes = _load_probes(spark, data_dir)
    targets_by_level = {
        level: median_polish(probes, PolishTable.TARGETS, level) for level in Level
    }
    report = union_levels(targets_by_level).withColumnRenamed("iterations", "rounds")
    return report.select(*report.columns[:-1], *zero_small_values("residual_sum"))


def target_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each cluster's sample-by-probe matrix, the input to median polish."""
    readings = to_log2_readings(_load_probes(spark, data_dir), Level.TRANSCRIPT_CLUSTER)
    return build_matrix_rows(readings).withColumnRenamed("target", "transcript_cluster")


def splicing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each probeset's expression relative to its transcript cluster."""
    return compute_splicing_index(_load_probes(spark, data_dir))


def differential_splicing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify probesets whose splicing index differs between tissues."""
    sample_sheet = load_table(spark, data_dir, "sample_sheet")
    return compare_tissues(
        compute_splicing_index(_load_probes(spark, data_dir)), sample_sheet
    )


def frozen_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the `is_reference` arrays' probe effects, then use them to summarize the rest."""
    reference_df, new_df = split_by_reference(
        _load_probes(spark, data_dir), load_table(spark, data_dir, "sample_sheet")
    )
    probe_effects = write_table(
        fit_probe_effects(reference_df), scratch_path(spark, "effects")
    )
    return summarize_with_effects(new_df, probe_effects)


def robust_probe_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each cluster's sample and probe effects by robust regression instead of median polish."""
    return fit_robust_model(_load_probes(spark, data_dir))

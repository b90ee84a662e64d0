"""End-to-end pipelines that produce an expression table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.operators.annotation import Chip, build_annotation
from probeloom.operators.samples import split_by_reference
from probeloom.plans.decoding import DecodedScans
from probeloom.plans.frozen import freezing_job, frozen_expression_job
from probeloom.plans.scan_archive import update_expression
from probeloom.plans.screening import screened_expression_job
from probeloom.plans.workflows import corrected_to_expression, scans_to_expression
from probeloom.schema import lower_case_headers
from probeloom.sources.scan_files import ScanFiles
from probeloom.sources.scratch import scratch_path
from probeloom.sources.tables import load_table, table_path

_FIRST_DELIVERY_END = datetime(2024, 3, 11, tzinfo=timezone.utc)


def scans_to_expression_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transcript cluster expression from raw scans and the chip annotation."""
    scans_path = table_path(data_dir, "raw_intensities")
    chip = Chip.load(spark, data_dir)
    return scans_to_expression(
        spark, scans_path, chip, "tc", scratch_path(spark, "work")
    )


def scans_to_expression_probeset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute probeset expression from raw scans and the chip annotation."""
    scans_path = table_path(data_dir, "raw_intensities")
    chip = Chip.load(spark, data_dir)
    return scans_to_expression(
        spark, scans_path, chip, "ps", scratch_path(spark, "work")
    )


def corrected_to_expression_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and summarize the corrected cluster-level arrays."""
    corrected_path = table_path(data_dir, "corrected_transcripts")
    return corrected_to_expression(spark, corrected_path, scratch_path(spark, "work"))


def corrected_to_expression_probeset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and summarize the corrected probeset-level arrays."""
    corrected_path = table_path(data_dir, "corrected_probesets")
    return corrected_to_expression(spark, corrected_path, scratch_path(spark, "work"))


def corrected_to_frozen_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a frozen model on the `is_reference` arrays and compute expression for the rest."""
    reference_df, new_df = split_by_reference(
        load_table(spark, data_dir, "corrected_transcripts"),
        load_table(spark, data_dir, "sample_sheet"),
    )
    model_dir = scratch_path(spark, "model")
    freezing_job(reference_df, model_dir)
    return lower_case_headers(
        frozen_expression_job(new_df, model_dir, scratch_path(spark, "expression"))
    )


def scan_files_to_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expression from the initial batch of scanner files, then update it with all files."""
    files = load_table(spark, data_dir, "scan_files")
    output_dir = scratch_path(spark, "archive")
    annotation = build_annotation(Chip.load(spark, data_dir), "tc")
    initial_files = files.filter(F.col("modified_at") < _FIRST_DELIVERY_END)
    update_expression(ScanFiles.in_table(initial_files), annotation, "tc", output_dir)
    return update_expression(ScanFiles.in_table(files), annotation, "tc", output_dir)


def scan_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all scanner files and report each file's cell count or decoding error."""
    scans = DecodedScans(spark, scratch_path(spark, "decoded"))
    scans.update(ScanFiles.in_table(load_table(spark, data_dir, "scan_files")))
    cell_counts = (
        scans.readings().groupBy("cel_path").agg(F.count("*").alias("n_cells"))
    )
    return scans.files().join(cell_counts, "cel_path", "left").fillna(0)


def exclude_poor_arrays_and_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute expression after excluding low-quality arrays.

    Returns every (cluster, sample) pair with the sample's status and, if retained, its expression.
    """
    corrected_path = table_path(data_dir, "corrected_transcripts")
    work_dir = scratch_path(spark, "work")
    report, expression = screened_expression_job(spark, corrected_path, work_dir)
    join_keys = ["transcript_cluster", "sample"]
    pairs = (
        load_table(spark, data_dir, "corrected_transcripts")
        .select(*join_keys)
        .distinct()
    )
    pairs_with_status = pairs.join(expression, join_keys, "left").join(report, "sample")
    return pairs_with_status.select(*join_keys, "status", "value")

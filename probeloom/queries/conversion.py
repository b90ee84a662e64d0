"""Queries that validate input text files and convert them to Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.operators.flat_lines import (
    Delimiter,
    describe_files,
    is_comma_separated,
    get_rejected_lines,
)
from probeloom.plans.conversion import conversion_job, read_converted
from probeloom.plans.workflows import text_to_normalized
from probeloom.sources.scratch import scratch_path
from probeloom.sources.tables import load_table, write_table
from probeloom.sources.text_files import write_lines


def _restore_file_names(df: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Map file names that were sanitized for storage back to their original names."""
    stored_df = df.withColumnRenamed("file_name", "stored_name")
    return stored_df.join(name_mapping, "stored_name").select(df.columns)


def _run_conversion(lines: DataFrame, delimiter: Delimiter) -> DataFrame:
    spark = lines.sparkSession
    input_dir = scratch_path(spark, "files")
    output_dir = scratch_path(spark, "converted")
    name_mapping = write_lines(lines, input_dir)
    conversion_job(spark, input_dir, output_dir, delimiter)
    return _restore_file_names(read_converted(spark, output_dir), name_mapping)


def _load_tab_separated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flat_lines").filter(~is_comma_separated())


def convert_tsv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the tab-separated files, convert each to Parquet, and return the written rows."""
    return _run_conversion(_load_tab_separated_lines(spark, data_dir), Delimiter.TAB)


def convert_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the comma-separated files, convert each to Parquet, and return the written rows."""
    lines = load_table(spark, data_dir, "flat_lines").filter(is_comma_separated())
    return _run_conversion(lines, Delimiter.COMMA)


def convert_folder_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the *.tsv files, then resume with all tab-separated files in the same directory.

    Returns the second run's action for each file, with its output row count.
    """
    lines = _load_tab_separated_lines(spark, data_dir)
    input_dir = scratch_path(spark, "files")
    output_dir = scratch_path(spark, "converted")
    has_tsv_extension = F.col("file_name").endswith(".tsv")
    name_mapping = write_lines(lines.filter(has_tsv_extension), input_dir)
    conversion_job(spark, input_dir, output_dir)
    name_mapping = name_mapping.union(
        write_lines(lines.filter(~has_tsv_extension), input_dir)
    )
    actions = conversion_job(spark, input_dir, output_dir)
    counts = (
        read_converted(spark, output_dir)
        .groupBy("file_name")
        .agg(F.count("*").alias("n_rows"))
    )
    return _restore_file_names(
        actions.join(counts, "file_name", "left").fillna(0), name_mapping
    )


def flat_files_to_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate all files, then convert and normalize the tab-separated, cluster-level files."""
    input_dir = scratch_path(spark, "files")
    write_lines(load_table(spark, data_dir, "flat_lines"), input_dir)
    return text_to_normalized(spark, input_dir, "tc", scratch_path(spark, "work"))


def infer_file_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's level from its header and report whether it can be normalized."""
    return describe_files(load_table(spark, data_dir, "flat_lines"))


def quarantine_flat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid TSV lines with their location and rejection reason."""
    rejected_df = get_rejected_lines(
        _load_tab_separated_lines(spark, data_dir), Delimiter.TAB
    )
    quarantine_df = rejected_df.select("file_name", "line_no", "reason", "line")
    return write_table(quarantine_df, scratch_path(spark, "quarantine"))

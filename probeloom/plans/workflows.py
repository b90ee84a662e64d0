"""End-to-end workflows. Each stage reads the previous stage's output from a work folder.

Rerunning a workflow with the same folder skips completed stages and reruns an incomplete one.
If the input, chip or level has changed in the meantime, it fails rather than mix two runs.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from probeloom.operators.annotation import Chip
from probeloom.operators.background.correction import background_correct
from probeloom.operators.groups import sizes_from_counts
from probeloom.operators.normalization.exact import quantile_normalize
from probeloom.operators.scans import get_first_scans
from probeloom.plans import normalization, summarization
from probeloom.plans.annotation import annotation_job, fingerprint_chip, load_annotation
from probeloom.plans.conversion import Header, conversion_job, read_converted
from probeloom.schema import Level, upper_case_headers
from probeloom.sources.scratch import materialize
from probeloom.sources.storage import Location
from probeloom.sources.tables import read_table, run_stage, table_path, write_table


def corrected_to_expression(
    spark: SparkSession,
    input_path: str,
    work_folder: str,
    level: Level | str | None = None,
) -> DataFrame:
    """Normalize corrected arrays and summarize them; return the expression table.

    If the input folder contains both levels, `level` selects which files to read.
    """
    run_config = {
        "input": Location(spark, input_path).describe(),
        "level": level and Level(level).name,
    }
    return _normalize_and_summarize(spark, input_path, work_folder, level, run_config)


def _normalize_and_summarize(
    spark: SparkSession,
    input_path: str,
    work_folder: str,
    level: Level | str | None,
    run_config: dict,
) -> DataFrame:
    normalized_path = f"{work_folder}/{normalization.DEFAULT_OUTPUT}"
    normalize = partial(normalization.normalization_job, spark, input_path, level=level)
    run_stage(spark, normalized_path, normalize, run_config)
    summarize = partial(summarization.summarization_job, spark, normalized_path)
    return run_stage(
        spark, f"{work_folder}/{summarization.DEFAULT_OUTPUT}", summarize, run_config
    )


def scans_to_expression(
    spark: SparkSession,
    input_path: str,
    chip: Chip,
    level: Level | str,
    work_folder: str,
) -> DataFrame:
    """Annotate, correct, normalize and summarize raw scans; return the expression table.

    Scans are deduplicated by file name, keeping the one whose path sorts first.
    """
    level = Level(level)
    input_description = Location(spark, input_path).describe()
    run_config = {
        "input": input_description,
        "level": level.name,
        **fingerprint_chip(chip),
    }
    annotation_job(chip, work_folder, [level])

    def correct_background(path: str) -> None:
        raw = read_table(spark, input_path)
        scan_counts = materialize(raw.groupBy("cel_path").count())
        sizes = sizes_from_counts(scan_counts, ["cel_path"], "count")
        deduplicated = raw.join(
            sizes.broadcast(get_first_scans(scan_counts)), "cel_path", "left_semi"
        )
        corrected = background_correct(
            deduplicated, load_annotation(spark, work_folder, level), sizes
        )
        write_table(corrected.drop("cel_path"), path)

    corrected_path = table_path(work_folder, "background_corrected")
    run_stage(spark, corrected_path, correct_background, run_config)
    return _normalize_and_summarize(
        spark, corrected_path, work_folder, level, run_config
    )


def text_to_normalized(
    spark: SparkSession, input_folder: str, level: Level | str, work_folder: str
) -> DataFrame:
    """Convert the tab-separated files of one level in a mixed folder, and normalize them together.

    The other files are listed in left_out.parquet. Rows without a sample or target are converted,
    but excluded from normalization.
    """
    level = Level(level)
    converted_folder = f"{work_folder}/converted"
    run_config = {
        "input": Location(spark, input_folder).describe(),
        "level": level.name,
    }

    def matches_level(file_name: str, header: Header) -> bool:
        target = [name.lower() for name in header[2:3]]
        return target == [level.column] and not file_name.endswith(".csv")

    def convert(report_path: str) -> None:
        actions = conversion_job(
            spark, input_folder, converted_folder, accept=matches_level
        )
        excluded_files = actions.filter("action NOT IN ('converted', 'skipped')")
        write_table(excluded_files.select("file_name"), report_path)

    def normalize(path: str) -> None:
        rows = read_converted(spark, converted_folder).dropna(
            subset=["sample", "target"]
        )
        corrected = rows.drop("file_name").withColumnRenamed("target", level.column)
        write_table(upper_case_headers(quantile_normalize(corrected)), path)

    run_stage(spark, table_path(work_folder, "left_out"), convert, run_config)
    return run_stage(
        spark, f"{work_folder}/{normalization.DEFAULT_OUTPUT}", normalize, run_config
    )

"""Keep an expression table up to date as new scanner files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.operators.background.correction import background_correct
from probeloom.operators.joins import broadcast_if_small, materialize_lookup
from probeloom.operators.normalization.exact import quantile_normalize
from probeloom.operators.scans import get_latest_scans
from probeloom.operators.summarization.polish import summarize
from probeloom.plans import normalization, summarization
from probeloom.plans.correction import corrected_schema
from probeloom.plans.decoding import DecodedScans
from probeloom.schema import Level, upper_case_headers
from probeloom.settings import OUTPUTS_PER_STEP
from probeloom.sources.revisions import VersionedTables
from probeloom.sources.scan_files import ScanFiles
from probeloom.sources.scratch import materialize, scratch_scope
from probeloom.sources.tables import content_digest, run_stage, write_table


def update_expression(
    files: str | ScanFiles,
    annotation_df: DataFrame,
    level: Level | str,
    output_folder: str,
    polish_tasks: int | None = None,
    output_files: int | None = None,
) -> DataFrame:
    """Update the output folder from a folder of scanner files and return the expression table.

    Only new files are decoded and corrected. Corrupt files are recorded with their error in the
    `DecodedScans` at `decoded`. The latest valid file of each sample is used. If that selection,
    the level or the annotation changed since the last run, normalization and median polish are
    rerun on all arrays, and the previous tables are archived. `polish_tasks` and `output_files`
    do not affect the computed values.
    """
    spark, level = annotation_df.sparkSession, Level(level)
    with scratch_scope(spark):
        annotation_df = materialize_lookup(annotation_df.select("probe", level.column))
        decoded = DecodedScans(spark, f"{output_folder}/decoded")
        decoded.update(
            ScanFiles.in_folder(spark, files) if isinstance(files, str) else files
        )
        scans_df = materialize(
            get_latest_scans(decoded.files().filter(F.isnull("error")))
        )
        paths_df = broadcast_if_small(scans_df.select("sample", "cel_path"))

        annotation_key = f"{level.value}-{content_digest(annotation_df)}"
        corrected_path = f"{output_folder}/corrected/{annotation_key}"
        corrected_df = _correct_incrementally(
            decoded, scans_df, annotation_df, level, corrected_path
        )
        fingerprint = {
            "level and annotation": annotation_key,
            "scans": content_digest(scans_df),
        }

        def run_normalization(path: str) -> None:
            current_df = corrected_df.join(paths_df, "cel_path", "left_semi").drop(
                "cel_path"
            )
            write_table(upper_case_headers(quantile_normalize(current_df)), path)

        normalized_path = f"{output_folder}/{normalization.DEFAULT_OUTPUT}"
        normalized_df = run_stage(
            spark, normalized_path, run_normalization, fingerprint, renew=True
        )

        def run_polish(path: str) -> None:
            expression_df = summarize(normalized_df, level, tasks=polish_tasks).join(
                paths_df, "sample"
            )
            output_df = expression_df.select(
                level.column, "sample", "cel_path", "value"
            )
            summarization.write_expression(output_df, path, output_files)

        expression_path = f"{output_folder}/{summarization.DEFAULT_OUTPUT}"
        return run_stage(spark, expression_path, run_polish, fingerprint, renew=True)


def _correct_incrementally(
    decoded: DecodedScans,
    scans_df: DataFrame,
    annotation_df: DataFrame,
    level: Level,
    folder: str,
) -> DataFrame:
    """Correct the unprocessed scans in `scans_df` in batches; return all stored corrected rows."""
    spark = scans_df.sparkSession
    schemas = {
        "scans": "cel_path string",
        "rows": f"cel_path string, {corrected_schema(level)}",
    }
    tables = VersionedTables(spark, folder, "cel_path", schemas)
    while True:
        pending_df = scans_df.select("cel_path").join(
            tables.read("scans"), "cel_path", "left_anti"
        )
        batch_df = materialize(
            pending_df.orderBy("cel_path").limit(OUTPUTS_PER_STEP.get(spark))
        )
        first, last = batch_df.agg(F.min("cel_path"), F.max("cel_path")).first()
        if first is None:
            return tables.read("rows")
        with scratch_scope(spark), tables.revise(batch_df) as write:
            in_range_df = decoded.readings().filter(
                F.col("cel_path").between(first, last)
            )
            raw_df = in_range_df.join(
                broadcast_if_small(batch_df), "cel_path", "left_semi"
            )
            write("scans", batch_df)
            write("rows", background_correct(raw_df, annotation_df))

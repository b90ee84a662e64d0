"""Background-correct raw scans into one restartable output per array."""

import logging
from collections.abc import Iterator
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.functions.numeric import integer_divide
from probeloom.functions.text import base_name, portable_file_name, unique_file_name
from probeloom.operators.background.correction import background_correct
from probeloom.operators.groups import GroupSizes, sizes_from_counts
from probeloom.operators.ordering import distribute, with_position
from probeloom.operators.scans import get_first_scans
from probeloom.plans.annotation import load_annotation
from probeloom.schema import Level
from probeloom.settings import OUTPUTS_PER_STEP
from probeloom.sources.outputs import OutputFolder
from probeloom.sources.scratch import materialize, scratch_scope
from probeloom.sources.tab_text import read_tab_text, write_tab_text
from probeloom.sources.tables import StaleStageError, read_table

log = logging.getLogger(__name__)

# Output names are derived from the scan's file name by replacing its suffix.
SCAN_SUFFIX_PATTERN = r"\.CEL\.gz\z"
CORRECTED_SUFFIX = ".background_corrected"


class TextFormat(Enum):
    TEXT = "text"
    GZIP = "gzip"

    @property
    def suffix(self) -> str:
        return CORRECTED_SUFFIX + (".gz" if self is TextFormat.GZIP else "")

    @property
    def compression(self) -> str:
        return "gzip" if self is TextFormat.GZIP else "none"


def corrected_schema(level: Level) -> str:
    return f"sample string, probe bigint, {level.column} string, intensity_value double"


def _scan_stem() -> Column:
    return F.regexp_replace(base_name("cel_path"), SCAN_SUFFIX_PATTERN, "")


def _steps(arrays_df: DataFrame) -> Iterator[tuple[Column, GroupSizes]]:
    """Yield (filter, sizes) per batch of arrays, using path ranges for Parquet filter pushdown."""
    sizes = sizes_from_counts(arrays_df, ["cel_path"], "count")
    batch_size = OUTPUTS_PER_STEP.get(arrays_df.sparkSession)
    if sizes.groups > batch_size:
        batch_id = integer_divide(F.col("position") - 1, batch_size)
        batches = with_position(arrays_df, [], ["cel_path"]).groupBy(batch_id)
        for _, first, last in sorted(
            batches.agg(F.min("cel_path"), F.max("cel_path")).collect()
        ):
            in_batch = F.col("cel_path").between(first, last)
            yield in_batch, sizes_from_counts(
                arrays_df.filter(in_batch), ["cel_path"], "count"
            )
    elif sizes.groups:
        yield F.lit(True), sizes


def _write_text(
    raw_df: DataFrame,
    annotation_df: DataFrame,
    arrays_df: DataFrame,
    folder: OutputFolder,
    text_format: TextFormat,
) -> None:
    """Correct the arrays listed as (cel_path, count, output_name) and publish them as text."""
    folder.root.make_folder()
    for in_batch, sizes in _steps(arrays_df):
        log.info("correcting %d arrays into %s", sizes.groups, folder.root.path)
        with scratch_scope(folder.spark), folder.staging() as staging:
            names_df = sizes.broadcast(
                arrays_df.filter(in_batch).select("cel_path", "output_name")
            )
            scans_df = raw_df.filter(in_batch).join(names_df, "cel_path", "left_semi")
            corrected_df = background_correct(scans_df, annotation_df, sizes).join(
                names_df, "cel_path"
            )
            output_df = distribute(corrected_df, ["cel_path"], ["probe"], sizes).drop(
                "cel_path"
            )
            sorted_df = output_df.sortWithinPartitions("output_name", "probe")
            write_tab_text(
                sorted_df, staging.path, "output_name", text_format.compression
            )


def correction_job(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    annotation_folder: str,
    level: Level | str,
    output_format: TextFormat | str = "text",
    keep_rescans: bool = True,
) -> DataFrame:
    """Correct a Parquet table of raw scans at level 'tc' or 'ps' into 'text' or 'gzip' outputs.

    Downstream stages would merge scans with the same file name into one sample. To prevent this,
    disable `keep_rescans`: only the scan with the smallest path is then corrected, as in a full
    pipeline run.
    """
    level = Level(level)
    output_format = TextFormat(output_format)
    annotation_df = load_annotation(spark, annotation_folder, level)
    raw_df = read_table(spark, input_path)
    return correct_to_text(
        raw_df, annotation_df, output_folder, output_format, keep_rescans
    )


def correct_to_text(
    raw_df: DataFrame,
    annotation_df: DataFrame,
    output_folder: str,
    text_format: TextFormat,
    keep_rescans: bool = True,
) -> DataFrame:
    """Correct the arrays that have no completed output yet.

    Returns (cel_path, output_name, action) for every array. The action is 'corrected', 'skipped',
    or 'rescan' for an excluded rescan. Raises `StaleStageError` if an excluded rescan already has
    an output. Output names include a digest of the full path, because rescans share a file name.
    """
    folder = OutputFolder(raw_df.sparkSession, output_folder)
    name = F.concat(
        unique_file_name(_scan_stem(), F.col("cel_path")), F.lit(text_format.suffix)
    )
    completed_df = folder.finished_table().withColumn("action", F.lit("skipped"))
    arrays_df = materialize(
        raw_df.groupBy("cel_path")
        .count()
        .withColumn("output_name", name)
        .join(completed_df, "output_name", "left")
        .fillna("corrected", "action")
    )
    if not keep_rescans:
        arrays_df = _mark_rescans(arrays_df)
    _write_text(
        raw_df,
        annotation_df,
        arrays_df.filter("action = 'corrected'"),
        folder,
        text_format,
    )
    return arrays_df.select("cel_path", "output_name", "action")


def _mark_rescans(arrays_df: DataFrame) -> DataFrame:
    first_scans_df = get_first_scans(arrays_df)
    rescans_df = arrays_df.join(first_scans_df, "cel_path", "left_anti")
    if stored_rescan := rescans_df.filter("action = 'skipped'").first():
        raise StaleStageError(
            f"{stored_rescan.output_name} would be a second scan of its sample"
        )
    retained_df = arrays_df.join(first_scans_df, "cel_path", "left_semi")
    return materialize(
        retained_df.union(rescans_df.withColumn("action", F.lit("rescan")))
    )


def read_corrected_text(
    spark: SparkSession, folder: str, level: Level | str
) -> DataFrame:
    """Read the rows of all completed text outputs, including their `output_name`."""
    return read_tab_text(OutputFolder(spark, folder), corrected_schema(Level(level)))


def corrected_parquet_job(
    spark: SparkSession,
    input_path: str,
    text_folder: str,
    parquet_folder: str,
    annotation_folder: str,
    level: Level | str,
) -> DataFrame:
    """Correct scans to text, convert that to Parquet for normalization, and return output stats.

    Output names depend only on the scan's file name. Scans that share a name are deduplicated to
    the smallest path with annotated readings, so that no sample is normalized twice.
    """
    level = Level(level)
    raw_df = read_table(spark, input_path)
    annotation_df = load_annotation(spark, annotation_folder, level)
    text_out = OutputFolder(spark, text_folder)
    parquet_out = OutputFolder(spark, parquet_folder)
    annotated_df = (
        raw_df.join(annotation_df, "probe", "left_semi").select("cel_path").distinct()
    )
    arrays_df = materialize(
        raw_df.groupBy("cel_path")
        .count()
        .join(annotated_df, "cel_path")
        .groupBy(F.concat(_scan_stem(), F.lit(CORRECTED_SUFFIX)).alias("title"))
        .agg(
            F.min("cel_path").alias("cel_path"),
            F.min_by("count", "cel_path").alias("count"),
        )
        .withColumn("output_name", portable_file_name(F.col("title")))
    )
    _write_text(
        raw_df, annotation_df, text_out.unfinished(arrays_df), text_out, TextFormat.TEXT
    )

    def to_parquet_name(column_name: str) -> Column:
        return F.concat(column_name, F.lit(".parquet")).alias("output_name")

    converted = set(parquet_out.finished())
    if pending := [
        name for name in text_out.finished() if f"{name}.parquet" not in converted
    ]:
        pending_df = read_tab_text(text_out, corrected_schema(level), pending)
        with parquet_out.staging() as staging:
            pending_df.withColumn(
                "output_name", to_parquet_name("output_name")
            ).write.parquet(
                staging.path, partitionBy="output_name", compression="snappy"
            )

    stats_df = (
        parquet_out.read(corrected_schema(level))
        .groupBy("output_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(level.column).alias("n_targets"),
            F.count_if(F.isnull("intensity_value")).alias("n_null"),
            F.avg("intensity_value").alias("mean_intensity"),
        )
    )
    sources_df = arrays_df.select(to_parquet_name("output_name"), "title", "cel_path")
    return stats_df.join(sources_df, "output_name").select(
        to_parquet_name("title"), "cel_path", *stats_df.columns[1:]
    )

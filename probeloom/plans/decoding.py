"""Incrementally decode scanner files into the input table for background correction."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.operators.joins import broadcast_if_small
from probeloom.schema import TABLE_SCHEMAS
from probeloom.settings import OUTPUTS_PER_STEP
from probeloom.sources.outputs import OutputFolder
from probeloom.sources.scan_files import ScanFiles
from probeloom.sources.scratch import materialize, scratch_scope
from probeloom.sources.tables import create_local_table

log = logging.getLogger(__name__)

_READINGS_SCHEMA = TABLE_SCHEMAS["raw_intensities"]
_REPORT_SCHEMA = "cel_path string, scanned_at timestamp, error string"
_REPORT_PATH = "_report/files"


class DecodedScans:
    """A folder of raw readings that Spark reads as one table, appended to in committed batches.

    Each batch holds the readings of a limited number of files and a hidden status report, so an
    interruption loses at most one batch. A scan's timestamp is its file's modification time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._steps = OutputFolder(spark, folder, "step")

    def readings(self) -> DataFrame:
        return self._steps.read(_READINGS_SCHEMA).drop("step")

    def files(self) -> DataFrame:
        """Return the latest (cel_path, scanned_at, error) per file; `error` is set if corrupt."""
        reports_df = self._steps.read(_REPORT_SCHEMA, subfolder=_REPORT_PATH)
        latest_status = F.max_by(F.struct("scanned_at", "error"), "step").alias("last")
        return (
            reports_df.groupBy("cel_path")
            .agg(latest_status)
            .select("cel_path", "last.*")
        )

    def update(self, source: ScanFiles) -> None:
        """Decode new files, and retry corrupt files that were modified since the last attempt."""
        spark = self._steps.spark
        is_unchanged = F.col("scanned_at").eqNullSafe(F.col("modified_at"))
        self._steps.set_aside_unfinished()
        while True:
            with scratch_scope(spark):
                is_processed = F.col("seen").isNotNull() & (
                    F.col("error").isNull() | is_unchanged
                )
                seen_df = self.files().withColumn("seen", F.lit(True))
                pending_df = source.listing.join(seen_df, "cel_path", "left").filter(
                    ~is_processed
                )
                batch_df = materialize(
                    pending_df.select(
                        "cel_path", F.col("modified_at").alias("scanned_at")
                    )
                    .orderBy("cel_path")
                    .limit(OUTPUTS_PER_STEP.get(spark))
                )
                if paths := [
                    row.cel_path for row in batch_df.select("cel_path").collect()
                ]:
                    log.info(
                        "decoding %d files into %s", len(paths), self._steps.root.path
                    )
                    self._publish(source.decode(paths), batch_df)
            if len(paths) < OUTPUTS_PER_STEP.get(spark):
                return

    def _publish(self, decoded_df: DataFrame, batch_df: DataFrame) -> None:
        spark = self._steps.spark
        batch_id = 1 + max(map(int, self._steps.finished()), default=-1)
        partition = self._steps.output(f"{batch_id:09d}").name
        status = F.when(F.isnull("error"), "decoded").otherwise("corrupt")
        df = decoded_df.join(broadcast_if_small(batch_df), "cel_path").withColumn(
            "status", status
        )
        with self._steps.staging() as staging:
            df.write.parquet((staging / "rows").path, partitionBy="status")
            staged_df = spark.read.schema(df.schema).parquet((staging / "rows").path)
            file_status_df = staged_df.select("cel_path", "status", "error").distinct()
            results_df = batch_df.join(file_status_df, "cel_path", "left")
            error = F.when(F.isnull("status"), "empty file").otherwise(F.col("error"))
            report_df = materialize(
                results_df.select(*batch_df.columns, error.alias("error"))
            )
            if (staging / "rows/status=decoded").exists():
                (staging / "rows/status=decoded").move_to(staging / partition)
            else:
                create_local_table(spark, _READINGS_SCHEMA).write.parquet(
                    (staging / partition).path
                )
            report_df.write.parquet((staging / partition / _REPORT_PATH).path)


def decoding_job(
    spark: SparkSession, input_path: str, output_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Decode the new files under a path; return all stored readings and the corrupt files."""
    scans = DecodedScans(spark, output_folder)
    scans.update(ScanFiles.in_folder(spark, input_path))
    return scans.readings(), scans.files().filter(F.isnotnull("error")).select(
        "cel_path", "error"
    )

"""Streaming jobs that annotate, background-correct and monitor scanner readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probeloom.functions.numeric import (
    is_finite,
    is_saturated,
    is_null_or_non_finite,
    integer_divide,
)
from probeloom.operators.annotation import annotate
from probeloom.operators.background.correction import background_correct
from probeloom.operators.scans import deduplicate_readings, sample_name
from probeloom.plans.correction import corrected_schema
from probeloom.schema import infer_level
from probeloom.sources.revisions import VersionedTables, TableWriter
from probeloom.streaming.deliveries import deduplicate_stream
from probeloom.streaming.runner import append_to_table, write_revision_per_batch

_MICROS_PER_DAY = 86_400_000_000


class AnnotatedScans:
    """Appends one row per deduplicated reading and target to a Parquet table."""

    def __init__(self, annotation: DataFrame, output_dir: str):
        self._annotation = annotation
        self._target = infer_level(annotation).column
        self._folder = output_dir

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        readings_df = deduplicate_stream(
            raw_df.select("cel_path", "probe", "intensity")
        )
        annotated_df = annotate(readings_df, self._annotation).select(
            "cel_path", "probe", self._target, sample_name(), "intensity"
        )
        return append_to_table(annotated_df, self._folder, interval)

    def read(self) -> DataFrame:
        schema = f"cel_path string, probe bigint, {self._target} string, sample string, intensity double"
        return self._annotation.sparkSession.read.schema(schema).parquet(self._folder)


class CorrectedScans:
    """Background-corrects each array with parameters estimated from all of its readings so far.

    Each batch replaces the output of the affected arrays only.
    """

    def __init__(self, annotation: DataFrame, output_dir: str):
        schemas = {
            "readings": "cel_path string, probe bigint, intensity double",
            "corrected": f"cel_path string, {corrected_schema(infer_level(annotation))}",
        }
        self.tables = VersionedTables(
            annotation.sparkSession, output_dir, "cel_path", schemas
        )
        self._annotation = annotation
        self._folder = output_dir

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        def update(
            updates_df: DataFrame, affected_keys_df: DataFrame, write: TableWriter
        ) -> None:
            existing_df = self.tables.read("readings", affected_keys_df)
            new_df = updates_df.join(existing_df, ["cel_path", "probe"], "left_anti")
            readings_df = write("readings", new_df.unionByName(existing_df))
            write("corrected", background_correct(readings_df, self._annotation))

        return write_revision_per_batch(
            raw_df, self.tables, deduplicate_readings, update, self._folder, interval
        )

    def read(self) -> DataFrame:
        return self.tables.read("corrected")


class DailyScanMonitor:
    """Maintains throughput and data quality metrics per UTC scan date."""

    _COUNTS = ("n_cells", "n_unreadable", "n_saturated")

    def __init__(self, spark: SparkSession, output_dir: str):
        count_fields = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schemas = {
            "arrays": f"cel_path string, scan_day date, {count_fields}, total double",
            "days": f"scan_day date, n_arrays bigint, {count_fields}, total double",
        }
        self.tables = VersionedTables(spark, output_dir, "cel_path", schemas)
        self._folder = output_dir

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        # Use days since the epoch so the result is independent of the session time zone.
        micros = F.unix_micros("scanned_at")
        epoch_day = integer_divide(
            micros - F.pmod(micros, F.lit(_MICROS_PER_DAY)), _MICROS_PER_DAY
        )
        dated_df = raw_df.filter(micros.isNotNull()).select(
            "cel_path", "probe", "intensity", epoch_day.cast("int").alias("day")
        )
        return write_revision_per_batch(
            deduplicate_stream(dated_df),
            self.tables,
            self._tally,
            self._update,
            self._folder,
            interval,
        )

    def read(self) -> DataFrame:
        mean = F.try_divide("total", F.col("n_cells") - F.col("n_unreadable"))
        return (
            self.tables.read_summary("days")
            .withColumn("mean_intensity", mean)
            .drop("total")
        )

    @staticmethod
    def _tally(readings_df: DataFrame) -> DataFrame:
        return readings_df.groupBy(
            "cel_path", F.date_from_unix_date("day").alias("scan_day")
        ).agg(
            F.count("*").alias("n_cells"),
            F.count_if(is_null_or_non_finite("intensity")).alias("n_unreadable"),
            F.count_if(is_saturated("intensity")).alias("n_saturated"),
            F.sum(F.when(is_finite("intensity"), F.col("intensity"))).alias("total"),
        )

    def _update(
        self, updates_df: DataFrame, affected_keys_df: DataFrame, write: TableWriter
    ) -> None:
        """Merge the batch into the daily totals, re-reading only the affected arrays."""
        sums = [F.sum(c).alias(c) for c in (*self._COUNTS, "total")]
        keys = ["cel_path", "scan_day"]
        existing_df = self.tables.read("arrays", affected_keys_df)
        write("arrays", updates_df.unionByName(existing_df).groupBy(*keys).agg(*sums))
        counted_df = existing_df.select(*keys, F.lit(0).alias("n_arrays"))
        increments_df = (
            updates_df.join(counted_df, keys, "left")
            .fillna(1, "n_arrays")
            .drop("cel_path")
        )
        by_day = (
            self.tables.read_summary("days")
            .unionByName(increments_df)
            .groupBy("scan_day")
        )
        write("days", by_day.agg(F.sum("n_arrays").alias("n_arrays"), *sums))

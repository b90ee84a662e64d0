"""Tables that load new batches incrementally, without a full scan or rewrite.

Loads are idempotent and may arrive out of order; a load with no new data writes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.operators.expression import (
    EXPRESSION_KEYS,
    get_latest_releases,
    parse_releases,
)
from probeloom.operators.groups import sizes_from_counts
from probeloom.operators.joins import broadcast_if_small
from probeloom.operators.normalization.ranks import compute_rank_totals
from probeloom.operators.scans import (
    deduplicate_readings,
    get_latest_scans,
    sample_name,
    get_scan_times,
)
from probeloom.sources.revisions import VersionedTables
from probeloom.sources.scratch import materialize, scratch_scope


class CurrentScans:
    """The latest scan of each sample. A rescan replaces all rows of the previous scan."""

    def __init__(self, spark: SparkSession, path: str):
        schemas = {
            "scans": "sample string, cel_path string, scanned_at timestamp",
            "readings": "sample string, probe bigint, cel_path string, intensity double",
        }
        self.tables = VersionedTables(spark, path, "sample", schemas)

    def read(self) -> DataFrame:
        return self.tables.read("readings")

    def merge(self, raw_df: DataFrame) -> None:
        """Take in new scans, or late readings of stored ones. Losing scans are never shuffled."""
        with scratch_scope(self.tables.spark):
            stored_scans_df = self.tables.read("scans").drop("sample")
            incoming_scans_df = materialize(get_scan_times(raw_df))
            latest_df = get_latest_scans(incoming_scans_df.union(stored_scans_df))
            updates_df = materialize(
                latest_df.join(incoming_scans_df, "cel_path", "left_semi")
            )
            paths_df = broadcast_if_small(updates_df.select("cel_path"))
            readings_df = deduplicate_readings(
                raw_df.join(paths_df, "cel_path", "left_semi")
            )

            matched_scans_df = updates_df.join(stored_scans_df, "cel_path", "left_semi")
            if not matched_scans_df.isEmpty():
                old_df = self.tables.read("readings", matched_scans_df).drop("sample")
                new_df = materialize(
                    readings_df.join(old_df, ["cel_path", "probe"], "left_anti")
                )
                updates_df = updates_df.join(
                    new_df.select("cel_path").distinct(), "cel_path"
                )
                readings_df = new_df.unionByName(
                    old_df.join(updates_df, "cel_path", "left_semi")
                )
            if not updates_df.isEmpty():
                with self.tables.revise(updates_df) as write:
                    write("scans", updates_df)
                    write("readings", readings_df.withColumn("sample", sample_name()))


class CurrentExpression:
    """The latest released value per cluster and sample, with a summary of its release history."""

    def __init__(self, spark: SparkSession, path: str):
        key_ddl = "transcript_cluster string, sample string"
        schemas = {
            "releases": f"{key_ddl}, value double, released_at timestamp",
            "current": (
                f"{key_ddl}, value double, first_released_at timestamp, released_at timestamp, "
                "n_releases bigint"
            ),
        }
        self.tables = VersionedTables(spark, path, "sample", schemas)

    def read(self) -> DataFrame:
        return self.tables.read("current")

    def merge(self, archive_df: DataFrame) -> None:
        """Merge released rows, rewriting only the samples that have new rows."""
        with scratch_scope(self.tables.spark):
            stored_df = self.tables.read(
                "releases", archive_df.select("sample").distinct()
            )
            new_df = materialize(
                parse_releases(archive_df)
                .distinct()
                .join(stored_df, [*EXPRESSION_KEYS, "released_at"], "left_anti")
            )
            if new_df.isEmpty():
                return
            changed_samples_df = new_df.select("sample").distinct()
            history_aggs = (
                F.min("released_at").alias("first_released_at"),
                F.count("*").alias("n_releases"),
            )
            with self.tables.revise(changed_samples_df) as write:
                old_df = stored_df.join(changed_samples_df, "sample", "left_semi")
                releases_df = write("releases", new_df.unionByName(old_df))
                write("current", get_latest_releases(releases_df, *history_aggs))


class StoredRankTotals:
    """Intensity counts and sums per rank, updated incrementally with complete arrays."""

    def __init__(self, spark: SparkSession, path: str):
        schemas = {
            "samples": "sample string, n_rows bigint",
            "ranks": "rank_no bigint, n_samples bigint, n_values bigint, total double",
        }
        self.tables = VersionedTables(spark, path, "sample", schemas)

    def read(self) -> DataFrame:
        return self.tables.read_summary("ranks")

    def samples(self) -> DataFrame:
        """Return the samples included in the totals."""
        return self.tables.read("samples")

    def merge(self, corrected_df: DataFrame) -> None:
        """Add the arrays that are not yet included in the totals."""
        with scratch_scope(self.tables.spark):
            row_counts_df = corrected_df.groupBy("sample").agg(
                F.count("*").alias("n_rows")
            )
            new_samples_df = materialize(
                row_counts_df.join(self.samples(), "sample", "left_anti")
            )
            sizes = sizes_from_counts(new_samples_df, ["sample"], "n_rows")
            if not sizes.groups:
                return
            new_rows_df = corrected_df.join(
                sizes.broadcast(new_samples_df), "sample", "left_semi"
            )
            combined_df = self.read().unionByName(
                compute_rank_totals(new_rows_df, sizes=sizes)
            )
            sum_aggs = (
                F.sum(name).alias(name) for name in ("n_samples", "n_values", "total")
            )
            with self.tables.revise(new_samples_df) as write:
                write("samples", new_samples_df)
                write("ranks", combined_df.groupBy("rank_no").agg(*sum_aggs))

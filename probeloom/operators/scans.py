"""Operators for raw scans, which have one array per `cel_path` and one reading per probe."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probeloom.functions.text import base_name
from probeloom.operators.groups import GroupSizes, compute_group_sizes


def sample_name() -> Column:
    """Derive the `sample` column from the scan's file name."""
    return base_name("cel_path").alias("sample")


def deduplicate_readings(raw: DataFrame, sizes: GroupSizes | None = None) -> DataFrame:
    """Deduplicate readings by (cel_path, probe).

    Rows are partitioned by array so that downstream per-array steps avoid another shuffle. With
    skewed arrays, rows are also partitioned by probe and partially deduplicated before the shuffle.
    """
    sizes = sizes or compute_group_sizes(raw, ["cel_path"])
    readings = raw.select("cel_path", "probe", "intensity")
    if not sizes.sortable:
        return readings.dropDuplicates(["cel_path", "probe"])
    previous_probe = F.lag("probe").over(
        Window.partitionBy("cel_path").orderBy("probe")
    )
    return (
        readings.repartition(sizes.tasks, "cel_path")
        .withColumn("is_repeat", previous_probe.eqNullSafe(F.col("probe")))
        .filter(~F.col("is_repeat"))
        .drop("is_repeat")
    )


def get_first_scans(scans: DataFrame) -> DataFrame:
    """Return the smallest `cel_path` of each sample, for runs that use one scan per sample."""
    return (
        scans.groupBy(sample_name())
        .agg(F.min("cel_path").alias("cel_path"))
        .drop("sample")
    )


def get_scan_times(raw: DataFrame) -> DataFrame:
    """Return (cel_path, scanned_at) with the latest timestamp among each scan's readings."""
    return raw.groupBy("cel_path").agg(F.max("scanned_at").alias("scanned_at"))


def get_latest_scans(scan_times: DataFrame) -> DataFrame:
    """Return (sample, cel_path, scanned_at) for each sample's latest scan.

    Expects the output of `get_scan_times`. Null timestamps are treated as oldest, and ties are
    broken by the smallest path.
    """
    sort_key = F.struct(
        F.isnull("scanned_at"), -F.unix_micros("scanned_at"), "cel_path"
    )
    return scan_times.groupBy(sample_name()).agg(
        F.min_by("cel_path", sort_key).alias("cel_path"),
        F.max("scanned_at").alias("scanned_at"),
    )

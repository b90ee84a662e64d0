"""Reshape long-format probe readings into a sample-by-probe matrix for each target."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.functions.numeric import log2_or_null
from probeloom.operators.groups import (
    GroupSizes,
    compute_group_sizes,
    sizes_from_counts,
)
from probeloom.operators.joins import (
    broadcast_if_small,
    broadcast_numeric_table,
    null_safe_join,
    materialize_lookup,
)
from probeloom.operators.ordering import with_position
from probeloom.schema import Level, find_column
from probeloom.sources.scratch import materialize


def to_log2_readings(normalized_df: DataFrame, level: Level) -> DataFrame:
    """Return (target, sample, probe, value) with log2 values, or null where log2 is undefined."""
    value_col = find_column(normalized_df, "normalized_intensity_value", "value")
    return normalized_df.select(
        F.col(find_column(normalized_df, level.column)).cast("string").alias("target"),
        F.col(find_column(normalized_df, "sample")).cast("string").alias("sample"),
        F.col(find_column(normalized_df, "probe")).cast("bigint").alias("probe"),
        F.col(value_col).cast("double").alias("value"),
    ).withColumn("value", log2_or_null("value"))


def compute_probe_means(readings: DataFrame) -> DataFrame:
    """Average the non-null readings for each target, sample and probe."""
    non_null_df = readings.filter(F.isnotnull("value"))
    return non_null_df.groupBy("target", "sample", "probe").agg(
        F.avg("value").alias("value")
    )


def build_matrix_rows(readings: DataFrame) -> DataFrame:
    """Build one matrix row per target and sample, with `probes` and `log2_values` arrays.

    The values are padded with nulls to `n_columns`, the length of the target's longest row.
    """
    cell = F.struct("probe", F.isnull("value").alias("is_gap"), "value")
    rows = readings.groupBy("target", "sample").agg(
        F.sort_array(F.collect_list(cell)).alias("row")
    )
    widths = (
        readings.groupBy("target", "sample")
        .count()
        .groupBy("target")
        .agg(F.max("count").alias("n_columns"))
    )
    pad_length = (F.col("n_columns") - F.size("row")).cast("int")
    padding = F.array_repeat(F.lit(None).cast("double"), pad_length)
    return rows.join(widths, "target").select(
        "target",
        "sample",
        "n_columns",
        F.col("row.probe").alias("probes"),
        F.concat("row.value", padding).alias("log2_values"),
    )


@dataclass(frozen=True)
class Axis:
    """Numeric join keys and group sizes for the rows or columns of large matrices."""

    keys: list[str]
    sizes: GroupSizes

    def attach(
        self, cells: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join cells to a numeric lookup table with at most one record per axis key."""
        return cells.join(
            broadcast_numeric_table(lookup_df, self.sizes.groups), self.keys, how
        )


@dataclass(frozen=True)
class LargeMatrices:
    """Materialized cells of large targets, with numeric surrogate keys for iterative fitting.

    `cells` has target_id, row_id, probe, column_no and value. `names` maps each row_id to its
    target, sample and n_values, and `targets` maps each target_id to its target.
    """

    cells: DataFrame
    names: DataFrame
    targets: DataFrame
    rows: Axis
    columns: Axis

    @classmethod
    def store(cls, readings: DataFrame, align: str) -> "LargeMatrices":
        """Materialize readings as matrices, aligning columns by 'position' or 'probe'.

        The input is scanned twice, so it should be cheap to read.
        """
        unique_id = F.monotonically_increasing_id()
        natural_keys = ["target", "sample"]
        row_keys = ["row_id", "target_id"]
        counts_df = readings.groupBy(*natural_keys).agg(
            F.count("*").alias("length"), F.count("value").alias("n_values")
        )
        row_index = materialize(counts_df.withColumn("row_id", unique_id))
        targets = materialize_lookup(
            row_index.groupBy("target").agg(F.min("row_id").alias("target_id"))
        )
        names = null_safe_join(row_index, targets, ["target"])
        rows = Axis(row_keys, sizes_from_counts(row_index, ["row_id"], "length"))

        id_lookup = broadcast_if_small(names.select(*natural_keys, *row_keys))
        keyed_df = null_safe_join(readings, id_lookup, natural_keys).drop(*natural_keys)
        align_keys = ["probe"] if align == "probe" else []
        sort_cols = ["probe", F.asc_nulls_last("value")]
        cells = materialize(
            with_position(
                keyed_df, ["row_id", *align_keys], sort_cols, rows.sizes
            ).select(
                *row_keys, "probe", (F.col("position") - 1).alias("column_no"), "value"
            )
        )
        column_keys = [*align_keys, "column_no", "target_id"]
        return cls(
            cells,
            names,
            targets,
            rows,
            Axis(column_keys, compute_group_sizes(cells, column_keys)),
        )

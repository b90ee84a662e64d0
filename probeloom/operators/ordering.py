"""Row numbers and running aggregates within groups of any size.

A window function processes each group in one task, which works for groups of moderate size. Skewed
groups are instead range-partitioned into ordered slices of roughly equal size. Each slice is
processed independently, then combined with the totals of preceding slices from a small lookup table.
"""

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from probeloom.functions.numeric import integer_divide
from probeloom.operators.groups import (
    GroupSizes,
    compute_group_sizes,
    estimate_task_count,
)
from probeloom.operators.joins import null_safe_join, materialize_lookup
from probeloom.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Integers per range block. The shuffle size applies when a block is split across tasks, and the
# aggregation size when one task processes a block for all groups.
_SHUFFLE_BLOCK_SIZE = 4096
_AGGREGATION_BLOCK_SIZE = 256


def distribute(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, sizes: GroupSizes
) -> DataFrame:
    """Repartition by group. With skew, groups may span consecutive partitions in sort order."""
    if sizes.sortable:
        return _repartition_by_group(df, group_cols, sizes)
    return _repartition_by_range(df, group_cols, order_by, sizes)


def _repartition_by_group(
    df: DataFrame, group_cols: Sequence[str], sizes: GroupSizes
) -> DataFrame:
    return df.repartition(sizes.tasks, *group_cols) if group_cols else df


def _repartition_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, sizes: GroupSizes
) -> DataFrame:
    n_partitions = max(sizes.tasks, 2 * df.sparkSession.sparkContext.defaultParallelism)
    return df.repartitionByRange(n_partitions, *group_cols, *order_by)


def partition_into_slices(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, sizes: GroupSizes
) -> DataFrame:
    """Range-partition and sort rows, adding a `_slice` ID and a consecutive `_serial` per slice.

    Identical rows are salted by the file they are first written to, which is stable across task
    retries. Range boundaries are sampled, so the result is materialized as well.
    """
    salted_df = materialize(df, sizes.task_rows).withColumn(
        "_salt", F.hash("_metadata.file_name")
    )
    partitioned_df = _repartition_by_range(
        salted_df, group_cols, [*order_by, "_salt"], sizes
    ).drop("_salt")
    id_exprs = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(
        partitioned_df.sortWithinPartitions(*group_cols, *order_by).withColumns(
            id_exprs
        )
    )


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, and `group_size`."""
    sizes = sizes or compute_group_sizes(df, group_cols)
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)

    def number_with_windows(subset_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        return _repartition_by_group(subset_df, group_cols, sizes).select(
            "*",
            F.row_number().over(window).cast("long").alias("position"),
            F.count("*").over(window.rowsBetween(*unbounded_frame)).alias("group_size"),
        )

    def number_with_slices(subset_df: DataFrame) -> DataFrame:
        sliced_df = partition_into_slices(subset_df, group_cols, order_by, sizes)
        slice_keys = [*group_cols, "_slice"]
        window = Window.partitionBy(*group_cols).orderBy("_slice")
        offsets = (
            sliced_df.groupBy(*slice_keys)
            .agg(F.count("*").alias("rows"), F.max("_serial").alias("last_serial"))
            .select(
                *slice_keys,
                (F.sum("rows").over(window) - F.col("last_serial")).alias("_offset"),
                F.sum("rows")
                .over(window.rowsBetween(*unbounded_frame))
                .alias("group_size"),
            )
        )
        return null_safe_join(
            sliced_df, materialize_lookup(offsets), slice_keys
        ).select(
            *df.columns,
            (F.col("_serial") + F.col("_offset")).alias("position"),
            "group_size",
        )

    return sizes.route(df, sizes.sort_limit, number_with_windows, number_with_slices)


def _with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    exprs: Mapping[str, Column],
    sizes: GroupSizes | None,
    agg_func: Callable[[Column], Column],
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    sizes = sizes or compute_group_sizes(df, group_cols)

    def add_running_columns(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return input_df.withColumns(
            {name: agg_func(exprs[name]).over(running_window) for name in exprs}
        )

    def aggregate_with_windows(subset_df: DataFrame) -> DataFrame:
        return add_running_columns(
            _repartition_by_group(subset_df, group_cols, sizes),
            Window.partitionBy(*group_cols).orderBy(*order_by),
        )

    def aggregate_with_slices(subset_df: DataFrame) -> DataFrame:
        sliced_df = partition_into_slices(subset_df, group_cols, order_by, sizes)
        slice_keys = [*group_cols, "_slice"]
        group_window = Window.partitionBy(*group_cols).orderBy("_slice")
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(*(agg_func(expr).alias(name) for name, expr in exprs.items()))
            .select(
                *slice_keys,
                *(
                    agg_func(F.col(n)).over(preceding_window).alias(f"_{n}")
                    for n in exprs
                ),
            )
        )
        slice_window = Window.partitionBy(*slice_keys).orderBy("_serial")
        partial_df = add_running_columns(
            _repartition_by_group(sliced_df, slice_keys, sizes), slice_window
        )
        merged_exprs = [
            F.coalesce(merge_func(F.col(n), F.col(f"_{n}")), F.col(n)).alias(n)
            for n in exprs
        ]
        joined_df = null_safe_join(
            partial_df, materialize_lookup(prefix_df), slice_keys
        )
        return joined_df.select(*df.columns, *merged_exprs)

    return sizes.route(
        df, sizes.sort_limit, aggregate_with_windows, aggregate_with_slices
    )


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    exprs: Mapping[str, Column],
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add a running sum of each named expression within its group, including the current row."""
    return _with_running_aggregates(
        df, group_cols, order_by, exprs, sizes, F.sum, operator.add
    )


def with_running_minima(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    exprs: Mapping[str, Column],
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Like `with_running_sums`, but compute the running minimum."""
    return _with_running_aggregates(
        df, group_cols, order_by, exprs, sizes, F.min, F.least
    )


def expand_ranges(
    df: DataFrame, start_col: str, end_col: str, output_col: str, n_rows: int
) -> DataFrame:
    """Explode each inclusive, non-negative range [`start_col`, `end_col`] to one row per integer.

    Ranges are split into blocks and shuffled before being expanded to about `n_rows` rows. This
    spreads long ranges across tasks and keeps the number of distinct integers per task low, so a
    downstream aggregation on `output_col` benefits from partial aggregation before its shuffle.
    """
    block_ids, range_values = _build_range_generators(
        start_col, end_col, _SHUFFLE_BLOCK_SIZE
    )
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .withColumn("_block", block_ids)
        .repartition(
            estimate_task_count(df.sparkSession, n_rows),
            "_block",
            F.col("_origin") % 256,
        )
        .withColumn(output_col, range_values)
        .drop("_block", "_origin", start_col, end_col)
    )


def aggregate_ranges(
    df: DataFrame,
    start_col: str,
    end_col: str,
    group_cols: Sequence[str],
    agg_exprs: Sequence[Column],
    sizes: GroupSizes,
) -> DataFrame:
    """Expand ranges and aggregate by `group_cols`, whose last entry names the expanded integer.

    `sizes` must describe groups within which no ranges overlap. If one task can process a block
    for all groups, the aggregation reuses the block partitioning and needs no extra shuffle.
    """
    if sizes.groups * _AGGREGATION_BLOCK_SIZE > sizes.sort_limit:
        expanded_df = expand_ranges(df, start_col, end_col, group_cols[-1], sizes.rows)
        return expanded_df.groupBy(*group_cols).agg(*agg_exprs)
    block_ids, range_values = _build_range_generators(
        start_col, end_col, _AGGREGATION_BLOCK_SIZE
    )
    return (
        df.withColumn("_block", block_ids)
        .repartition(sizes.tasks, "_block")
        .withColumn(group_cols[-1], range_values)
        .groupBy("_block", *group_cols)
        .agg(*agg_exprs)
        .drop("_block")
    )


def _build_range_generators(
    start_col: str, end_col: str, block_size: int
) -> tuple[Column, Column]:
    """Return explode expressions for a range's block IDs and its integers within one `_block`."""
    block_ids = F.sequence(
        *(integer_divide(F.col(bound), block_size) for bound in (start_col, end_col))
    )
    block_start = F.col("_block") * block_size
    range_values = F.sequence(
        F.greatest(start_col, block_start),
        F.least(end_col, block_start + (block_size - 1)),
    )
    return F.explode(block_ids), F.explode(range_values)

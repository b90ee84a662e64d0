"""Compute group size statistics, so that query plans use measured rather than assumed sizes."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.operators.joins import (
    get_broadcast_limit,
    broadcast_within_limit,
    null_safe_join,
    materialize_lookup,
    estimate_row_bytes,
    estimate_table_bytes,
)
from probeloom.settings import MAX_MEMORY_ROWS, MAX_SORT_ROWS
from probeloom.sources.scratch import materialize

# Task sizing. Fewer rows than the minimum do not justify a separate task, and more tasks than the
# maximum only add scheduler overhead.
_TARGET_TASK_ROWS = 250_000
_MIN_TASK_ROWS = 20_000
_MAX_TASKS = 100_000

Transform = Callable[[DataFrame], DataFrame]


def estimate_task_count(
    spark: SparkSession, n_rows: int, rows_per_task: int = _TARGET_TASK_ROWS
) -> int:
    """Estimate the number of tasks needed to use all cores and keep task sizes moderate."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(n_rows / rows_per_task / cores)
    # Spark drops the partitioning keys of a single partition, so use at least two to keep query
    # plans consistent across input sizes.
    return max(2, min(waves * cores, math.ceil(n_rows / _MIN_TASK_ROWS), _MAX_TASKS))


@dataclass(frozen=True)
class GroupSizes:
    """Upper bounds on a table's group sizes. They remain valid after rows are filtered or merged.

    `counts` has the key columns and the `count` of every group. `smallest` is the bound for the
    smallest group, and is only used to skip a plan branch that would receive no groups.
    """

    counts: DataFrame
    rows: int
    groups: int
    smallest: int
    largest: int
    key_bytes: int
    _large_keys: dict[int, DataFrame] = field(default_factory=dict)

    @cached_property
    def stored_counts(self) -> DataFrame:
        """Per-group counts, materialized once and shared by plans that need more than totals."""
        return materialize(self.counts)

    @property
    def tasks(self) -> int:
        return estimate_task_count(self.counts.sparkSession, self.rows)

    @property
    def task_rows(self) -> int:
        return math.ceil(self.rows / self.tasks)

    @property
    def memory_limit(self) -> int:
        return MAX_MEMORY_ROWS.get(self.counts.sparkSession)

    @property
    def sort_limit(self) -> int:
        """The maximum group size that one task can sort without becoming a straggler."""
        spark = self.counts.sparkSession
        rows_per_core = self.rows // spark.sparkContext.defaultParallelism
        return min(max(self.memory_limit, rows_per_core), MAX_SORT_ROWS.get(spark))

    @property
    def fit_in_memory(self) -> bool:
        return self.largest <= self.memory_limit

    @property
    def sortable(self) -> bool:
        return self.largest <= self.sort_limit

    def up_to(self, limit: int) -> "GroupSizes":
        """Return the bounds for a DataFrame filtered to groups of at most `limit` rows."""
        return replace(self, largest=min(self.largest, limit))

    def beyond(self, limit: int) -> "GroupSizes":
        """Return the bounds for a DataFrame filtered to groups of more than `limit` rows."""
        return replace(self, smallest=max(self.smallest, limit + 1))

    def broadcast(self, per_group_df: DataFrame, value_bytes: int = 256) -> DataFrame:
        """Apply `broadcast_within_limit` to a table with at most one row per group."""
        return broadcast_within_limit(
            per_group_df, self.key_bytes + self.groups * value_bytes
        )

    def keys_beyond(self, limit: int) -> DataFrame:
        """Return a materialized lookup of the keys of groups with more than `limit` rows."""
        if limit not in self._large_keys:
            large_keys = self.stored_counts.filter(F.col("count") > limit).drop("count")
            self._large_keys[limit] = materialize_lookup(large_keys)
        return self._large_keys[limit]

    def route(
        self, df: DataFrame, limit: int, small_fn: Transform, large_fn: Transform
    ) -> DataFrame:
        """Apply `small_fn` to groups of up to `limit` rows, `large_fn` to the rest, and union."""
        if self.largest <= limit:
            return small_fn(df)
        if self.smallest > limit:
            return large_fn(df)
        large_keys = self.keys_beyond(limit)
        small_groups = null_safe_join(df, large_keys, large_keys.columns, "left_anti")
        large_groups = null_safe_join(df, large_keys, large_keys.columns, "left_semi")
        return small_fn(small_groups).unionByName(large_fn(large_groups))


def sizes_from_counts(df: DataFrame, keys: Sequence[str], count: str) -> GroupSizes:
    """Build `GroupSizes` from a table with one row per group."""
    counts = df.select(*keys, F.col(count).alias("count"))
    stats = counts.agg(
        F.sum("count"),
        F.count("*"),
        F.min("count"),
        F.max("count"),
        F.sum(estimate_row_bytes(counts)),
    )
    return GroupSizes(counts, *(stat or 0 for stat in stats.first()))


def compute_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Compute group sizes in one pass over the key columns, with map-side aggregation."""
    return sizes_from_counts(df.groupBy(*keys).count(), keys, "count")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Join to a materialized lookup table with few rows per key, avoiding skew from hot keys.

    A small lookup table is broadcast in full. For a larger one, only the entries for hot keys are
    broadcast, and there can only be a few of those. Rows with hot keys are joined in place, and
    only the remaining rows are shuffled.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti', and the join is null-safe. `count` names a
    lookup column holding the number of rows in `df` for each key, which avoids a counting pass.
    """
    if estimate_table_bytes(lookup_df) <= get_broadcast_limit(df.sparkSession):
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    sizes = (
        sizes_from_counts(lookup_df, keys, count)
        if count
        else compute_group_sizes(df, keys)
    )

    def shuffle_join(non_skewed_df: DataFrame) -> DataFrame:
        return null_safe_join(non_skewed_df, lookup_df, keys, how)

    def broadcast_join(skewed_df: DataFrame) -> DataFrame:
        hot_keys = sizes.keys_beyond(sizes.sort_limit)
        hot_entries = null_safe_join(lookup_df, hot_keys, keys, "left_semi")
        return null_safe_join(skewed_df, materialize_lookup(hot_entries), keys, how)

    return sizes.route(df, sizes.sort_limit, shuffle_join, broadcast_join)

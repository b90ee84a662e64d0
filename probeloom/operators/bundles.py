"""Batch many small groups into each call of a vectorized function."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.functions.numeric import integer_divide
from probeloom.operators.groups import GroupSizes
from probeloom.operators.joins import null_safe_join
from probeloom.operators.ordering import with_running_sums


def apply_to_group_batches(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    sizes: GroupSizes,
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply a vectorized function to batches of complete groups. Each group must fit in memory.

    Calling it once per batch rather than once per group amortizes Python overhead across small
    groups. No batch has more rows than the memory limit.
    """
    n_tasks = n_tasks or sizes.tasks
    if sizes.rows <= sizes.memory_limit:
        batched_df = df.withColumn(
            "bundle", F.pmod(F.xxhash64(key), F.lit(n_tasks)).cast("int")
        )
    else:
        batch_assignments = sizes.broadcast(
            assign_group_batches(sizes, key, n_tasks), 8
        )
        batched_df = null_safe_join(df, batch_assignments, [key])
    return (
        batched_df.repartitionById(n_tasks, "bundle")
        .groupBy("bundle")
        .applyInArrow(func, schema)
    )


def assign_group_batches(sizes: GroupSizes, key: str, n_tasks: int) -> DataFrame:
    """Assign groups to batches by cumulative row count, in descending order of group size.

    A group with at least the target batch size gets its own batch. All other batches stay below
    twice the target size.
    """
    target_batch_size = max(
        1, min(sizes.memory_limit // 2, math.ceil(sizes.rows / n_tasks))
    )
    counts = sizes.stored_counts.filter(F.col("count") <= sizes.memory_limit)
    running_sums = with_running_sums(
        counts, [], [F.desc("count"), key], {"so_far": F.col("count")}
    )
    batch_id = integer_divide(F.col("so_far") - F.col("count"), target_batch_size)
    return running_sums.select(key, batch_id.cast("int").alias("bundle"))

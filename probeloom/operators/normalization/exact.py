"""Exact quantile normalization: replace each intensity with the mean of all arrays at its rank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probeloom.functions.numeric import integer_divide
from probeloom.operators.groups import GroupSizes, compute_group_sizes
from probeloom.operators.joins import (
    broadcast_numeric_table,
    null_safe_join,
    materialize_lookup,
)
from probeloom.operators.normalization.ranks import (
    conform_corrected,
    count_values,
    join_by_value,
    compute_rank_means,
    compute_rank_ranges,
)
from probeloom.operators.ordering import with_position

TIE_METHODS = ("first", "dense", "average")

_BLOCKS_PER_TASK = 4


def quantile_normalize(
    corrected: DataFrame,
    ties: str = "first",
    tie_break: Sequence[str] | None = None,
    within: str | None = None,
) -> DataFrame:
    """Return (sample, probe, target, normalized_intensity_value) for every corrected row.

    `ties` decides the ranks of equal intensities in a sample:

    - 'first' gives them consecutive ranks, ordered by the `tie_break` columns (by default probe
      and target), so that the result does not depend on the order of the input;
    - 'dense' gives them one rank, and the next larger intensity the next rank;
    - 'average' gives them the middle of their ranks, or the mean of both middles.

    `within` names a fact of the sample, such as its study. Samples are then only normalized
    against those with the same value, null included, and the column leads the result.
    """
    if ties not in TIE_METHODS:
        raise ValueError(f"ties must be one of {TIE_METHODS}, not {ties!r}")
    df, target_col = conform_corrected(corrected)
    cohort_cols = [within] if within else []
    sizes = compute_group_sizes(df, ["sample"])

    def join_rank_means(ranked_df: DataFrame) -> DataFrame:
        rank_means = compute_rank_means(df, cohort_cols, sizes).select(
            *cohort_cols, "rank_no", "mean_intensity"
        )
        if within:
            return null_safe_join(ranked_df, rank_means, ["rank_no", within])
        return ranked_df.join(
            broadcast_numeric_table(rank_means, sizes.largest), "rank_no"
        )

    if ties == "first":
        order_by = ["intensity_value", *(tie_break or ("probe", target_col))]
        ranked_df = with_position(df, ["sample"], order_by, sizes)
        ranked_df = ranked_df.withColumnRenamed("position", "rank_no")
        if within and sizes.groups <= sizes.memory_limit:
            normalized_df = _with_cohort_means(ranked_df, df, within, sizes)
        else:
            normalized_df = join_rank_means(ranked_df)
    else:
        endpoint_sum = F.col("first_rank") + F.col("last_rank")
        middle_ranks = F.explode(
            F.sequence(
                integer_divide(endpoint_sum, 2), integer_divide(endpoint_sum + 1, 2)
            )
        )
        rank_ranges = compute_rank_ranges(count_values(df, cohort_cols), sizes)
        means_by_value = (
            join_rank_means(
                rank_ranges.withColumn(
                    "rank_no",
                    rank_ranges.dense_rank if ties == "dense" else middle_ranks,
                )
            )
            .groupBy("sample", "intensity_value", "count")
            .agg(F.avg("mean_intensity").alias("mean_intensity"))
        )
        normalized_df = join_by_value(df, means_by_value, sizes)
    normalized_value = F.col("mean_intensity").alias("normalized_intensity_value")
    return normalized_df.select(
        *cohort_cols, "sample", "probe", target_col, normalized_value
    )


def _with_cohort_means(
    ranked_df: DataFrame, corrected: DataFrame, within: str, sizes: GroupSizes
) -> DataFrame:
    """Add the mean intensity per cohort and rank, using windows of at most one row per sample.

    With many cohorts, a lookup table of means would be nearly as large as the data. Rows are
    shuffled in rank blocks sized per cohort, which also suits writes partitioned by cohort.
    """
    rows_per_block = sizes.task_rows / _BLOCKS_PER_TASK
    block_width = F.ceil(rows_per_block / F.count_distinct("sample")).alias("_width")
    block_widths = materialize_lookup(corrected.groupBy(within).agg(block_width))
    rank_window = Window.partitionBy("rank_no", within, "_block")
    return (
        null_safe_join(ranked_df, block_widths, [within])
        .withColumn("_block", F.floor(F.col("rank_no") / F.col("_width")))
        .repartition(sizes.tasks, within, "_block")
        .withColumn("mean_intensity", F.avg("intensity_value").over(rank_window))
    )

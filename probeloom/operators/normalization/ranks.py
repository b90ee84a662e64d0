"""Ranks within arrays, and the mean intensity at each rank.

Ranks are ascending, with nulls first and NaN last. Ties are common, so equal values are counted
before any shuffle or sort, and each group of ties is represented as a single rank range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probeloom.operators.groups import GroupSizes, compute_group_sizes
from probeloom.operators.joins import broadcast_if_small, null_safe_join
from probeloom.operators.ordering import (
    aggregate_ranges,
    expand_ranges,
    with_position,
    with_running_sums,
)
from probeloom.schema import conform_schema, infer_level
from probeloom.sources.scratch import materialize

_SALTS_PER_LIMIT = 4


def conform_corrected(corrected: DataFrame) -> tuple[DataFrame, str]:
    """Validate and cast a corrected table's columns; return it with its target column name."""
    target_col = infer_level(corrected).column
    column_types = {
        "sample": "string",
        "probe": "bigint",
        target_col: "string",
        "intensity_value": "double",
    }
    return conform_schema(corrected, **column_types), target_col


def drop_missing_intensities(corrected: DataFrame) -> DataFrame:
    """Drop null and NaN intensities, which would otherwise be ranked."""
    return corrected.dropna(subset="intensity_value")


def count_values(corrected: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count rows per sample and intensity. `within` lists sample metadata columns to keep."""
    return corrected.groupBy(*within, "sample", "intensity_value").count()


def compute_rank_ranges(value_counts: DataFrame, sizes: GroupSizes) -> DataFrame:
    """Add each distinct value's `first_rank`, `last_rank` and `dense_rank` within its sample."""
    if not sizes.sortable:
        # A sample with very many rows often has few distinct values.
        value_counts = materialize(value_counts)
        sizes = compute_group_sizes(value_counts, ["sample"])
    sum_exprs = {"last_rank": F.col("count"), "dense_rank": F.lit(1)}
    rank_ranges = with_running_sums(
        value_counts, ["sample"], ["intensity_value"], sum_exprs, sizes
    )
    return rank_ranges.withColumn("first_rank", F.col("last_rank") - F.col("count") + 1)


def expand_to_ranks(value_counts: DataFrame, sizes: GroupSizes) -> DataFrame:
    """Expand counts to one row per sample and `rank_no`, partitioned for aggregation by rank."""
    rank_ranges = compute_rank_ranges(value_counts, sizes).drop("count", "dense_rank")
    return expand_ranges(rank_ranges, "first_rank", "last_rank", "rank_no", sizes.rows)


def compute_rank_totals(
    corrected: DataFrame, within: Sequence[str] = (), sizes: GroupSizes | None = None
) -> DataFrame:
    """Compute each rank's sample count `n_samples`, non-null count `n_values` and sum `total`.

    Results for disjoint sets of samples are additive, so stored means can be updated incrementally.
    """
    sizes = sizes or compute_group_sizes(corrected, ["sample"])
    rank_ranges = compute_rank_ranges(count_values(corrected, within), sizes)
    agg_exprs = [
        F.count("*").alias("n_samples"),
        F.count("intensity_value").alias("n_values"),
        F.sum("intensity_value").alias("total"),
    ]
    return aggregate_ranges(
        rank_ranges, "first_rank", "last_rank", [*within, "rank_no"], agg_exprs, sizes
    )


def mean_intensity() -> Column:
    return F.try_divide("total", "n_values").alias("mean_intensity")


def compute_rank_means(
    corrected: DataFrame, within: Sequence[str] = (), sizes: GroupSizes | None = None
) -> DataFrame:
    """Compute the mean intensity at each rank, excluding samples too short to have that rank."""
    rank_totals = compute_rank_totals(corrected, within, sizes)
    return rank_totals.select(
        *within, "rank_no", "n_samples", "n_values", mean_intensity()
    )


def join_by_value(df: DataFrame, lookup_df: DataFrame, sizes: GroupSizes) -> DataFrame:
    """Join to a lookup table that has one row per sample and intensity, including its `count`.

    A skewed sample may also contain hot join keys. These are salted: their lookup row is
    replicated per salt, and input rows are salted by a hash of the small file they are stored in.
    """
    join_keys = ["sample", "intensity_value"]
    if sizes.sortable:
        return null_safe_join(df, lookup_df, join_keys)
    n_salts = F.ceil(F.col("count") * _SALTS_PER_LIMIT / sizes.sort_limit)
    lookup_df = materialize(lookup_df.withColumn("_salts", n_salts))
    hot_keys_df = broadcast_if_small(
        lookup_df.filter("_salts > 1").select(*join_keys, "_salts")
    )
    if hot_keys_df.isEmpty():
        return null_safe_join(df, lookup_df.drop("_salts"), join_keys)
    materialized_df = materialize(df, sizes.task_rows).withColumn(
        "_salt", F.hash("_metadata.file_name")
    )
    salt = F.pmod("_salt", F.coalesce("_salts", F.lit(1)))
    salted_df = null_safe_join(
        materialized_df, hot_keys_df, join_keys, "left"
    ).withColumn("_salt", salt)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*join_keys, "_salt"]).drop(
        "_salt", "_salts"
    )


def with_ranks(corrected: DataFrame) -> DataFrame:
    """Add `rank_first`, `rank_dense` and `rank_average` within each sample."""
    df, target_col = conform_corrected(corrected)
    sizes = compute_group_sizes(df, ["sample"])
    order_by = ["intensity_value", "probe", target_col]

    def rank_with_windows(subset_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("sample").orderBy("intensity_value")
        return (
            with_position(
                subset_df, ["sample"], order_by, sizes.up_to(sizes.sort_limit)
            )
            .select(*df.columns, F.col("position").alias("rank_first"))
            .withColumn("rank_dense", F.dense_rank().over(window).cast("long"))
            .withColumn(
                "rank_average", (F.rank().over(window) + F.count("*").over(window)) / 2
            )
        )

    def rank_with_ranges(subset_df: DataFrame) -> DataFrame:
        skewed_sizes = sizes.beyond(sizes.sort_limit)
        ranked_df = with_position(subset_df, ["sample"], order_by, skewed_sizes)
        return join_by_value(
            ranked_df,
            compute_rank_ranges(count_values(subset_df), skewed_sizes),
            skewed_sizes,
        ).select(
            *df.columns,
            F.col("position").alias("rank_first"),
            F.col("dense_rank").alias("rank_dense"),
            ((F.col("first_rank") + F.col("last_rank")) / 2).alias("rank_average"),
        )

    return sizes.route(df, sizes.sort_limit, rank_with_windows, rank_with_ranges)

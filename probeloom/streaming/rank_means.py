"""Incrementally update the reference distribution as corrected arrays arrive across batches."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probeloom.functions.numeric import is_finite
from probeloom.operators.groups import sizes_from_counts
from probeloom.operators.normalization.ranks import count_values, expand_to_ranks
from probeloom.sources.revisions import VersionedTables, TableWriter
from probeloom.streaming.runner import write_revision_per_batch

_OCTAVES_PER_BAND = 20


class RunningRankMeans:
    """Maintains the mean intensity per rank over all rows received.

    Late rows shift the ranks within their sample, so each batch retracts the previous contribution
    of the affected samples and adds their new one. Other samples are not re-read.

    Retracting a value, even NaN or a very large one, must leave no residual error. Totals are
    therefore kept per rank and magnitude bucket (`band`), and empty buckets are dropped.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schemas = {
            "counts": "sample string, intensity_value double, count bigint",
            "ranks": "rank_no bigint, band double, n_samples bigint, total double",
        }
        self.tables = VersionedTables(spark, output_dir, "sample", schemas)
        self._folder = output_dir

    def start(
        self, corrected_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return write_revision_per_batch(
            corrected_df,
            self.tables,
            count_values,
            self._update,
            self._folder,
            interval,
        )

    def read(self) -> DataFrame:
        """Return (rank_no, n_samples, mean_intensity) as of the latest batch."""
        total = F.sum(
            F.when(is_finite("band"), F.col("total")).otherwise(F.col("band"))
        )
        n_values = F.sum(F.when(F.isnotnull("band"), F.col("n_samples")))
        return (
            self.tables.read_summary("ranks")
            .groupBy("rank_no")
            .agg(
                F.sum("n_samples").alias("n_samples"),
                (total / n_values).alias("mean_intensity"),
            )
        )

    def _update(
        self, updates_df: DataFrame, affected_keys_df: DataFrame, write: TableWriter
    ) -> None:
        old_counts_df = self.tables.read("counts", affected_keys_df)
        grouped = updates_df.unionByName(old_counts_df).groupBy(
            "sample", "intensity_value"
        )
        new_counts_df = write("counts", grouped.agg(F.sum("count").alias("count")))
        ranks_df = (
            self.tables.read_summary("ranks")
            .unionByName(_compute_rank_contributions(old_counts_df, -1))
            .unionByName(_compute_rank_contributions(new_counts_df, 1))
            .groupBy("rank_no", "band")
            .agg(F.sum("n_samples").alias("n_samples"), F.sum("total").alias("total"))
        )
        write("ranks", ranks_df.filter(F.col("n_samples") > 0))


def _value_bucket(value: Column) -> Column:
    """Map a finite value to an integer magnitude bucket. Null, NaN and infinities pass through."""
    log2_magnitude = F.log2(F.greatest(F.abs(value), F.lit(math.ulp(0))))
    return F.when(
        is_finite(value), F.floor(log2_magnitude / _OCTAVES_PER_BAND)
    ).otherwise(value)


def _compute_rank_contributions(counts_df: DataFrame, sign: int) -> DataFrame:
    lengths_df = counts_df.groupBy("sample").agg(F.sum("count").alias("length"))
    sizes = sizes_from_counts(lengths_df, ["sample"], "length")
    value = F.col("intensity_value")
    return expand_to_ranks(counts_df, sizes).select(
        "rank_no",
        _value_bucket(value).alias("band"),
        F.lit(sign).alias("n_samples"),
        F.when(is_finite(value), sign * value).alias("total"),
    )

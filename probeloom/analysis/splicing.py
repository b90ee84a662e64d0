"""Detect alternative splicing by comparing probeset and transcript cluster expression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.analysis.differential import adjust_p_values, flush_to_zero
from probeloom.functions.numeric import ZERO_TOLERANCE, zero_small_values
from probeloom.functions.student import f_p_value
from probeloom.operators.samples import with_sample_metadata
from probeloom.operators.summarization.polish import summarize
from probeloom.sources.scratch import materialize


def compute_splicing_index(normalized: DataFrame) -> DataFrame:
    """Return both expression levels and their difference per observed (cluster, probeset, sample)."""
    clusters = summarize(normalized, "tc").withColumnRenamed("value", "cluster_value")
    probesets = summarize(normalized, "ps").withColumnRenamed("value", "probeset_value")
    keys = ["transcript_cluster", "probeset", "sample"]
    return (
        normalized.select(*keys)
        .distinct()
        .join(clusters, ["transcript_cluster", "sample"])
        .join(probesets, ["probeset", "sample"])
        .withColumn("splicing_index", F.col("probeset_value") - F.col("cluster_value"))
        .select(
            *keys,
            *zero_small_values("cluster_value", "probeset_value", "splicing_index")
        )
    )


def compare_tissues(splicing_indexes: DataFrame, sample_sheet: DataFrame) -> DataFrame:
    """Test whether each probeset's `splicing_index` differs between tissues, using one-way ANOVA.

    A probeset is tested if its values cover at least two tissues and vary within them. The
    `q_value` controls the false discovery rate across all tested probesets.
    """
    keys = ["transcript_cluster", "probeset"]
    n = F.col("n")
    mean = F.col("mean")
    values = with_sample_metadata(splicing_indexes, sample_sheet, "tissue")
    tissue_stats = materialize(
        values.dropna(subset=["tissue", "splicing_index"])
        .groupBy(*keys, "tissue")
        .agg(
            F.count("*").alias("n"),
            F.avg("splicing_index").alias("mean"),
            F.var_pop("splicing_index").alias("variance"),
        )
    )
    totals = tissue_stats.groupBy(*keys).agg(
        F.sum(n).alias("n_samples"),
        F.count("*").alias("n_tissues"),
        (F.max(mean) - F.min(mean)).alias("index_range"),
        (F.sum(n * mean) / F.sum(n)).alias("grand_mean"),
        F.sum(n * F.col("variance")).alias("squares"),
    )
    dof_between = F.col("n_tissues") - 1
    dof_within = F.col("n_samples") - F.col("n_tissues")
    f_statistic = (
        F.sum(n * (mean - F.col("grand_mean")) ** 2)
        / dof_between
        / (F.col("squares") / dof_within)
    )
    anova_results = (
        tissue_stats.join(
            totals.filter((dof_between > 0) & (F.col("squares") > ZERO_TOLERANCE)), keys
        )
        .groupBy(totals.columns)
        .agg(f_statistic.alias("f_statistic"))
        .select(
            *keys,
            "n_samples",
            "n_tissues",
            *zero_small_values("index_range", "f_statistic")
        )
        .withColumn(
            "p_value",
            flush_to_zero(f_p_value(F.col("f_statistic"), dof_between, dof_within)),
        )
    )
    return adjust_p_values(materialize(anova_results))

"""Quality checks for probes that a chip's annotation drops, merges or duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.operators.annotation import Chip, build_probe_mapping


def audit_feature_sets(chip: Chip) -> DataFrame:
    """Return one (fsetid, issue, n_probes) row per issue for feature sets in any chip table."""
    probe_counts = chip.pmfeature.groupBy("fsetid").agg(
        F.count_distinct("fid").alias("n_probes")
    )
    cluster_counts = chip.core_mps.groupBy("fsetid").agg(
        F.count_distinct("transcript_cluster_id").alias("n_clusters")
    )
    name_counts = chip.featureset.groupBy("man_fsetid").agg(
        F.count("*").alias("n_namesakes")
    )
    feature_sets = chip.featureset.join(name_counts, "man_fsetid", "left").withColumn(
        "listed", F.lit(True)
    )
    issue_conditions = {
        "unlisted": F.isnull("listed"),
        "no_probes": F.col("n_probes") == 0,
        "unnamed": F.col("listed") & F.isnull("man_fsetid"),
        "shared_name": F.col("n_namesakes") > 1,
        "no_cluster": F.col("n_clusters") == 0,
        "several_clusters": F.col("n_clusters") > 1,
    }
    issues = F.array(
        *(F.when(condition, issue) for issue, condition in issue_conditions.items())
    )
    return (
        feature_sets.join(probe_counts, "fsetid", "full")
        .join(cluster_counts, "fsetid", "full")
        .fillna(0, ["n_probes", "n_clusters"])
        .select("fsetid", F.explode(issues).alias("issue"), "n_probes")
        .filter(F.isnotnull("issue"))
    )


def find_multi_mapped_probes(chip: Chip) -> DataFrame:
    """Return probes with more than one annotation row at either level, and their clusters."""
    return (
        build_probe_mapping(chip)
        .groupBy("probe")
        .agg(
            F.count_distinct("probeset").alias("n_probesets"),
            F.count("transcript_cluster").alias("n_transcript_rows"),
            F.sort_array(F.collect_set("transcript_cluster")).alias("clusters"),
        )
        .filter("n_probesets > 1 or n_transcript_rows > 1")
    )

"""Build probe-to-target mappings from a chip's three annotation tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.schema import Level
from probeloom.sources.tables import load_table


@dataclass(frozen=True)
class Chip:
    """A chip design: perfect-match probes form feature sets, and sets form transcript clusters."""

    pmfeature: DataFrame
    featureset: DataFrame
    core_mps: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Chip":
        """Read pmfeature.parquet, featureset.parquet and core_mps.parquet from a directory."""
        table_names = ("pmfeature", "featureset", "core_mps")
        return cls(*(load_table(spark, directory, name) for name in table_names))


def _get_probeset_members(chip: Chip) -> DataFrame:
    return chip.pmfeature.join(chip.featureset, "fsetid").withColumnsRenamed(
        {"fid": "probe", "man_fsetid": "probeset"}
    )


def _get_probeset_clusters(chip: Chip) -> DataFrame:
    return chip.core_mps.withColumnRenamed(
        "transcript_cluster_id", "transcript_cluster"
    )


def build_probe_mapping(chip: Chip) -> DataFrame:
    """The distinct (probe, probeset, transcript_cluster) of listed sets; names may be null."""
    return (
        _get_probeset_members(chip)
        .join(_get_probeset_clusters(chip), "fsetid", "left")
        .select("probe", "probeset", "transcript_cluster")
        .distinct()
    )


def build_full_mapping(chip: Chip) -> DataFrame:
    """Extend `build_probe_mapping` with a null-probe row for each cluster of an orphaned set.

    A set is orphaned if it is referenced in `pmfeature` but missing from `featureset`.
    """
    orphan_clusters = (
        _get_probeset_clusters(chip)
        .join(chip.featureset, "fsetid", "left_anti")
        .join(chip.pmfeature, "fsetid", "left_semi")
        .select("transcript_cluster")
        .distinct()
    )
    return build_probe_mapping(chip).unionByName(
        orphan_clusters, allowMissingColumns=True
    )


def build_annotation(chip: Chip, level: Level | str) -> DataFrame:
    """Build the (probe, target) table for the given level.

    A probe that maps to the same cluster through two probesets is intentionally listed twice, so
    it has double weight in all downstream steps.
    """
    if Level(level) is Level.PROBESET:
        return (
            _get_probeset_members(chip).select("probe", "probeset").dropna().distinct()
        )
    return build_probe_mapping(chip).select("probe", "transcript_cluster").dropna()


def get_perfect_match_probes(pmfeature: DataFrame) -> DataFrame:
    return pmfeature.select(F.col("fid").alias("probe")).distinct()


def get_probes_by_set_type(chip: Chip, set_type: str) -> DataFrame:
    """Return a (probe, probeset) row for each membership in a set of the given type."""
    return (
        _get_probeset_members(chip)
        .filter(F.col("set_type") == set_type)
        .select("probe", "probeset")
    )


def union_levels(tables_by_level: dict[Level, DataFrame]) -> DataFrame:
    """Union per-level tables into one with `level`, `target` and the shared columns."""
    transcripts, probesets = (
        tables_by_level[level]
        .select(F.lit(level.column).alias("level"), "*")
        .withColumnRenamed(level.column, "target")
        for level in Level
    )
    return transcripts.unionByName(probesets)


def annotate(readings: DataFrame, annotation: DataFrame) -> DataFrame:
    """Inner join readings to the annotation on `probe`, returning one row per match."""
    return readings.join(annotation, "probe")

"""Queries that build, apply and audit the chip annotation."""

from pyspark.sql import DataFrame, SparkSession

from probeloom.operators.annotation import (
    Chip,
    annotate,
    build_annotation,
    build_full_mapping,
    union_levels,
)
from probeloom.operators.joins import materialize_lookup
from probeloom.operators.scans import deduplicate_readings, sample_name
from probeloom.plans.annotation import annotation_job
from probeloom.quality.annotation import audit_feature_sets, find_multi_mapped_probes
from probeloom.schema import Level
from probeloom.sources.scratch import scratch_path
from probeloom.sources.tables import load_table


def build_annotation_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each level's probe-to-target table and return the union of the stored tables."""
    tables = annotation_job(
        Chip.load(spark, data_dir), scratch_path(spark, "annotation")
    )
    return union_levels(tables)


def annotation_full_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping of probes, probesets and clusters, including incomplete rows."""
    return build_full_mapping(Chip.load(spark, data_dir))


def annotate_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate uncorrected perfect-match readings with their targets at both levels."""
    chip = Chip.load(spark, data_dir)
    targets = materialize_lookup(
        union_levels({level: build_annotation(chip, level) for level in Level})
    )
    readings = deduplicate_readings(load_table(spark, data_dir, "raw_intensities"))
    annotated = annotate(readings, targets)
    return annotated.select(sample_name(), "probe", "level", "target", "intensity")


def annotation_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature sets whose probes the annotation would silently drop, merge or duplicate."""
    return audit_feature_sets(Chip.load(spark, data_dir))


def multi_mapped_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probes that map to multiple targets and so carry extra weight in every stage."""
    return find_multi_mapped_probes(Chip.load(spark, data_dir))

"""Build a chip's annotation tables once and persist them for later runs."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from probeloom.operators.annotation import Chip, build_annotation
from probeloom.operators.joins import broadcast_if_small
from probeloom.schema import Level, conform_schema
from probeloom.session import map_concurrently
from probeloom.sources.tables import (
    read_table,
    run_stage,
    source_digest,
    table_path,
    write_table,
)

ANNOTATION_TABLES = {
    Level.TRANSCRIPT_CLUSTER: "transcript_annotation",
    Level.PROBESET: "probeset_annotation",
}


def fingerprint_chip(chip: Chip) -> dict[str, str]:
    return {name: source_digest(df) for name, df in vars(chip).items()}


def annotation_job(
    chip: Chip, output_dir: str, levels: Iterable[Level] = tuple(Level)
) -> dict[Level, DataFrame]:
    """Write and read back a (probe, target) table per level, reusing completed outputs."""
    spark = chip.pmfeature.sparkSession
    fingerprint = fingerprint_chip(chip)

    def write_annotation(level: Level) -> tuple[Level, DataFrame]:
        path = table_path(output_dir, ANNOTATION_TABLES[level])
        write_fn = partial(write_table, build_annotation(chip, level))
        return level, run_stage(spark, path, write_fn, fingerprint)

    return dict(map_concurrently(spark, write_annotation, levels))


def load_annotation(
    spark: SparkSession, annotation_dir: str, level: Level
) -> DataFrame:
    """Load an annotation table, broadcasting it if small so joins avoid shuffling the scans."""
    annotation_df = read_table(
        spark, table_path(annotation_dir, ANNOTATION_TABLES[level])
    )
    typed_df = conform_schema(
        annotation_df, **{"probe": "bigint", level.column: "string"}
    )
    return broadcast_if_small(typed_df.select("probe", level.column))

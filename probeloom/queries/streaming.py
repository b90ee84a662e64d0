"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from probeloom.operators.annotation import Chip, build_annotation
from probeloom.operators.joins import materialize_lookup
from probeloom.plans.incremental import CurrentExpression
from probeloom.schema import TABLE_SCHEMAS
from probeloom.sources.scratch import scratch_path
from probeloom.sources.tables import table_path
from probeloom.streaming.expression import start_release_upserts
from probeloom.streaming.flat_lines import ConvertedLinesSink
from probeloom.streaming.rank_means import RunningRankMeans
from probeloom.streaming.runner import read_stream
from probeloom.streaming.scans import AnnotatedScans, CorrectedScans, DailyScanMonitor


def _stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_convert_flat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid tab-separated lines into typed rows as they arrive."""
    job = ConvertedLinesSink(spark, scratch_path(spark, "lines"))
    for query in job.start(_stream(spark, data_dir, "flat_lines")):
        query.awaitTermination()
    return job.read()


def stream_annotate_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming readings and annotate them with their probesets."""
    annotation = materialize_lookup(build_annotation(Chip.load(spark, data_dir), "ps"))
    job = AnnotatedScans(annotation, scratch_path(spark, "annotated"))
    job.start(_stream(spark, data_dir, "raw_intensities")).awaitTermination()
    return job.read()


def stream_background_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrays corrected as their readings land, and again whenever late readings reach them."""
    annotation = materialize_lookup(build_annotation(Chip.load(spark, data_dir), "tc"))
    job = CorrectedScans(annotation, scratch_path(spark, "corrected"))
    job.start(_stream(spark, data_dir, "raw_intensities")).awaitTermination()
    return job.read()


def stream_daily_scan_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanner throughput and reading quality per day, late readings included."""
    job = DailyScanMonitor(spark, scratch_path(spark, "monitor"))
    job.start(_stream(spark, data_dir, "raw_intensities")).awaitTermination()
    return job.read()


def stream_rank_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mean intensity at each rank as arrays arrive across micro-batches."""
    job = RunningRankMeans(spark, scratch_path(spark, "ranks"))
    job.start(_stream(spark, data_dir, "corrected_probesets")).awaitTermination()
    return job.read()


def stream_expression_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert releases into the current expression table, handling late and duplicate releases."""
    output_dir = scratch_path(spark, "expression")
    start_release_upserts(
        _stream(spark, data_dir, "expression_archive"), output_dir
    ).awaitTermination()
    return (
        CurrentExpression(spark, output_dir)
        .read()
        .drop("first_released_at", "n_releases")
    )

"""Queries that upsert scans, and upsert, cast and export released expression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.operators.expression import get_current_expression
from probeloom.plans.archive import matrix_export_job, typing_job
from probeloom.plans.incremental import CurrentExpression, CurrentScans
from probeloom.sources.scratch import scratch_path
from probeloom.sources.tables import load_table


def _split_into_two_loads(table: DataFrame, key: str) -> list[DataFrame]:
    """Split the table into two unordered batches by key hash, so no key spans both."""
    in_first_batch = F.xxhash64(key) < 0
    return [table.filter(in_first_batch), table.filter(~in_first_batch)]


def upsert_rescanned_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all scans into a stored table, keeping only the latest scan per sample."""
    scans = CurrentScans(spark, scratch_path(spark, "scans"))
    for batch in _split_into_two_loads(
        load_table(spark, data_dir, "raw_intensities"), "cel_path"
    ):
        scans.merge(batch)
    return scans.read()


def upsert_expression_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all releases into a stored table, keeping the latest value per cluster and sample."""
    expression = CurrentExpression(spark, scratch_path(spark, "expression"))
    for batch in _split_into_two_loads(
        load_table(spark, data_dir, "expression_archive"), "released_at"
    ):
        expression.merge(batch)
    return expression.read()


def expression_values_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every released row with its parsed numeric value or its quarantine reason."""
    typed, quarantined = typing_job(
        load_table(spark, data_dir, "expression_archive"),
        scratch_path(spark, "typed"),
        scratch_path(spark, "quarantine"),
    )
    accepted = typed.withColumn("status", F.lit("ok"))
    return accepted.unionByName(quarantined.drop("text"), allowMissingColumns=True)


def expression_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current expression as a wide matrix for analysis tools and return its rows."""
    expression = get_current_expression(
        load_table(spark, data_dir, "expression_archive")
    )
    return matrix_export_job(expression, scratch_path(spark, "matrix"))

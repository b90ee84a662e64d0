"""Parse released expression tables, select the latest values and pivot them to a wide matrix."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeloom.functions.arrays import collect_entries, entries_to_dense_array
from probeloom.functions.numeric import is_finite
from probeloom.functions.text import parse_decimal
from probeloom.operators.joins import broadcast_if_small
from probeloom.operators.ordering import with_position
from probeloom.sources.scratch import materialize

EXPRESSION_KEYS = ("transcript_cluster", "sample")

# Markers that older releases use for missing and non-finite values.
_MISSING = ("", "NA")
_NOT_FINITE = ("NaN", "Infinity", "-Infinity")


def _parse_value() -> Column:
    return parse_decimal(F.trim("value"))


def parse_finite_value() -> Column:
    """Parse the `value` string as a number, returning null if it is invalid or not finite."""
    return F.when(is_finite(_parse_value()), _parse_value())


def classify_value() -> Column:
    """Classify the `value` string as 'ok', 'missing', 'not_finite' or 'malformed'."""
    text = F.trim("value")
    return (
        F.when(text.isNull() | text.isin(*_MISSING), "missing")
        .when(is_finite(_parse_value()), "ok")
        .when(_parse_value().isNotNull() | text.isin(*_NOT_FINITE), "not_finite")
        .otherwise("malformed")
    )


def parse_releases(archive: DataFrame) -> DataFrame:
    return archive.select(
        *EXPRESSION_KEYS, parse_finite_value().alias("value"), "released_at"
    )


def get_latest_releases(releases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest parsed value for each (transcript_cluster, sample), even if it is null."""
    return releases.groupBy(*EXPRESSION_KEYS).agg(
        F.max_by("value", "released_at").alias("value"),
        F.max("released_at").alias("released_at"),
        *extra_aggs,
    )


def get_current_expression(archive: DataFrame) -> DataFrame:
    """(transcript_cluster, sample, value) where the latest release holds a finite number.

    An older number never stands in for an unusable newer one.
    """
    return (
        get_latest_releases(parse_releases(archive))
        .filter(F.isnotnull("value"))
        .drop("released_at")
    )


def index_by_key(df: DataFrame, key: str, index_col: str) -> tuple[DataFrame, int]:
    """Number the distinct rows of a frame from 0 in byte order of the key, and count them."""
    materialized_df = materialize(df)
    indexed_df = with_position(materialized_df, [], [key]).select(
        *materialized_df.columns, (F.col("position") - 1).alias(index_col)
    )
    return materialize(indexed_df), materialized_df.count()


@dataclass(frozen=True)
class WideMatrix:
    """`rows` of (transcript_cluster, n_values, sample_values), and their (sample, column_no)."""

    rows: DataFrame
    columns: DataFrame


def pivot_to_wide_matrix(expression: DataFrame) -> WideMatrix:
    """Pivot to one list per cluster, with an entry per sample in byte order (null if missing)."""
    columns, n_samples = index_by_key(
        expression.select("sample").distinct(), "sample", "column_no"
    )
    rows = (
        expression.join(broadcast_if_small(columns), "sample")
        .groupBy("transcript_cluster")
        .agg(
            F.count("*").alias("n_values"),
            collect_entries(F.col("column_no"), F.col("value")).alias("sample_values"),
        )
        .withColumn(
            "sample_values", entries_to_dense_array("sample_values", n_samples, None)
        )
    )
    return WideMatrix(rows, columns)

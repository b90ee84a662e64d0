"""Median-polish summarization from Parquet to Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from probeloom.operators.summarization.options import PolishOptions
from probeloom.operators.summarization.polish import require_valid_log_inputs, summarize
from probeloom.schema import upper_case_headers
from probeloom.sources.scratch import scratch_scope
from probeloom.sources.tables import read_table, require_absent, write_table

DEFAULT_OUTPUT = "expression.parquet"


def summarization_job(
    spark: SparkSession,
    input_path: str,
    output_path: str = DEFAULT_OUTPUT,
    *,
    ignore_columns: Sequence[str] = (),
    options: PolishOptions = PolishOptions(),
    n_samples: int | None = None,
    partitions: int | None = None,
    allow_gaps: bool = True,
) -> DataFrame:
    """Summarize a Parquet file or folder of normalized probes into (target, SAMPLE, VALUE).

    The level is inferred from the columns not in `ignore_columns`, so a table with both levels
    yields probesets if `transcript_cluster` is ignored. `n_samples` sets the number of output
    files. `partitions` sets the number of median polish tasks and defaults to `n_samples`. If
    neither is given, both are derived from the input size. Neither hint affects the computed
    values. If `allow_gaps` is false, a value that cannot be log-transformed raises an error.
    """
    require_absent(spark, output_path)
    normalized_df = read_table(spark, input_path).drop(*ignore_columns)
    if not allow_gaps:
        require_valid_log_inputs(normalized_df)
    with scratch_scope(spark):
        expression_df = summarize(
            normalized_df, options=options, tasks=partitions or n_samples
        )
        return write_expression(
            expression_df, output_path, n_samples if partitions else None
        )


def write_expression(
    expression_df: DataFrame, path: str, n_files: int | None = None
) -> DataFrame:
    """Write a table with uppercase column names, as `n_files` files or one file per task."""
    output_df = upper_case_headers(expression_df)
    return write_table(output_df.repartition(n_files) if n_files else output_df, path)

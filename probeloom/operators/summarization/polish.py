"""Tukey's median polish of each target's sample-by-probe matrix.

Each iteration subtracts column medians and then row medians, ignoring missing values. Each target
converges independently once its sum of absolute residuals is zero or its change is within the
tolerance. Reaching the iteration limit is not an error.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.operators.bundles import apply_to_group_batches
from probeloom.operators.groups import compute_group_sizes
from probeloom.operators.summarization.large_targets import DistributedPolish
from probeloom.operators.summarization.matrix import to_log2_readings
from probeloom.operators.summarization.options import PolishOptions, PolishTable
from probeloom.operators.summarization.small_targets import InMemoryPolish
from probeloom.schema import Level, resolve_level


def polish_readings(
    readings: DataFrame,
    table: PolishTable,
    options: PolishOptions = PolishOptions(),
    tasks: int | None = None,
) -> DataFrame:
    """Run median polish on (target, sample, probe, value) rows.

    Each target uses the in-memory or distributed implementation, depending on its row count.
    """
    sizes = compute_group_sizes(readings, ["target"])
    if bin_width := options.resolution:
        readings = readings.withColumn(
            "value", F.rint(F.col("value") / bin_width) * bin_width
        )

    def polish_batch(batch: pa.Table) -> pa.Table:
        return table.of(InMemoryPolish(batch, options))

    return sizes.route(
        readings,
        sizes.memory_limit,
        lambda small_df: apply_to_group_batches(
            small_df, "target", polish_batch, table.value, sizes, tasks
        ),
        lambda large_df: table.of(DistributedPolish(large_df, options)),
    )


def median_polish(
    normalized_df: DataFrame,
    table: PolishTable,
    level: Level | str | None = None,
    options: PolishOptions = PolishOptions(),
    tasks: int | None = None,
) -> DataFrame:
    """Run median polish on the log2 intensities and return the requested output table.

    - SAMPLES: the expression `value`, which is `sample_effect` plus `grand_effect`;
    - COLUMNS: each column's `probe_effect`, with median 0 in every target;
    - CELLS: the `fitted` value and `residual` of every input row;
    - TARGETS: each matrix's size and convergence status.

    The target column is renamed to match the level. Non-finite and non-positive values are treated
    as missing, and any result based only on missing values is null.
    `tasks` overrides the number of tasks for small targets and does not affect the results.
    """
    level = resolve_level(normalized_df, level)
    polished_df = polish_readings(
        to_log2_readings(normalized_df, level), table, options, tasks
    )
    return polished_df.withColumnRenamed("target", level.column)


def summarize(
    normalized_df: DataFrame,
    level: Level | str | None = None,
    options: PolishOptions = PolishOptions(),
    tasks: int | None = None,
) -> DataFrame:
    """Return one log2 expression `value` for each (target, sample) pair in the input."""
    samples_df = median_polish(
        normalized_df, PolishTable.SAMPLES, level, options, tasks
    )
    return samples_df.drop("n_values", "sample_effect", "grand_effect")


def require_valid_log_inputs(normalized_df: DataFrame) -> None:
    """Raise ValueError unless all values are finite and positive.

    Use this for runs in which no reading may be skipped as missing.
    """
    readings = to_log2_readings(normalized_df, resolve_level(normalized_df, None))
    if invalid_row := readings.filter(F.isnull("value")).first():
        raise ValueError(
            f"probe {invalid_row.probe} of {invalid_row.sample!r} has no finite, positive value"
        )

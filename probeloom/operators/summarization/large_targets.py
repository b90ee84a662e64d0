"""Median polish using Spark joins and aggregations, for targets too large for one task.

Residuals are never materialized. After a sweep, a column's total (its cumulative effect) is the
median of its cells minus their row totals, and vice versa for rows. Cells are therefore written
once, and each sweep produces only a table of totals. Converged targets are filtered out of the
totals, which excludes them from later iterations.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.operators.joins import broadcast_if_small, broadcast_numeric_table
from probeloom.operators.quantiles import group_medians
from probeloom.operators.summarization.matrix import Axis, LargeMatrices
from probeloom.operators.summarization.options import PolishOptions
from probeloom.sources.scratch import materialize


class DistributedPolish:
    """Median polish of (target, sample, probe, value); no matrix row or column must fit one task."""

    def __init__(self, readings: DataFrame, options: PolishOptions):
        matrices = LargeMatrices.store(readings, options.align)
        self._options = options
        self._cells = matrices.cells
        self._names = matrices.names
        self._targets = matrices.targets
        self._rows = matrices.rows
        self._columns = matrices.columns
        initial_totals = self._names.select(*self._rows.keys, F.lit(0.0).alias("total"))
        self._row_history = {0: initial_totals}
        self._column_history = {}
        self._progress = {}
        targets = initial_totals.groupBy("target_id").agg(
            F.lit(0.0).alias("previous_sum")
        )
        self._n_targets = targets.count()
        cell_keys = dict.fromkeys(self._rows.keys + self._columns.keys)
        self._values = self._cells.filter(F.isnotnull("value")).select(
            *cell_keys, "value"
        )
        if self._rows.sizes.fit_in_memory:
            # Co-partition cells with the row totals so they are shuffled only for column medians.
            partitioned_df = self._values.repartition(
                self._rows.sizes.tasks, *self._rows.keys
            )
            self._values = partitioned_df.persist()
        try:
            self._iterate(targets)
        finally:
            self._values.unpersist()

    def _per_target(self, target_stats: DataFrame) -> DataFrame:
        return broadcast_numeric_table(target_stats, self._n_targets)

    def _iterate(self, active_targets: DataFrame) -> None:
        row_totals = self._row_history[0]
        for iteration in range(1, self._options.max_iterations + 1):
            column_totals = self._sweep(
                self._columns, self._rows, row_totals, with_sums=False
            )
            row_totals = self._sweep(
                self._rows, self._columns, column_totals, with_sums=True
            )
            residual_sums = row_totals.groupBy("target_id").agg(
                F.sum("distance").alias("residual_sum")
            )
            converged = self._options.has_converged(
                F.col("residual_sum"), F.col("previous_sum")
            )
            progress = materialize(
                active_targets.join(residual_sums, "target_id", "left")
                .fillna(0.0, "residual_sum")
                .select("target_id", "residual_sum", converged.alias("converged"))
            )
            self._column_history[iteration] = column_totals
            self._row_history[iteration] = row_totals.drop("distance")
            self._progress[iteration] = progress

            active_targets = progress.filter(~F.col("converged")).select(
                "target_id", F.col("residual_sum").alias("previous_sum")
            )
            if active_targets.isEmpty():
                break
            row_totals = row_totals.join(
                self._per_target(active_targets), "target_id", "left_semi"
            )

    def _sweep(
        self, axis: Axis, other_axis: Axis, other_totals: DataFrame, with_sums: bool
    ) -> DataFrame:
        """Compute one axis's totals from the other's, optionally with absolute residual sums."""
        partial_residuals = other_axis.attach(
            self._values, other_totals.select(*other_axis.keys, "total")
        ).select(*axis.keys, (F.col("value") - F.col("total")).alias("remainder"))
        if self._options.resolution is None:
            medians = group_medians(
                partial_residuals, axis.keys, "remainder", axis.sizes
            )
        else:
            medians = self._binned_medians(partial_residuals, axis, with_sums)
        sum_cols = ["distance"] if with_sums else []
        return materialize(
            medians.select(*axis.keys, F.col("median").alias("total"), *sum_cols)
        )

    def _binned_medians(
        self, partial_residuals: DataFrame, axis: Axis, with_sums: bool
    ) -> DataFrame:
        # Spark's median keeps one count per distinct value, so rounding makes it a histogram.
        bin_width = self._options.resolution
        median = F.floor(F.median(F.rint(F.col("remainder") / bin_width))) * bin_width
        medians = partial_residuals.groupBy(*axis.keys).agg(median.alias("median"))
        if not with_sums:
            return medians
        return (
            axis.attach(partial_residuals, medians)
            .groupBy(*axis.keys, "median")
            .agg(F.sum(F.abs(F.col("remainder") - F.col("median"))).alias("distance"))
        )

    def _outcomes(self) -> DataFrame:
        """Return each target's final convergence status and its number of `iterations`."""
        is_final = F.col("converged") | (
            F.col("iterations") == self._options.max_iterations
        )
        return _union_history(self._progress).filter(is_final)

    def _final(self, history: dict[int, DataFrame], lag: int = 0) -> DataFrame:
        """Return each target's totals at its final iteration, or `lag` iterations earlier."""
        target_iterations = self._outcomes().select(
            "target_id", (F.col("iterations") - lag).alias("iterations")
        )
        totals = _union_history(history).join(
            self._per_target(target_iterations), target_iterations.columns, "left_semi"
        )
        return totals.drop("iterations")

    def _centers(self, totals: DataFrame, output_col: str) -> DataFrame:
        medians = group_medians(
            totals.select("target_id", "total"), ["target_id"], "total"
        )
        return self._per_target(
            medians.select("target_id", F.col("median").alias(output_col))
        )

    def samples(self) -> DataFrame:
        total = F.col("total")
        row_center = F.col("rows")
        column_center = F.col("columns")
        return (
            self._names.join(self._final(self._row_history), self._rows.keys, "left")
            .join(
                self._centers(self._final(self._row_history, 1), "rows"),
                "target_id",
                "left",
            )
            .join(
                self._centers(self._final(self._column_history), "columns"),
                "target_id",
                "left",
            )
            .select(
                "target",
                "sample",
                "n_values",
                (total + column_center).alias("value"),
                (total - row_center).alias("sample_effect"),
                (row_center + column_center).alias("grand_effect"),
            )
        )

    def columns(self) -> DataFrame:
        totals = self._final(self._column_history)
        return (
            self._cells.groupBy(*self._columns.keys)
            .agg(
                F.min("probe").alias("first_probe"), F.count("value").alias("n_values")
            )
            .join(totals, self._columns.keys, "left")
            .join(self._centers(totals, "center"), "target_id", "left")
            .join(self._targets, "target_id")
            .select(
                "target",
                "column_no",
                F.col("first_probe").alias("probe"),
                "n_values",
                (F.col("total") - F.col("center")).alias("probe_effect"),
            )
        )

    def cells(self) -> DataFrame:
        row_totals = self._final(self._row_history).withColumnRenamed(
            "total", "row_total"
        )
        cells = self._columns.attach(
            self._cells, self._final(self._column_history), "left"
        )
        fitted = F.when(F.isnotnull("value"), F.col("row_total") + F.col("total"))
        return (
            self._rows.attach(cells, row_totals, "left")
            .join(broadcast_if_small(self._names), self._rows.keys)
            .select(
                "target",
                "sample",
                "column_no",
                "probe",
                fitted.alias("fitted"),
                (F.col("value") - fitted).alias("residual"),
            )
        )

    def targets(self) -> DataFrame:
        sample_counts = self._names.groupBy("target_id", "target").agg(
            F.count("*").alias("n_samples")
        )
        column_sizes = self._columns.sizes.counts
        column_counts = column_sizes.groupBy("target_id").agg(
            F.count("*").alias("n_columns")
        )
        return (
            self._outcomes()
            .join(sample_counts, "target_id")
            .join(column_counts, "target_id")
            .select(
                "target",
                "n_samples",
                "n_columns",
                "iterations",
                "converged",
                "residual_sum",
            )
        )


def _union_history(history: dict[int, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.withColumn("iterations", F.lit(iteration))
        for iteration, df in history.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)

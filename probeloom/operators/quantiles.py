"""Exact medians and quantiles of groups of any size.

Groups that fit in memory are collected into arrays and sorted. Larger groups are never fully sorted
or shuffled: mergeable sketches narrow a bracket (a lower and upper bound) around each requested
rank. Values outside the bracket are only counted, and the few inside it are collected.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeloom.functions.arrays import evenly_spaced_fractions
from probeloom.functions.numeric import interpolate
from probeloom.operators.groups import GroupSizes, compute_group_sizes
from probeloom.operators.joins import null_safe_join, materialize_lookup
from probeloom.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A sketch splits a bracket into _NUM_BUCKETS buckets, with a boundary error under half a bucket.
# The next bracket spans the target bucket plus one on each side, so it shrinks by at least
# _SHRINK_FACTOR.
_NUM_BUCKETS = 1000
_SHRINK_FACTOR = _NUM_BUCKETS // 8


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


@dataclass(frozen=True)
class _InMemoryQuantile:
    """Aggregate expressions that collect a whole group to compute its quantile at `fraction`."""

    value: Column
    fraction: float

    def _sorted(self) -> Column:
        return F.sort_array(F.collect_list(self.value))

    def _offset(self) -> Column:
        return (F.count(self.value) - 1) * self.fraction

    def _at(self, index: Column) -> Column:
        return F.get(self._sorted(), index.cast("int"))

    def quantile(self) -> Column:
        lower_idx = F.floor(self._offset())
        return interpolate(
            self._at(lower_idx), self._at(lower_idx + 1), self._offset() - lower_idx
        )

    def distance_from_median(self) -> Column:
        half_size = (F.count(self.value) / 2).cast("int")
        halves = (
            F.slice(values, 1, half_size)
            for values in (self._sorted(), F.reverse(self._sorted()))
        )
        return _array_sum(F.zip_with(*halves, lambda low, high: high - low))


@dataclass(frozen=True)
class _BracketedQuantile(_InMemoryQuantile):
    """Quantile expressions that collect only the values between the `low` and `high` bounds."""

    low: Column
    high: Column

    def _inside(self) -> Column:
        return F.when((self.value > self.low) & (self.value < self.high), self.value)

    def _sorted(self) -> Column:
        return F.sort_array(F.collect_list(self._inside()))

    def _at(self, index: Column) -> Column:
        index = index - F.count_if(self.value <= self.low)
        bracket_value = F.coalesce(
            F.get(self._sorted(), index.try_cast("int")), F.max(self.high)
        )
        return F.when(index < 0, F.max(self.low)).otherwise(bracket_value)

    def quantile(self) -> Column:
        is_below_bracket = F.count_if(self.value < self.low) > F.floor(self._offset())
        is_above_bracket = F.count_if(self.value <= self.high) <= F.ceil(self._offset())
        return (
            F.when(F.count(self.value) == 0, None)
            .when(
                is_below_bracket | is_above_bracket,
                F.raise_error("a sketch exceeded its error bound"),
            )
            .otherwise(super().quantile())
        )

    def distance_from_median(self) -> Column:
        # Measure values from the lower bound, then add the upper half and subtract the lower half.
        n = F.count(self.value)
        n_low = F.count_if(self.value <= self.low)
        n_high = n - n_low - F.size(self._sorted())
        outside_distance = F.sum(
            F.greatest(self.low - self.value, self.value - self.high, F.lit(0.0))
        )
        signed_offsets = F.transform(
            self._sorted(),
            lambda x, i: F.signum(2 * (n_low + i) + 1 - n) * (x - F.max(self.low)),
        )
        return (
            outside_distance
            + _array_sum(signed_offsets)
            + F.least(n_high, n - n_high) * F.max(self.high - self.low)
        )

    def narrowed(self) -> Column:
        boundaries = F.percentile_approx(
            self._inside(),
            evenly_spaced_fractions(0, _NUM_BUCKETS, _NUM_BUCKETS),
            4 * _NUM_BUCKETS,
        )
        index = self._offset() - F.count_if(self.value <= self.low)
        buckets_per_value = F.try_divide(F.lit(_NUM_BUCKETS), F.count(self._inside()))
        lower_idx = F.least(
            F.floor((index - 2) * buckets_per_value) - 1, F.lit(_NUM_BUCKETS)
        )
        upper_idx = F.greatest(F.ceil((index + 3) * buckets_per_value) + 1, F.lit(0))
        return F.struct(
            F.coalesce(
                F.get(boundaries, lower_idx.try_cast("int")), F.max(self.low)
            ).alias("low"),
            F.coalesce(
                F.get(boundaries, upper_idx.try_cast("int")), F.max(self.high)
            ).alias("high"),
        )


def _aggregate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Iterable[float],
    sizes: GroupSizes | None,
    build_aggs: Callable[[list[_InMemoryQuantile]], Sequence[Column]],
) -> DataFrame:
    sizes = sizes or compute_group_sizes(df, group_cols)
    bracket_fractions = {
        f"_bracket_{i}": fraction for i, fraction in enumerate(fractions)
    }
    n_values = F.count(value_col).alias("n_values")

    def aggregate_in_memory(subset_df: DataFrame) -> DataFrame:
        quantiles = [
            _InMemoryQuantile(F.col(value_col), fraction)
            for fraction in bracket_fractions.values()
        ]
        return (
            subset_df.repartition(sizes.tasks, *group_cols)
            .groupBy(*group_cols)
            .agg(n_values, *build_aggs(quantiles))
        )

    def aggregate_with_brackets(subset_df: DataFrame) -> DataFrame:
        quantiles = [
            _BracketedQuantile(
                F.col(value_col), fraction, F.col(f"{name}.low"), F.col(f"{name}.high")
            )
            for name, fraction in bracket_fractions.items()
        ]

        def join_bounds(
            input_df: DataFrame, bound_exprs: Iterable[Column]
        ) -> DataFrame:
            bounds_df = input_df.groupBy(*group_cols).agg(
                *(
                    expr.alias(name)
                    for expr, name in zip(bound_exprs, bracket_fractions)
                )
            )
            return null_safe_join(subset_df, materialize_lookup(bounds_df), group_cols)

        initial_bounds = F.struct(
            F.min(value_col).alias("low"), F.max(value_col).alias("high")
        )
        bracketed_df = join_bounds(subset_df, [initial_bounds] * len(bracket_fractions))
        max_bracket_size = sizes.largest
        while max_bracket_size > sizes.memory_limit:
            bracketed_df = join_bounds(bracketed_df, (q.narrowed() for q in quantiles))
            max_bracket_size //= _SHRINK_FACTOR
        return bracketed_df.groupBy(*group_cols).agg(n_values, *build_aggs(quantiles))

    source_df = df if sizes.fit_in_memory else materialize(df, sizes.task_rows)
    return sizes.route(
        source_df, sizes.memory_limit, aggregate_in_memory, aggregate_with_brackets
    )


def group_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    *extra_aggs: Column,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Compute `n_values`, the named quantiles (linearly interpolated) and `extra_aggs` per group.

    Null values are skipped; a group that has only nulls gets null quantiles.
    """

    def build_aggs(quantiles: list[_InMemoryQuantile]) -> list[Column]:
        return [
            *(q.quantile().alias(name) for q, name in zip(quantiles, fractions)),
            *extra_aggs,
        ]

    return _aggregate_quantiles(
        df, group_cols, value_col, fractions.values(), sizes, build_aggs
    )


def group_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Compute `n_values`, `median` and the sum of absolute deviations (`distance`) per group."""

    def build_aggs(quantiles: list[_InMemoryQuantile]) -> list[Column]:
        (median,) = quantiles
        return [
            median.quantile().alias("median"),
            median.distance_from_median().alias("distance"),
        ]

    return _aggregate_quantiles(df, group_cols, value_col, [0.5], sizes, build_aggs)


def center_by_group_median(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with each value minus its group's median.

    The input is read three times, so materialize it first.
    """
    sizes = compute_group_sizes(df, [group_col])
    medians = group_medians(
        df.select(group_col, value_col), [group_col], value_col, sizes
    ).select(group_col, "median")
    return (
        df.join(sizes.broadcast(materialize(medians), value_bytes=8), group_col)
        .withColumn(output_col, F.col(value_col) - F.col("median"))
        .drop("median")
    )

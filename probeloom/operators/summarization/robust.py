"""Fit an additive sample-plus-probe model to each target using Huber loss.

Each target is fitted until its loss is provably near the minimum, with no iteration limit.
Small targets are fitted within a task by alternating Newton steps on sample and probe effects.
For large targets, each update is a Spark job, so it fully optimizes one set of effects to greatly
reduce the number of iterations. If sparse matrices slow convergence, the fit falls back to the
conjugate gradient method.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeloom.operators.bundles import apply_to_group_batches, assign_group_batches
from probeloom.operators.groups import compute_group_sizes, sizes_from_counts
from probeloom.operators.joins import broadcast_numeric_table, materialize_lookup
from probeloom.operators.summarization.matrix import (
    LargeMatrices,
    to_log2_readings,
    compute_probe_means,
)
from probeloom.operators.summarization.small_targets import encode, factorize_pairs
from probeloom.schema import Level, resolve_level
from probeloom.sources.scratch import materialize

_SCHEMA = "target string, kind string, member string, n_cells bigint, effect double"
_MEMBER_KEYS = ["target_id", "is_sample", "member"]
_STEP_SCHEMA = (
    "member_id bigint, step double, loss double, pull double, pull_left double"
)

# Allowed optimality gap: a fraction of the current loss plus an absolute tolerance.
_RELATIVE_GAP, _ABSOLUTE_GAP = 9e-4, 9e-7

# A step smaller than twice the reweighted least squares step never increases the loss.
_MAX_STEP_SIZE = 1.8
_MOMENTUM_DELAY = 5

# Stop updating an effect when its gradient falls to this fraction of its initial magnitude or to
# rounding noise, or after this many steps. Any remaining gradient is included in the convergence
# check and reduced in the next update.
_PULL_LEFT = 1e-3
_NOISE_PER_CELL = 1e-15
_STEPS_PER_TURN = 200


def fit_robust_model(
    normalized_df: DataFrame, level: Level | str | None = None, threshold: float = 0.25
) -> DataFrame:
    """Return (target, kind, member, n_cells, effect) for each sample and probe with valid data.

    A sample's effect is its log2 expression, and a target's probe effects have mean 0. The loss is
    quadratic for residuals up to `threshold` and linear beyond it.
    """
    level = resolve_level(normalized_df, level)
    readings = to_log2_readings(normalized_df, level)
    sizes = compute_group_sizes(readings, ["target"])

    def fit_small_targets(small_df: DataFrame) -> DataFrame:
        non_null_df = small_df.filter(F.isnotnull("value"))
        return apply_to_group_batches(
            non_null_df,
            "target",
            lambda batch: _fit_batch(batch, threshold),
            _SCHEMA,
            sizes,
        )

    def fit_large_targets(large_df: DataFrame) -> DataFrame:
        matrices = LargeMatrices.store(
            materialize(compute_probe_means(large_df)), "probe"
        )
        return _fit_distributed(matrices, threshold)

    effects = sizes.route(
        readings, sizes.memory_limit, fit_small_targets, fit_large_targets
    )
    return effects.withColumnRenamed("target", level.column)


def _is_unconverged(loss, grad_norm, n_members, threshold: float):
    """Check whether the optimality gap may exceed the tolerance (Spark columns or NumPy arrays).

    By convexity, the gap is at most the gradient's L1 norm, `grad_norm`, times the largest distance
    from any effect to its optimum. The difference between two effects can change by no more than
    the current and final residuals along a path of cells between them, which the loss bounds.
    """
    max_distance = loss / threshold + (2 * loss * n_members) ** 0.5
    tolerance = _RELATIVE_GAP * loss + _ABSOLUTE_GAP
    return (loss > tolerance) & (grad_norm * max_distance > tolerance)


class _Members:
    """In-memory optimizer state for the sample or probe effects of all targets in a batch."""

    def __init__(self, cells: pa.Table, kind: str, target_ids: np.ndarray):
        self.kind = kind
        self.of_cell = factorize_pairs(target_ids, encode(cells[kind])[0])
        self.n_cells = np.bincount(self.of_cell)
        self.a_cell = np.empty(len(self.n_cells), np.int64)
        self.a_cell[self.of_cell] = np.arange(len(cells))
        self.target = target_ids[self.a_cell]
        self.effects = np.zeros(len(self.n_cells))
        self._previous = self.effects.copy()

    def _move(self, steps: np.ndarray, residuals: np.ndarray) -> None:
        self.effects += steps
        residuals -= steps[self.of_cell]

    def coast(self, residuals: np.ndarray, momentum: np.ndarray) -> None:
        """Apply a momentum step: the change since the last call, scaled per target."""
        steps = momentum[self.target] * (self.effects - self._previous)
        self._previous = self.effects.copy()
        self._move(steps, residuals)

    def pull(self, clipped: np.ndarray) -> np.ndarray:
        return np.abs(np.bincount(self.of_cell, clipped, len(self.effects)))

    def total_pull(self, clipped: np.ndarray) -> np.ndarray:
        return np.bincount(self.target, self.pull(clipped))

    def step(self, residuals: np.ndarray, threshold: float) -> None:
        """Apply one bounded Newton step to the effects and update the residuals in place."""
        weights = threshold / np.maximum(np.abs(residuals), threshold)
        neg_grad = np.bincount(self.of_cell, weights * residuals, len(self.effects))
        curvature = np.maximum(
            np.bincount(self.of_cell, weights == 1, len(self.effects)),
            np.bincount(self.of_cell, weights, len(self.effects)) / _MAX_STEP_SIZE,
        )
        steps = np.divide(
            neg_grad, curvature, out=np.zeros(len(curvature)), where=curvature > 0
        )
        self._move(steps, residuals)

    def table(self, cells: pa.Table, offsets: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "target": cells["target"].take(self.a_cell),
                "kind": pa.repeat(self.kind, len(self.effects)),
                "member": cells[self.kind].take(self.a_cell).cast(pa.string()),
                "n_cells": self.n_cells,
                "effect": self.effects + offsets[self.target],
            }
        )


def _fit_batch(readings: pa.Table, threshold: float) -> pa.Table:
    replicates = readings.group_by(["target", "sample", "probe"], use_threads=False)
    cells = replicates.aggregate([("value", "mean")])
    target_ids, target_names = encode(cells["target"])
    samples = _Members(cells, "sample", target_ids)
    probes = _Members(cells, "probe", target_ids)
    residuals = cells["value_mean"].to_numpy().copy()
    losses, streaks = np.zeros((2, len(target_names)))
    n_members = np.bincount(samples.target) + np.bincount(probes.target)
    while True:
        # Momentum grows while a target's loss decreases, speeding convergence on sparse matrices.
        for members in (probes, samples):
            members.coast(residuals, streaks / (streaks + _MOMENTUM_DELAY))
        for members in (probes, samples):
            members.step(residuals, threshold)
        clipped = np.clip(residuals, -threshold, threshold)
        new_losses = np.bincount(
            target_ids, clipped * (residuals - clipped / 2), len(target_names)
        )
        grad_norm = probes.total_pull(clipped) + samples.total_pull(clipped)
        unconverged = _is_unconverged(new_losses, grad_norm, n_members, threshold)
        streaks = np.where(unconverged & (new_losses < losses), streaks + 1, 0)
        losses = new_losses
        active = unconverged[target_ids]
        if not active.any():
            break
        if active.mean() < 0.75:
            target_ids = target_ids[active]
            residuals = residuals[active]
            samples.of_cell, probes.of_cell = (
                samples.of_cell[active],
                probes.of_cell[active],
            )
    centers = np.bincount(probes.target, probes.effects) / np.bincount(probes.target)
    return pa.concat_tables(
        [samples.table(cells, centers), probes.table(cells, -centers)]
    )


def _compute_optimal_steps(cells: pa.Table, threshold: float) -> pa.Table:
    """Compute the `step` to the optimal effect for each sample or probe.

    Also returns the initial `loss` and the gradient magnitude before (`pull`) and after
    (`pull_left`) the step.
    """
    members = _Members(cells, "member_id", np.zeros(len(cells), np.int64))
    residuals = cells["residual"].to_numpy().copy()
    clipped = np.clip(residuals, -threshold, threshold)
    loss = np.bincount(members.of_cell, clipped * (residuals - clipped / 2))
    grad = initial_grad = members.pull(clipped)
    tolerance = np.maximum(_PULL_LEFT * initial_grad, _NOISE_PER_CELL * members.n_cells)
    for _ in range(_STEPS_PER_TURN):
        unconverged = grad > tolerance
        if not unconverged.any():
            break
        active = unconverged[members.of_cell]
        members.of_cell, residuals = members.of_cell[active], residuals[active]
        members.step(residuals, threshold)
        grad = np.where(
            unconverged, members.pull(np.clip(residuals, -threshold, threshold)), grad
        )
    results = {
        "step": members.effects,
        "loss": loss,
        "pull": initial_grad,
        "pull_left": grad,
    }
    return pa.table({"member_id": cells["member_id"].take(members.a_cell), **results})


class _Side:
    """Sample or probe effects of all large targets, partitioned into batches that fit in memory."""

    def __init__(self, members: DataFrame, is_sample: bool):
        effects = members.filter(F.col("is_sample") == is_sample)
        self._key = "row_id" if is_sample else "probe"
        self._sizes = sizes_from_counts(effects, ["member_id"], "n_cells")
        batches = assign_group_batches(self._sizes, "member_id", self._sizes.tasks)
        self.state = materialize(effects.join(batches, "member_id"))

    def _subtract(self, cells: DataFrame, *labels: str) -> DataFrame:
        effects = self.state.selectExpr(
            "target_id", f"member AS {self._key}", "effect", *labels
        )
        cells = cells.join(
            broadcast_numeric_table(effects, self._sizes.groups),
            ["target_id", self._key],
        )
        return cells.withColumn("value", F.col("value") - F.col("effect")).drop(
            "effect"
        )

    def take_turn(self, cells: DataFrame, other: "_Side", threshold: float) -> None:
        """Optimize these effects with `other` held fixed, using one shuffle of the residuals."""
        steps = (
            self._subtract(other._subtract(cells), "member_id", "bundle")
            .selectExpr("bundle", "member_id", "value AS residual")
            .repartitionById(self._sizes.tasks, "bundle")
            .groupBy("bundle")
            .applyInArrow(
                lambda batch: _compute_optimal_steps(batch, threshold), _STEP_SCHEMA
            )
        )
        effects = self.state.select(*_MEMBER_KEYS, "member_id", "bundle", "effect")
        joined_df = steps.join(
            broadcast_numeric_table(effects, self._sizes.groups), "member_id"
        )
        self.state = materialize(
            joined_df.withColumn("effect", F.col("effect") + F.col("step"))
        )


def _fit_alternating(
    matrices: LargeMatrices, members: DataFrame, threshold: float
) -> tuple[DataFrame, bool]:
    """Fit sample and probe effects by alternating minimization.

    Stops early if an iteration fails to halve the total gradient norm of the unconverged targets.
    Returns (target_id, is_sample, member, effect) and whether all targets have converged.
    """
    if not (matrices.rows.sizes.fit_in_memory and matrices.columns.sizes.fit_in_memory):
        return members.select(*_MEMBER_KEYS, "effect"), False
    samples = _Side(members, True)
    probes = _Side(members, False)
    prev_grad_norm = math.inf
    while True:
        samples.take_turn(matrices.cells, probes, threshold)
        probes.take_turn(matrices.cells, samples, threshold)
        # These metrics describe the fit between the two updates; the second can only improve it.
        metrics = samples.state.selectExpr(
            "target_id", "0D AS loss", "pull_left AS pull"
        ).union(probes.state.select("target_id", "loss", "pull"))
        unconverged = _is_unconverged(
            F.sum("loss"), F.sum("pull"), F.count("*"), threshold
        )
        grad_norms = metrics.groupBy("target_id").agg(
            F.when(unconverged, F.sum("pull")).alias("pull")
        )
        grad_norm = grad_norms.agg(F.sum("pull")).first()[0]
        if grad_norm is None or not grad_norm < prev_grad_norm / 2:
            return (
                samples.state.unionByName(probes.state).select(*_MEMBER_KEYS, "effect"),
                grad_norm is None,
            )
        prev_grad_norm = grad_norm


class _ConjugateGradient:
    """Preconditioned Polak-Ribiere conjugate gradient solver for all large targets at once.

    The state has one row per sample or probe. Each step takes two passes over the cells, which
    are never shuffled as long as the state is small enough to broadcast.
    """

    def __init__(self, matrices: LargeMatrices, threshold: float):
        self._cells = matrices.cells.select("target_id", "row_id", "probe", "value")
        self._n_members = matrices.rows.sizes.groups + matrices.columns.sizes.groups
        self._n_targets = matrices.targets.count()
        self._threshold = threshold

    def run(self, members: DataFrame) -> DataFrame:
        """Optimize (target_id, is_sample, member, effect) to convergence, keeping the schema."""
        initial_cols = dict.fromkeys(("heading", "last_pull", "last_step"), F.lit(0.0))
        state = members.withColumns(initial_cols)
        while True:
            state = materialize(self._slopes(state).join(state, _MEMBER_KEYS))
            betas = materialize(self._turns(state))
            if betas.isEmpty():
                return state.select(*_MEMBER_KEYS, "effect")
            state = materialize(self._advance(state, betas))

    def _residuals(self, state: DataFrame) -> DataFrame:
        """Return cells with their `residual` and the fitted `change` along the search direction."""
        cells = self._cells
        for key, is_sample in (("row_id", True), ("probe", False)):
            effects = state.filter(F.col("is_sample") == is_sample)
            effects = effects.select("target_id", "member", "effect", "heading")
            effects = effects.toDF("target_id", key, f"{key}_effect", f"{key}_heading")
            cells = cells.join(
                broadcast_numeric_table(effects, self._n_members), ["target_id", key]
            )
        return cells.selectExpr(
            "*",
            "value - row_id_effect - probe_effect AS residual",
            "row_id_heading + probe_heading AS change",
        )

    def _weight(self) -> Column:
        abs_residual = F.abs("residual")
        return F.when(
            abs_residual > self._threshold, self._threshold / abs_residual
        ).otherwise(1.0)

    def _curvature(self, squares: Column) -> Column:
        exact_curvature = F.sum(F.when(self._weight() == 1, squares))
        return F.greatest(
            exact_curvature, F.sum(self._weight() * squares) / _MAX_STEP_SIZE
        )

    def _slopes(self, state: DataFrame) -> DataFrame:
        clipped = self._weight() * F.col("residual")
        by_member = _unpivot_by_member(self._residuals(state)).groupBy(*_MEMBER_KEYS)
        return by_member.agg(
            F.sum(clipped).alias("pull"),
            (F.sum(clipped) / self._curvature(F.lit(1.0))).alias("step"),
            F.sum(clipped * (F.col("residual") - clipped / 2) / 2).alias("loss"),
        )

    def _turns(self, state: DataFrame) -> DataFrame:
        """Compute each unconverged target's beta (`share`), which weights its last direction."""
        neg_grad, step = F.col("pull"), F.col("step")
        prev_norm_sq = F.sum(F.col("last_pull") * F.col("last_step"))
        beta = F.try_divide(F.sum((neg_grad - F.col("last_pull")) * step), prev_norm_sq)
        is_descent = (
            beta * F.sum(neg_grad * F.col("heading")) > -F.sum(neg_grad * step) / 2
        )
        unconverged = _is_unconverged(
            F.sum("loss"), F.sum(F.abs(neg_grad)), F.count("*"), self._threshold
        )
        betas = state.groupBy("target_id").agg(
            F.when((beta > 0) & is_descent, beta).otherwise(0.0).alias("share"),
            unconverged.alias("unsettled"),
        )
        return betas.filter("unsettled").drop("unsettled")

    def _advance(self, state: DataFrame, betas: DataFrame) -> DataFrame:
        direction = F.coalesce(
            F.col("step") + F.col("share") * F.col("heading"), F.lit(0.0)
        )
        next_state = state.join(
            broadcast_numeric_table(betas, self._n_targets), "target_id", "left"
        )
        next_state = next_state.withColumn("heading", direction)
        change = F.col("change")
        descent_rate = F.sum(self._weight() * F.col("residual") * change)
        step_size = F.coalesce(
            F.try_divide(descent_rate, self._curvature(change * change)), F.lit(0.0)
        )
        step_sizes = (
            self._residuals(next_state)
            .groupBy("target_id")
            .agg(step_size.alias("stride"))
        )
        return next_state.join(
            broadcast_numeric_table(step_sizes, self._n_targets), "target_id"
        ).selectExpr(
            *_MEMBER_KEYS,
            "effect + stride * heading AS effect",
            "heading",
            "pull AS last_pull",
            "step AS last_step",
        )


def _unpivot_by_member(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        "*", "stack(2, true, row_id, false, probe) AS (is_sample, member)"
    )


def _fit_distributed(matrices: LargeMatrices, threshold: float) -> DataFrame:
    by_member = _unpivot_by_member(matrices.cells).groupBy(*_MEMBER_KEYS)
    initial_effect = F.when(F.col("is_sample"), 0.0).otherwise(F.avg("value"))
    members = by_member.agg(
        F.count("*").alias("n_cells"), initial_effect.alias("effect")
    )
    members = materialize(
        members.withColumn("member_id", F.monotonically_increasing_id())
    )
    effects, converged = _fit_alternating(matrices, members, threshold)
    if not converged:
        # With least squares, one conjugate gradient run solves even a chain-structured matrix.
        effects = _ConjugateGradient(matrices, math.inf).run(effects)
        warm_start = members.drop("effect").join(effects, _MEMBER_KEYS)
        effects, converged = _fit_alternating(matrices, warm_start, threshold)
    if not converged:
        effects = _ConjugateGradient(matrices, threshold).run(effects)

    probes = effects.filter(~F.col("is_sample"))
    centers = materialize_lookup(
        probes.groupBy("target_id").agg(F.avg("effect").alias("center"))
    )
    samples = matrices.names.selectExpr(
        "true AS is_sample", "row_id AS member", "sample"
    )
    return (
        effects.join(members.drop("effect"), _MEMBER_KEYS)
        .join(samples, ["is_sample", "member"], "left")
        .join(centers, "target_id")
        .join(matrices.targets, "target_id")
        .selectExpr(
            "target",
            "if(is_sample, 'sample', 'probe') AS kind",
            "if(is_sample, sample, string(member)) AS member",
            "n_cells",
            "effect + if(is_sample, center, -center) AS effect",
        )
    )

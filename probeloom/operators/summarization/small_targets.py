"""Vectorized median polish for a batch of small targets within a single task.

Cells are stored in one flat array, so ragged matrices need no padding and missing values add no
overhead.
"""

import numpy as np
import pyarrow as pa

from probeloom.operators.summarization.options import PolishOptions


class _GroupedMedians:
    """Compute per-group medians of an array, sorting groups of equal size as one 2-D block."""

    def __init__(self, group_ids: np.ndarray, n_groups: int):
        self.sizes = np.bincount(group_ids, minlength=n_groups)
        order = np.argsort(group_ids, kind="stable")
        offsets = np.cumsum(self.sizes) - self.sizes
        self._blocks = []
        for size in np.unique(self.sizes[self.sizes > 0]):
            groups = np.flatnonzero(self.sizes == size)
            self._blocks.append(
                (groups, order[offsets[groups, None] + np.arange(size)])
            )

    def medians(self, values: np.ndarray) -> np.ndarray:
        """Return the median of each group, or 0 for groups that are empty or filtered out."""
        medians = np.zeros(len(self.sizes))
        for groups, indices in self._blocks:
            block = np.sort(values[indices], axis=1)
            size = indices.shape[1]
            medians[groups] = (block[:, (size - 1) // 2] + block[:, size // 2]) / 2
        return medians

    def keep(self, group_mask: np.ndarray) -> None:
        masked_blocks = (
            (groups, indices, group_mask[groups]) for groups, indices in self._blocks
        )
        self._blocks = [
            (g[mask], idx[mask]) for g, idx, mask in masked_blocks if mask.any()
        ]


class _PolishAxis:
    """Indices and accumulated medians for the rows or columns of all matrices in a batch."""

    def __init__(
        self, group_ids: np.ndarray, target_ids: np.ndarray, valid_mask: np.ndarray
    ):
        self.of_cell = group_ids
        self.a_cell = np.empty(group_ids.max() + 1, np.int64)
        self.a_cell[group_ids] = np.arange(len(group_ids))
        self.target = target_ids[self.a_cell]
        self.totals = np.zeros(len(self.target))
        self._of_value = group_ids[valid_mask]
        self._values = _GroupedMedians(self._of_value, len(self.target))
        self.n_values = self._values.sizes
        self.empty = self.n_values == 0
        self._by_target = _GroupedMedians(
            self.target[~self.empty], target_ids.max() + 1
        )

    def sweep(
        self, residuals: np.ndarray, active_targets: np.ndarray, bin_width: float | None
    ) -> None:
        """Subtract each row or column median from the residuals and add it to the totals."""
        self._values.keep(active_targets[self.target])
        if bin_width:
            medians = (
                np.floor(self._values.medians(np.rint(residuals / bin_width)))
                * bin_width
            )
        else:
            medians = self._values.medians(residuals)
        residuals -= medians[self._of_value]
        self.totals += medians

    def median_totals(self) -> np.ndarray:
        return self._by_target.medians(self.totals[~self.empty])


def _index_runs(*sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run ID and its position within that run of equal keys."""
    is_run_start = np.r_[
        True, np.any([key[1:] != key[:-1] for key in sorted_keys], axis=0)
    ]
    run_ids = np.cumsum(is_run_start) - 1
    return run_ids, np.arange(len(run_ids)) - np.flatnonzero(is_run_start)[run_ids]


def encode(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode a column, returning zero-based codes and the dictionary of values."""
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def factorize_pairs(left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
    """Assign a zero-based code to each distinct pair from two arrays of codes."""
    return encode(
        pa.chunked_array([left_codes * (right_codes.max() + 1) + right_codes])
    )[0]


class InMemoryPolish:
    """Run median polish on a (target, sample, probe, value) table holding each target in full."""

    def __init__(self, readings: pa.Table, options: PolishOptions):
        target_ids, self._target_names = encode(readings["target"])
        sample_ids, self._sample_names = encode(readings["sample"])
        row_ids = factorize_pairs(target_ids, sample_ids)
        probes = readings["probe"].to_numpy()
        values = readings["value"].to_numpy()
        order = np.lexsort((values, probes, row_ids))
        target_ids = target_ids[order]
        row_ids = row_ids[order]
        values = values[order]
        self._sample = sample_ids[order]
        self._probe = probes[order]

        if options.align == "probe":
            self._column_no = _index_runs(row_ids, self._probe)[1]
            align_ids = factorize_pairs(target_ids, encode(readings["probe"])[0][order])
        else:
            self._column_no = _index_runs(row_ids)[1]
            align_ids = target_ids
        self._present = ~np.isnan(values)
        self._rows = _PolishAxis(row_ids, target_ids, self._present)
        self._columns = _PolishAxis(
            factorize_pairs(align_ids, self._column_no), target_ids, self._present
        )
        self._residuals = values[self._present]
        self._polish(target_ids[self._present], options)

    def _polish(self, target_ids: np.ndarray, options: PolishOptions) -> None:
        n_targets = len(self._target_names)
        self._active = np.ones(n_targets, bool)
        self._iterations = np.zeros(n_targets, np.int32)
        self._residual_sums = np.zeros(n_targets)
        self._row_centers = np.zeros(n_targets)
        for _ in range(options.max_iterations):
            self._row_centers[self._active] = self._rows.median_totals()[self._active]
            self._columns.sweep(self._residuals, self._active, options.resolution)
            self._rows.sweep(self._residuals, self._active, options.resolution)
            sums = np.bincount(target_ids, np.abs(self._residuals), n_targets).astype(
                float
            )
            self._iterations += self._active
            self._active &= ~options.has_converged(sums, self._residual_sums)
            self._residual_sums = sums
            if not self._active.any():
                break

    def samples(self) -> pa.Table:
        rows = self._rows
        row_center = self._row_centers[rows.target]
        column_center = self._columns.median_totals()[rows.target]
        all_missing = np.bincount(rows.target, rows.n_values)[rows.target] == 0
        return pa.table(
            {
                "target": self._target_names.take(rows.target),
                "sample": self._sample_names.take(self._sample[rows.a_cell]),
                "n_values": rows.n_values,
                "value": pa.array(rows.totals + column_center, mask=rows.empty),
                "sample_effect": pa.array(rows.totals - row_center, mask=rows.empty),
                "grand_effect": pa.array(row_center + column_center, mask=all_missing),
            }
        )

    def columns(self) -> pa.Table:
        columns = self._columns
        min_probe = self._probe[columns.a_cell]
        np.minimum.at(min_probe, columns.of_cell, self._probe)
        effects = columns.totals - columns.median_totals()[columns.target]
        return pa.table(
            {
                "target": self._target_names.take(columns.target),
                "column_no": self._column_no[columns.a_cell],
                "probe": min_probe,
                "n_values": columns.n_values,
                "probe_effect": pa.array(effects, mask=columns.empty),
            }
        )

    def cells(self) -> pa.Table:
        rows, columns = self._rows, self._columns
        fitted = rows.totals[rows.of_cell] + columns.totals[columns.of_cell]
        residuals = np.zeros(len(fitted))
        residuals[self._present] = self._residuals
        return pa.table(
            {
                "target": self._target_names.take(rows.target[rows.of_cell]),
                "sample": self._sample_names.take(self._sample),
                "column_no": self._column_no,
                "probe": self._probe,
                "fitted": pa.array(fitted, mask=~self._present),
                "residual": pa.array(residuals, mask=~self._present),
            }
        )

    def targets(self) -> pa.Table:
        return pa.table(
            {
                "target": self._target_names,
                "n_samples": np.bincount(self._rows.target),
                "n_columns": np.bincount(self._columns.target),
                "iterations": self._iterations,
                "converged": ~self._active,
                "residual_sum": self._residual_sums,
            }
        )

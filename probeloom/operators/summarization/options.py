"""What a caller can choose about median polish, and the tables that a polish yields."""

from dataclasses import dataclass
from enum import Enum

from probeloom.functions.numeric import ZERO_TOLERANCE

ALIGNMENTS = ("position", "probe")


@dataclass(frozen=True)
class PolishOptions:
    """Limits and layout of a median polish.

    `align` decides which readings share a column. With 'position', a sample's readings are laid
    out left to right by probe and value, so a sample that lacks a probe shifts left. With 'probe',
    the kth smallest reading of a probe meets the kth smallest of the same probe in other samples.

    A `resolution` rounds all values and medians to its multiples, in targets of every size. Those
    too large for one task can then merge histograms instead of shuffling and sorting cells.
    """

    max_iterations: int = 10
    tolerance: float = 0.01
    align: str = "position"
    resolution: float | None = None

    def __post_init__(self) -> None:
        limit = self.max_iterations
        if isinstance(limit, bool) or not isinstance(limit, int) or limit < 1:
            raise ValueError(
                f"max_iterations must be an integer of at least 1, not {limit!r}"
            )
        if not self.tolerance >= 0:
            raise ValueError(f"tolerance must not be negative, not {self.tolerance!r}")
        if self.align not in ALIGNMENTS:
            raise ValueError(f"align must be one of {ALIGNMENTS}, not {self.align!r}")
        if self.resolution is not None and not self.resolution > 0:
            raise ValueError(f"resolution must be positive, not {self.resolution!r}")

    def has_converged(self, residual_sum, previous_sum):
        """The stopping test on sums of absolute residuals, given as columns or NumPy arrays."""
        change = residual_sum - previous_sum
        allowed = self.tolerance * residual_sum
        return (residual_sum < ZERO_TOLERANCE) | (
            (change <= allowed) & (-change <= allowed)
        )


class PolishTable(Enum):
    """The views of a polished matrix, each with its schema."""

    SAMPLES = (
        "target string, sample string, n_values bigint, value double, "
        "sample_effect double, grand_effect double"
    )
    COLUMNS = "target string, column_no bigint, probe bigint, n_values bigint, probe_effect double"
    CELLS = (
        "target string, sample string, column_no bigint, probe bigint, "
        "fitted double, residual double"
    )
    TARGETS = (
        "target string, n_samples bigint, n_columns bigint, iterations int, "
        "converged boolean, residual_sum double"
    )

    def of(self, polished):
        """Build this table from either kind of polish, which offer the same four methods."""
        return getattr(polished, self.name.lower())()

"""Find the mode of an Epanechnikov kernel density estimate on a uniform grid."""

import math

import numpy as np

# Number of grid points, and how far the grid extends beyond the data, in bandwidths.
GRID_POINTS = 16384
GRID_MARGIN = 3

# Half-width of the unit-variance kernel max(0, 5 - u^2), in bandwidths.
KERNEL_RADIUS = math.sqrt(5)

# Silverman's rule of thumb: 0.9 * min(stddev, IQR / 1.34) * n^-0.2.
BANDWIDTH_FACTOR = 0.9
RULE_IQR_DIVISOR = 1.34
RULE_EXPONENT = -0.2

# An approximate search downsamples the grid to about this many points per bandwidth. The kernel's
# curvature then limits the density loss at the mode to 0.25%.
COARSE_POINTS_PER_BANDWIDTH = 8


def build_search_grid(
    low: float, high: float, bandwidth: float, approximate: bool
) -> np.ndarray:
    margin = GRID_MARGIN * bandwidth
    grid, step = np.linspace(low - margin, high + margin, GRID_POINTS, retstep=True)
    stride = int(bandwidth / COARSE_POINTS_PER_BANDWIDTH / step) if approximate else 1
    return grid[:: max(stride, 1)]


def find_density_peak(
    grid: np.ndarray,
    bandwidth: float,
    values: np.ndarray,
    weights: np.ndarray,
    variances: np.ndarray,
) -> float:
    """Return the lowest grid point with maximum density, given weighted values in ascending order.

    An entry may aggregate several values whose kernels cover the same grid points. The kernel is
    quadratic, so their mean and variance give their exact contribution. The whole grid is scored
    with prefix sums, then points within rounding error of the maximum are rescored term by term.
    """
    radius = KERNEL_RADIUS * bandwidth
    starts = np.searchsorted(values, grid - radius, "right")
    ends = np.searchsorted(values, grid + radius, "left")
    origin = values[len(values) // 2]
    scaled_var = variances / bandwidth / bandwidth
    with np.errstate(over="ignore", invalid="ignore"):
        u = (values - origin) / bandwidth
        t = (grid - origin) / bandwidth
        moments = np.pad(
            np.cumsum(weights * [u**0, u, u * u + scaled_var], axis=1), ((0, 0), (1, 0))
        )
        mass, linear, quadratic = moments[:, ends] - moments[:, starts]
        score = (5 - t * t) * mass + 2 * t * linear - quadratic
        error_bound = 1e-12 * ((5 + t * t) * mass + moments[2, ends])
        is_pruned = score + error_bound < np.nanmax(score - error_bound, initial=0)

    def compute_exact_score(index: int) -> float:
        window = slice(starts[index], ends[index])
        distances = (grid[index] - values[window]) / bandwidth
        return np.dot(weights[window], 5 - distances**2 - scaled_var[window])

    candidates = np.flatnonzero((ends > starts) & ~is_pruned)
    if not len(candidates):
        return float(grid[0])
    scores = np.array([compute_exact_score(index) for index in candidates])
    return float(grid[candidates[np.argmax(scores >= scores.max() * (1 - 1e-14))]])


def estimate_histogram_mode(
    values: np.ndarray, counts: np.ndarray, approximate: bool
) -> float:
    """Estimate the mode from distinct values in ascending order and their counts.

    Returns NaN if no positive bandwidth can be computed.
    """
    n = counts.sum()
    if n < 2:
        return math.nan
    offsets = np.array([0.25, 0.75]) * (n - 1)
    cumulative_counts = np.cumsum(counts)
    lower = values[np.searchsorted(cumulative_counts, np.floor(offsets), "right")]
    upper = values[np.searchsorted(cumulative_counts, np.ceil(offsets), "right")]
    q1, q3 = lower + offsets % 1 * (upper - lower)
    stddev = math.sqrt(
        np.dot(counts, (values - np.dot(counts, values) / n) ** 2) / (n - 1)
    )
    bandwidth = (
        BANDWIDTH_FACTOR * min(stddev, (q3 - q1) / RULE_IQR_DIVISOR) * n**RULE_EXPONENT
    )
    if not bandwidth > 0:
        return math.nan
    grid = build_search_grid(values[0], values[-1], bandwidth, approximate)
    return find_density_peak(grid, bandwidth, values, counts, np.zeros(len(values)))

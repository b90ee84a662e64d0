"""PCA of samples without materializing the cluster-by-cluster covariance matrix.

Block Krylov iteration needs only products of the covariance matrix with a few directions. Each
product takes two passes over the tiles; all other state is a table with one row per cluster.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.analysis.vectors import SampleVectors, Tall, orthonormalizer
from probeloom.functions.numeric import ZERO_TOLERANCE
from probeloom.sources.tables import write_table

# More directions per pass mean fewer passes.
_BLOCK_SIZE = 48
_MAX_DIRECTIONS = 3 * _BLOCK_SIZE

# A residual below this fraction of the largest variance is treated as rounding error.
_NOISE_FLOOR = 1e-10


@dataclass(frozen=True)
class PrincipalAxes:
    """Principal axes as unit-length columns of `loadings`, ordered by descending `variances`."""

    variances: np.ndarray
    loadings: Tall


def compute_principal_axes(
    vectors: SampleVectors, n_components: int, tolerance: float | None = None
) -> PrincipalAxes:
    """Return up to `n_components` leading covariance eigenvectors, excluding zero-variance axes.

    Iterates until each axis's residual, relative to its variance, is within `tolerance`. The
    default tightens as the sample count grows, since a single outlier can amplify the error.
    """
    random_exprs = ", ".join(
        f"xxhash64(index, {column}) / 9e18"
        for column in range(_BLOCK_SIZE + n_components)
    )
    initial_rows = vectors.features.selectExpr(
        "index", f"array({random_exprs}) AS values"
    )
    block = Tall(initial_rows, vectors.n_features, _BLOCK_SIZE + n_components)
    if vectors.n_samples < 2:
        return PrincipalAxes(np.empty(0), block.times(np.empty((block.width, 0))))
    tolerance = tolerance or 5e-5 / math.sqrt(vectors.n_samples)
    dof = vectors.n_samples - 1

    # The first half of the columns holds directions; the second, their images under the covariance.
    subspace = None
    while True:
        block_images = vectors.transposed_times(vectors.times(block))
        if subspace is None:
            subspace = block.beside(block_images).stored()
            directions, images = np.hsplit(np.eye(subspace.width), 2)
        else:
            n_old, n_new = subspace.width // 2, block.width
            subspace = subspace.beside(block).beside(block_images).stored()
            selectors = np.hsplit(
                np.eye(subspace.width), [n_old, 2 * n_old, 2 * n_old + n_new]
            )
            directions = np.hstack(selectors[0::2])
            images = np.hstack(selectors[1::2])
        gram = subspace.gram()
        basis = orthonormalizer(directions.T @ gram @ directions)
        eigvals, eigvecs = np.linalg.eigh(
            basis.T @ directions.T @ gram @ images @ basis
        )
        top_indices = np.argsort(-eigvals)[:_MAX_DIRECTIONS]
        eigvals = eigvals[top_indices]
        coeffs = basis @ eigvecs[:, top_indices]
        directions = directions @ coeffs
        images = images @ coeffs

        residual_coeffs = (images - directions * eigvals)[
            :, : _BLOCK_SIZE + n_components
        ]
        residual_gram = subspace.times(residual_coeffs).gram()
        residual_norms = np.sqrt(np.diag(residual_gram))[:n_components]
        if (
            residual_norms
            <= tolerance * eigvals[:n_components] + _NOISE_FLOOR * eigvals[0]
        ).all():
            n_axes = min(
                n_components, np.count_nonzero(eigvals / dof >= ZERO_TOLERANCE)
            )
            return PrincipalAxes(
                eigvals[:n_axes] / dof, subspace.times(directions[:, :n_axes]).stored()
            )
        residual_eigvals, coeffs = np.linalg.eigh(residual_gram)
        above_noise = residual_eigvals > max(
            1e-14 * residual_eigvals[-1], (_NOISE_FLOOR * eigvals[0] / 2) ** 2
        )
        block = subspace.times(residual_coeffs @ coeffs[:, above_noise]).stored()
        subspace = subspace.times(np.hstack([directions, images]))


def compute_principal_components(
    expression: DataFrame, model_path: str, n_components: int = 3
) -> DataFrame:
    """Return (sample, component, explained_variance, score); write cluster means and loadings."""
    vectors = SampleVectors.build(expression)
    axes = compute_principal_axes(vectors, n_components)

    def explode_components(
        metadata: DataFrame, matrix: Tall, value_col: str
    ) -> DataFrame:
        exploded = metadata.join(matrix.rows, "index").select(
            "*", F.posexplode("values")
        )
        return exploded.withColumn("component", F.col("pos") + 1).withColumnRenamed(
            "col", value_col
        )

    model = explode_components(vectors.features, axes.loadings, "loading")
    write_table(
        model.select("component", "transcript_cluster", "mean", "loading"), model_path
    )
    variance = F.lit(axes.variances.tolist()).cast("array<double>")[F.col("pos")]
    scores = explode_components(vectors.samples, vectors.times(axes.loadings), "score")
    return scores.select(
        "sample", "component", variance.alias("explained_variance"), "score"
    )

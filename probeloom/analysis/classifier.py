"""L2-regularized logistic regression that classifies samples as case or control by expression.

Each pass over the matrix computes gradients for several random groups of training samples. Newton's
method then finds the best linear combination of these and earlier search directions, using only
their dot products with each sample. This takes far fewer passes than plain gradient descent.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.analysis.vectors import SampleVectors, Tall, orthonormalizer
from probeloom.operators.joins import broadcast_if_small

_N_GRADIENT_GROUPS = 48
_MAX_DIRECTIONS = 4 * _N_GRADIENT_GROUPS

# Training stops once every predicted probability is provably this close to the optimal model's.
_PROBABILITY_TOLERANCE = 0.005

# Newton's method stops at the first step whose predicted loss reduction is below this threshold.
_LOSS_TOLERANCE = 1e-9


def get_training_labels(sample_sheet: DataFrame) -> DataFrame:
    """Return (sample, label) for `is_reference` samples that are a case (1) or a control (0)."""
    training_samples = sample_sheet.filter(
        F.col("is_reference") & F.col("diagnosis").isin("case", "control")
    )
    return training_samples.select(
        "sample", (F.col("diagnosis") == "case").cast("double").alias("label")
    )


def fit_classifier(
    expression: DataFrame, labels: DataFrame, penalty: float = 0.05
) -> DataFrame:
    """The model as a table of (transcript_cluster, mean, weight, intercept).

    It minimizes the mean log loss plus `penalty` times the sum of squared weights, on unscaled
    vectors. Weights and intercept are null unless both labels occur among the measured arrays.
    """
    vectors = SampleVectors.build(expression)
    samples = vectors.samples.join(broadcast_if_small(labels), "sample", "left")
    n_labels, n_training, max_norm = samples.agg(
        F.count_distinct("label"), F.count("label"), F.sqrt(F.max("squares"))
    ).first()
    model = vectors.features.withColumn("weight", F.lit(None).cast("double"))
    intercept = None
    if n_labels == 2:
        targets_expr = f"array(coalesce(label, 0D), if(label IS NULL, 0D, 1D / {n_training})) AS values"
        targets = Tall(samples.selectExpr("index", targets_expr), vectors.n_samples, 2)
        # The penalty bounds the weight error by the gradient, and the margin error by twice that.
        gradient_tolerance = _PROBABILITY_TOLERANCE * 4 * penalty / max(max_norm, 1)
        weights, intercept = _minimize_loss(
            vectors, targets, penalty, gradient_tolerance
        )
        model = model.join(weights.rows, "index").withColumn(
            "weight", F.col("values")[0]
        )
    model = model.withColumn("intercept", F.lit(intercept).cast("double"))
    return model.select("transcript_cluster", "mean", "weight", "intercept")


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _minimize_loss(
    vectors: SampleVectors, targets: Tall, penalty: float, gradient_tolerance: float
) -> tuple[Tall, float]:
    """Return the weights, as the first column of the search direction matrix, and the intercept.

    `sample_state` holds each sample's label, loss weight and dot product with each direction.
    """
    zeros = vectors.features.selectExpr("index", "array(0D) AS values")
    directions = Tall(zeros, vectors.n_features, 1)
    intercept = 0.0
    best_loss = np.inf
    sample_state = targets.times(np.eye(2, 3))
    rng = np.random.default_rng(0)
    while True:
        gradients = vectors.transposed_times(
            _residuals_by_group(sample_state, intercept, rng.random())
        )
        n_previous = directions.width
        directions = directions.beside(gradients).stored()
        gram = directions.gram()
        gradient = np.r_[
            2 * penalty, np.zeros(n_previous - 1), np.ones(_N_GRADIENT_GROUPS)
        ]
        if n_previous > 1 and gradient @ gram @ gradient <= gradient_tolerance**2:
            return directions, intercept
        sample_state = sample_state.beside(vectors.times(gradients)).stored()
        coeffs, new_intercept, loss = _optimize_in_subspace(
            sample_state, gram, intercept, penalty
        )
        # The subspace contains the gradient, so only rounding error can stop the loss decreasing.
        if not loss < best_loss:
            return directions, intercept
        intercept, best_loss = new_intercept, loss

        newest_first = np.roll(np.eye(len(coeffs)), _N_GRADIENT_GROUPS, axis=1)
        projection = np.column_stack([coeffs, newest_first[:, :_MAX_DIRECTIONS]])
        directions = directions.times(projection)
        sample_state = _project_products(sample_state, projection)


def _residuals_by_group(sample_state: Tall, intercept: float, stride: float) -> Tall:
    def compute_residuals(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
        labels, loss_weights, margins = rows[:, :3].T
        group_ids = (indices * stride % 1 * _N_GRADIENT_GROUPS).astype(int)
        return (
            np.eye(_N_GRADIENT_GROUPS)[group_ids]
            * (loss_weights * (_sigmoid(margins + intercept) - labels))[:, None]
        )

    return sample_state.map(compute_residuals, _N_GRADIENT_GROUPS)


def _project_products(sample_state: Tall, projection: np.ndarray) -> Tall:
    return sample_state.map(
        lambda rows, _: np.c_[rows[:, :2], rows[:, 2:] @ projection],
        2 + projection.shape[1],
    )


def _optimize_in_subspace(
    sample_state: Tall, gram: np.ndarray, intercept: float, penalty: float
) -> tuple[np.ndarray, float, float]:
    """Return the optimal coefficients, intercept and loss, starting from the first direction."""
    basis = orthonormalizer(gram)
    params = np.r_[intercept, basis.T @ gram[:, 0]]
    ridge = np.r_[0, np.full(len(params) - 1, 2 * penalty)]

    def evaluate(theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def compute_loss_terms(rows: np.ndarray) -> np.ndarray:
            design = np.column_stack([np.ones(len(rows)), rows[:, 2:] @ basis])
            labels = rows[:, 0]
            loss_weights = rows[:, 1]
            margins = design @ theta
            loss = loss_weights @ (np.logaddexp(0, margins) - labels * margins)
            hessian = (
                design.T
                * (loss_weights * _sigmoid(margins) * _sigmoid(-margins))
                @ design
            )
            return np.r_[
                loss,
                loss_weights * (_sigmoid(margins) - labels) @ design,
                hessian.ravel(),
            ]

        (loss,), gradient, hessian = np.split(
            sample_state.total(compute_loss_terms), [1, 1 + len(theta)]
        )
        gradient, hessian = gradient + ridge * theta, hessian.reshape(
            len(theta), -1
        ) + np.diag(ridge)
        return loss + ridge @ theta**2 / 2, gradient, np.linalg.solve(hessian, gradient)

    loss, gradient, step = evaluate(params)
    while gradient @ step > _LOSS_TOLERANCE:
        if (trial := evaluate(params - step))[0] <= loss:
            params, (loss, gradient, step) = params - step, trial
        else:
            step = step / 2
    return basis @ (params - step)[1:], float((params - step)[0]), loss


def score_arrays(expression: DataFrame, stored_model: DataFrame) -> DataFrame:
    """Return (sample, case_probability) for every sample, ignoring missing and unknown clusters."""
    intercept = stored_model.agg(F.max("intercept")).scalar()
    weighted_sum = F.sum((F.col("value") - F.col("mean")) * F.col("weight"))
    margin = intercept + F.coalesce("evidence", F.lit(0.0))
    return (
        expression.join(broadcast_if_small(stored_model), "transcript_cluster", "left")
        .groupBy("sample")
        .agg(weighted_sum.alias("evidence"))
        .select("sample", (1 / (1 + F.exp(-margin))).alias("case_probability"))
    )

"""Group samples with similar expression using k-means on their principal components.

With m components and k groups, the optimal clustering of the projections costs at most 1 + k/m
times that of the full vectors (Cohen et al. 2015). Centroids and distances use the full vectors.
"""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.analysis.components import compute_principal_axes
from probeloom.analysis.vectors import SampleVectors
from probeloom.operators.joins import broadcast_if_small, materialize_lookup
from probeloom.session import map_concurrently
from probeloom.sources.scratch import materialize
from probeloom.sources.tables import write_table

_COMPONENTS_PER_GROUP = 8
_INIT_STEPS = 3

# No limit is needed: each iteration lowers the cost and the number of clusterings is finite.
_MAX_ITERATIONS = 2**31 - 1


def _fit_best_clustering(points: DataFrame, n_groups: int, n_runs: int) -> DataFrame:
    """Run k-means with several seeds and add the best run's contiguous, zero-based `group_no`."""

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_groups, seed=seed, initSteps=_INIT_STEPS, maxIter=_MAX_ITERATIONS
        )
        return kmeans.fit(points)

    models = map_concurrently(points.sparkSession, fit_kmeans, range(n_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    non_empty_groups = [
        i for i, size in enumerate(best_model.summary.clusterSizes) if size
    ]
    group_no = F.array_position(F.lit(non_empty_groups), F.col("prediction")) - 1
    return best_model.transform(points).withColumn("group_no", group_no.cast("int"))


def group_arrays(
    expression: DataFrame, centers_path: str, n_groups: int = 4, n_runs: int = 6
) -> DataFrame:
    """Return (sample, n_values, group_no, squared_distance) and write each group's centroid.

    There are fewer than `n_groups` groups only if there are fewer distinct vectors. A centroid is
    stored as its `offset` from the `mean` of each transcript cluster observed in the group.
    """
    vectors = SampleVectors.build(expression)
    axes = compute_principal_axes(
        vectors, _COMPONENTS_PER_GROUP * n_groups, tolerance=0.3
    )
    if len(axes.variances):
        scores = vectors.times(axes.loadings).rows.withColumn(
            "features", array_to_vector("values")
        )
        assignments = _fit_best_clustering(scores, n_groups, n_runs).select(
            "index", "group_no"
        )
    else:
        assignments = vectors.samples.select("index", F.lit(0).alias("group_no"))
    members = materialize(vectors.samples.join(assignments, "index"))

    cells = vectors.cells.join(broadcast_if_small(members), "sample")
    key_cols = ["group_no", "transcript_cluster"]
    centers = (
        cells.groupBy(*key_cols)
        .agg(F.sum("value").alias("total"))
        .join(materialize_lookup(members.groupBy("group_no").count()), "group_no")
        .join(vectors.features, "transcript_cluster")
        .selectExpr(*key_cols, "mean", "total / count AS offset")
    )
    centers = write_table(centers, centers_path)
    offset = F.col("offset")
    squared_norms = centers.groupBy("group_no").agg(F.sum(offset**2).alias("of_center"))
    missing_sum_squares = F.greatest(F.col("of_center") - F.sum(offset**2), F.lit(0.0))
    return (
        cells.join(broadcast_if_small(centers), key_cols)
        .join(materialize_lookup(squared_norms), "group_no")
        .groupBy("sample", "n_values", "group_no", "of_center")
        .agg(
            (F.sum((F.col("value") - offset) ** 2) + missing_sum_squares).alias(
                "squared_distance"
            )
        )
        .drop("of_center")
    )

"""Batch effect correction for expression data."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeloom.operators.joins import materialize_lookup
from probeloom.operators.samples import with_sample_metadata
from probeloom.sources.scratch import materialize

_CLUSTER = "transcript_cluster"

# Non-categorical model terms. Categorical terms are named "<covariate>=<category>".
_CONSTANT, _RESPONSE = "constant", "response"

# Weight of between-batch variation when estimating covariate effects. It is small enough to matter
# only for covariates that never vary within a batch, which would otherwise be removed with it.
_BETWEEN_BATCH_WEIGHT = 1e-6

_MIN_VARIANCE = 1e-12
_SCALE_TOLERANCE = 1e-12


def center_batches(expression: DataFrame, sample_sheet: DataFrame) -> DataFrame:
    """Center each batch on the cluster mean. Single-value and unknown batches are unchanged."""
    values = materialize(with_sample_metadata(expression, sample_sheet, "batch"))
    cluster_means = values.groupBy(_CLUSTER).agg(F.avg("value").alias("cluster_mean"))
    offsets = (
        values.groupBy(_CLUSTER, "batch")
        .agg(F.avg("value").alias("batch_mean"), F.count("*").alias("n"))
        .where("n > 1")
        .join(cluster_means, _CLUSTER)
        .select(
            _CLUSTER,
            "batch",
            (F.col("batch_mean") - F.col("cluster_mean")).alias("offset"),
        )
    )
    adjusted = F.col("value") - F.coalesce("offset", F.lit(0.0))
    return values.join(offsets, [_CLUSTER, "batch"], "left").select(
        _CLUSTER, "sample", "batch", adjusted.alias("adjusted_value")
    )


@dataclass(frozen=True)
class BatchCorrection:
    """The `adjusted` values, and the `effects` per cluster and batch that were removed."""

    adjusted: DataFrame
    effects: DataFrame


def shrink_batch_effects(
    expression: DataFrame,
    sample_sheet: DataFrame,
    covariates: Sequence[str] = ("tissue", "diagnosis"),
) -> BatchCorrection:
    """Apply empirical Bayes batch correction (Johnson, Li and Rabinovic 2007).

    Each cluster's values are standardized after regressing out the covariates, whose effects are
    preserved. A batch's per-cluster `location` and `scale` are then shrunk towards its priors
    across all clusters, which stabilizes the estimates for batches with few samples.

    Values without a batch, and clusters with no within-batch variance, are left unchanged.
    """
    values = materialize(
        with_sample_metadata(expression, sample_sheet, "batch", *covariates)
    )
    categories = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in covariates
    ]
    models = materialize_lookup(
        _fit_clusters(values.where(F.isnotnull("batch")), categories)
    )
    slopes = (
        F.coalesce(F.col("slopes")[category], F.lit(0.0)) for category in categories
    )
    expected = sum(slopes, F.col("baseline"))
    standardized = (
        values.join(models, _CLUSTER, "left")
        .withColumn("expected", expected)
        .withColumn("score", (F.col("value") - F.col("expected")) / F.col("deviation"))
    )
    effects = materialize(
        _estimate_posterior_effects(standardized.dropna(subset=["batch", "score"]))
    )
    corrected = (
        (F.col("score") - F.col("location")) / F.col("scale") * F.col("deviation")
    )
    adjusted = standardized.join(effects, [_CLUSTER, "batch"], "left").select(
        _CLUSTER,
        "sample",
        "batch",
        "value",
        F.coalesce(corrected + F.col("expected"), "value").alias("adjusted_value"),
    )
    return BatchCorrection(adjusted, effects)


def _fit_clusters(values: DataFrame, categories: Sequence[Column]) -> DataFrame:
    """Fit least squares with one intercept per batch, without one-hot batch or category columns.

    Centering within batches eliminates the intercepts and requires only cross-product sums over
    all values and over the batch totals. This leaves one linear system per cluster, whose unknowns
    are the category coefficients.
    """
    one = F.lit(1.0)
    entries = [(F.lit(_CONSTANT), one), *((name, one) for name in categories)]
    entries.append((F.lit(_RESPONSE), F.col("value")))
    terms = F.array(
        *(F.struct(name.alias("term"), x.alias("x")) for name, x in entries)
    )
    non_null_terms = F.filter(terms, lambda entry: entry["term"].isNotNull())
    observations = values.select(
        _CLUSTER, "batch", non_null_terms.alias("terms"), one.alias("n")
    )
    batch_totals = (
        observations.select(_CLUSTER, "batch", F.inline("terms"))
        .groupBy(_CLUSTER, "batch", "term")
        .agg(F.sum("x").alias("x"))
        .groupBy(_CLUSTER, "batch")
        .agg(
            F.collect_list(F.struct("term", "x")).alias("terms"),
            F.max(F.when(F.col("term") == _CONSTANT, F.col("x"))).alias("n"),
        )
    )
    return (
        observations.withColumn("of_batches", F.lit(0))
        .union(batch_totals.withColumn("of_batches", F.lit(1)))
        .withColumn("left", F.explode("terms"))
        .withColumn("right", F.explode("terms"))
        .groupBy(_CLUSTER, "of_batches", "left.term", "right.term")
        .agg(F.sum(F.col("left.x") * F.col("right.x") / F.col("n")), F.count("*"))
        .toDF(_CLUSTER, "of_batches", "row", "column", "sum", "count")
        .groupBy(_CLUSTER)
        .applyInArrow(
            _solve_normal_equations,
            f"{_CLUSTER} string, slopes map<string, double>, baseline double, deviation double",
        )
    )


def _solve_normal_equations(products: pa.Table) -> pa.Table:
    categories = sorted(set(products["row"].to_pylist()) - {_CONSTANT, _RESPONSE})
    terms = pa.array([_CONSTANT, *categories, _RESPONSE])
    rows, columns = (
        pc.index_in(products[axis], terms).to_numpy() for axis in ("row", "column")
    )
    sums, counts = np.zeros((2, 2, len(terms), len(terms)))
    indices = products["of_batches"].to_numpy(), rows, columns
    sums[indices], counts[indices] = (
        products["sum"].to_numpy(),
        products["count"].to_numpy(),
    )
    (raw, between), (n_values, n_batches) = sums, counts[:, 0, 0]

    means, within = raw[0] / n_values, raw - between
    scatter = within + _BETWEEN_BATCH_WEIGHT * (between - np.outer(raw[0], means))
    slopes = (
        np.linalg.pinv(scatter[1:-1, 1:-1], rcond=1e-10, hermitian=True)
        @ scatter[1:-1, -1]
    )
    contrast = np.r_[0, -slopes, 1]
    variance = (
        contrast @ within @ contrast / (n_values - n_batches)
        if n_values > n_batches
        else 0
    )
    return pa.table(
        {
            _CLUSTER: products[_CLUSTER][:1],
            "slopes": pa.array(
                [[*zip(categories, slopes)]], pa.map_(pa.string(), pa.float64())
            ),
            "baseline": [means @ contrast],
            "deviation": pa.array(
                [variance**0.5 if variance > _MIN_VARIANCE else None], "double"
            ),
        }
    )


def _estimate_posterior_effects(standardized: DataFrame) -> DataFrame:
    """Estimate posterior location and scale, using per-batch method-of-moments priors."""
    observed = standardized.groupBy(_CLUSTER, "batch").agg(
        F.count("*").alias("n"),
        F.avg("score").alias("mean"),
        F.var_samp("score").alias("variance"),
    )
    priors = observed.groupBy("batch").agg(
        F.avg("mean").alias("usual_mean"),
        F.var_samp("mean").alias("mean_spread"),
        F.avg("variance").alias("usual_variance"),
        F.var_samp("variance").alias("variance_spread"),
    )
    posterior_udf = F.pandas_udf(_solve_posterior, "location double, scale double")
    stats = F.struct(*observed.columns[2:], *priors.columns[1:])
    return (
        observed.join(priors, "batch")
        .withColumn("effect", posterior_udf(stats))
        .select(_CLUSTER, "batch", "effect.location", "effect.scale")
    )


def _solve_posterior(figures: pd.DataFrame) -> pd.DataFrame:
    """Iteratively solve the two posterior equations under normal and inverse gamma priors."""
    n, mean, variance, prior_mean, var_of_means, prior_variance, var_of_variances = (
        figures.fillna(0.0).to_numpy(float).T
    )
    prior_variance = np.where(prior_variance > _MIN_VARIANCE, prior_variance, 1.0)
    # Weight of one observation relative to the scale prior; 0 if that prior has zero variance.
    weight = var_of_variances / (var_of_variances + prior_variance**2) / 2
    location = mean
    scale = prior_variance
    prev_scale = 0.0
    while (np.abs(scale - prev_scale) > _SCALE_TOLERANCE * scale).any():
        location = (n * var_of_means * mean + scale * prior_mean) / (
            n * var_of_means + scale
        )
        sum_squares = (n - 1) * variance + n * (mean - location) ** 2
        scale, prev_scale = (prior_variance + weight * sum_squares) / (
            1 + weight * n
        ), scale
    return pd.DataFrame({"location": location, "scale": np.sqrt(scale)})

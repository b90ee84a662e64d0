"""Analyses of current expression: the latest released numeric value per cluster and sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.analysis.batches import center_batches, shrink_batch_effects
from probeloom.analysis.classifier import (
    fit_classifier,
    score_arrays,
    get_training_labels,
)
from probeloom.analysis.clustering import group_arrays
from probeloom.analysis.coexpression import find_modules
from probeloom.analysis.components import compute_principal_components
from probeloom.analysis.differential import compare_diagnoses, select_most_variable
from probeloom.analysis.neighbors import find_nearest_neighbors
from probeloom.operators.expression import get_current_expression
from probeloom.sources.scratch import materialize, scratch_path
from probeloom.sources.tables import load_table, write_table


def _load_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_expression(load_table(spark, data_dir, "expression_archive"))


def _load_sample_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sample_sheet")


def differential_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test of cases against controls for every cluster, with FDR control."""
    return compare_diagnoses(
        _load_expression(spark, data_dir), _load_sample_sheet(spark, data_dir)
    )


def top_variable_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 clusters with the most variable expression in each tissue."""
    return select_most_variable(
        _load_expression(spark, data_dir), _load_sample_sheet(spark, data_dir)
    )


def remove_batch_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center each processing batch's expression on the cluster mean."""
    return center_batches(
        _load_expression(spark, data_dir), _load_sample_sheet(spark, data_dir)
    )


def empirical_bayes_batch_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove shrinkage-estimated batch effects, preserving tissue and diagnosis differences."""
    return shrink_batch_effects(
        _load_expression(spark, data_dir), _load_sample_sheet(spark, data_dir)
    ).adjusted


def nearest_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each array's three nearest neighbors to detect replicates, sample swaps and outliers."""
    return find_nearest_neighbors(_load_expression(spark, data_dir))


def expression_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all arrays onto the top three principal components and store the components."""
    return compute_principal_components(
        _load_expression(spark, data_dir), scratch_path(spark, "components")
    )


def cluster_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster arrays into four groups by expression and store the centroids."""
    return group_arrays(
        _load_expression(spark, data_dir), scratch_path(spark, "centers")
    )


def diagnosis_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled `is_reference` arrays, store the model, and score every array."""
    expression = materialize(_load_expression(spark, data_dir))
    labels = get_training_labels(_load_sample_sheet(spark, data_dir))
    model = write_table(
        fit_classifier(expression, labels), scratch_path(spark, "classifier")
    )
    scores = score_arrays(expression, model).join(labels, "sample", "left")
    return scores.select(
        "sample", F.isnotnull("label").alias("trained_on"), "case_probability"
    )


def coexpression_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coexpression modules: connected components of strongly correlated clusters."""
    return find_modules(_load_expression(spark, data_dir))

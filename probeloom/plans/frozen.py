"""Fit a frozen model on a cohort and apply it to each later array independently.

Normalization and median polish make every result depend on all arrays, so one new array changes
them all. With a frozen model, existing results stay valid and only the new batch is processed.
"""

from pyspark.sql import DataFrame

from probeloom.operators.normalization.frozen import (
    fit_reference_distribution,
    normalize_to_reference,
)
from probeloom.operators.summarization.frozen import (
    fit_probe_effects,
    summarize_with_effects,
)
from probeloom.schema import upper_case_headers
from probeloom.sources.scratch import materialize, scratch_scope
from probeloom.sources.tables import (
    content_digest,
    read_table,
    require_absent,
    run_stage,
    table_path,
    write_table,
)

_DISTRIBUTION_TABLE = "distribution"
_PROBE_EFFECTS_TABLE = "probe_effects"


def freezing_job(corrected_df: DataFrame, model_folder: str) -> None:
    """Fit and save the reference distribution and probe effects, reusing completed tables.

    Fails if the folder contains a model fitted on different arrays.
    """
    spark = corrected_df.sparkSession
    fingerprint = {"arrays": content_digest(corrected_df)}

    def write_distribution(path: str) -> None:
        write_table(fit_reference_distribution(corrected_df), path)

    distribution_path = table_path(model_folder, _DISTRIBUTION_TABLE)
    distribution_df = run_stage(
        spark, distribution_path, write_distribution, fingerprint
    )

    def write_effects(path: str) -> None:
        write_table(
            fit_probe_effects(normalize_to_reference(corrected_df, distribution_df)),
            path,
        )

    run_stage(
        spark,
        table_path(model_folder, _PROBE_EFFECTS_TABLE),
        write_effects,
        fingerprint,
    )


def frozen_expression_job(
    corrected_df: DataFrame, model_folder: str, output_path: str
) -> DataFrame:
    """Normalize and summarize corrected arrays using only a saved model; return the output."""
    spark = corrected_df.sparkSession
    require_absent(spark, output_path)
    distribution_df = read_table(spark, table_path(model_folder, _DISTRIBUTION_TABLE))
    effects_df = read_table(spark, table_path(model_folder, _PROBE_EFFECTS_TABLE))
    with scratch_scope(spark):
        normalized_df = materialize(
            normalize_to_reference(corrected_df, distribution_df)
        )
        expression_df = summarize_with_effects(normalized_df, effects_df)
        return write_table(upper_case_headers(expression_df), output_path)

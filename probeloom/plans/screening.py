"""Filter out duplicate and outlier arrays so that results are based only on valid arrays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.functions.numeric import ZERO_TOLERANCE
from probeloom.operators.joins import broadcast_if_small, materialize_lookup
from probeloom.operators.normalization.exact import quantile_normalize
from probeloom.operators.quantiles import QUARTILES, group_quantiles
from probeloom.plans import normalization, summarization
from probeloom.quality.corrected import find_duplicate_arrays
from probeloom.quality.targets import score_residuals
from probeloom.schema import upper_case_headers
from probeloom.sources.scratch import materialize
from probeloom.sources.storage import Location
from probeloom.sources.tables import run_stage, table_path, write_table

# Tukey's fence lies this many interquartile ranges above the upper quartile.
_IQR_MULTIPLIER = 1.5


def screen_arrays(corrected_df: DataFrame) -> DataFrame:
    """Return (sample, status, residual_spread), with status 'duplicate', 'outlier' or 'kept'.

    Arrays with identical rows are deduplicated, keeping the first sample by name. The remaining
    arrays are normalized and median-polished once. An array is an outlier if its residual spread
    exceeds Tukey's upper fence, or if it has no residuals.
    """
    duplicates_df = find_duplicate_arrays(corrected_df).filter("sample != first_sample")
    duplicates_df = materialize_lookup(
        duplicates_df.select("sample", F.lit(True).alias("is_copy"))
    )
    normalized_df = materialize(
        quantile_normalize(corrected_df.join(duplicates_df, "sample", "left_anti"))
    )
    spreads_df = score_residuals(normalized_df)
    spread = F.col("residual_spread")
    single_group_df = spreads_df.select(spread, F.lit(True).alias("all"))
    quartiles_df = group_quantiles(
        single_group_df, ["all"], "residual_spread", QUARTILES
    )
    fence = quartiles_df.select(
        F.col("q3") + _IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    ).scalar()
    status = F.when(F.col("is_copy"), "duplicate").when(
        spread <= fence + ZERO_TOLERANCE, "kept"
    )
    return (
        corrected_df.select("sample")
        .distinct()
        .join(duplicates_df, "sample", "left")
        .join(spreads_df, "sample", "left")
        .select("sample", status.otherwise("outlier").alias("status"), spread)
    )


def screened_expression_job(
    spark: SparkSession, input_path: str, work_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Screen corrected arrays and preprocess those that pass; return (report, expression)."""
    corrected_df = normalization.read_corrected(spark, input_path)
    fingerprint = {"input": Location(spark, input_path).describe(), "screened": True}

    def run_screening(path: str) -> None:
        write_table(screen_arrays(corrected_df), path)

    report_df = run_stage(
        spark, table_path(work_folder, "screening"), run_screening, fingerprint
    )
    normalized_path = f"{work_folder}/{normalization.DEFAULT_OUTPUT}"

    def run_normalization(path: str) -> None:
        valid_samples_df = broadcast_if_small(
            report_df.filter("status = 'kept'").select("sample")
        )
        valid_df = corrected_df.join(valid_samples_df, "sample", "left_semi")
        write_table(upper_case_headers(quantile_normalize(valid_df)), path)

    def run_polish(path: str) -> None:
        summarization.summarization_job(spark, normalized_path, path)

    run_stage(spark, normalized_path, run_normalization, fingerprint)
    return report_df, run_stage(
        spark, f"{work_folder}/{summarization.DEFAULT_OUTPUT}", run_polish, fingerprint
    )

"""Differential expression between sample groups, and the most variable clusters within groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probeloom.functions.student import two_sided_p_value
from probeloom.operators.groups import compute_group_sizes
from probeloom.operators.ordering import with_position, with_running_minima
from probeloom.operators.samples import with_sample_metadata
from probeloom.sources.scratch import materialize

_MIN_P_VALUE = 1e-300
_VARIANCE_DIGITS = 10


def flush_to_zero(p_value: Column) -> Column:
    """Replace p-values too small to be numerically reliable with zero."""
    return F.when(p_value < _MIN_P_VALUE, 0.0).otherwise(p_value)


def adjust_p_values(test_results: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg `q_value` for each `p_value`. Expects a materialized input."""
    group_sizes = compute_group_sizes(test_results, [])
    ranked = with_position(test_results, [], ["p_value"], group_sizes)
    scaled = F.col("p_value") * F.col("group_size") / F.col("position")
    adjusted = with_running_minima(
        ranked, [], [F.desc("position")], {"q_value": scaled}, group_sizes
    )
    return adjusted.select(*test_results.columns, "q_value")


def compare_diagnoses(expression: DataFrame, sample_sheet: DataFrame) -> DataFrame:
    """Run Welch's t-test of cases against controls for every cluster where it is defined."""
    agg_exprs = []
    for group in ("case", "control"):
        values = F.when(F.col("diagnosis") == group, F.col("value"))
        agg_exprs += [
            F.count(values).alias(f"n_{group}"),
            F.avg(values).alias(f"mean_{group}"),
            F.try_divide(F.var_samp(values), F.count(values)).alias(f"error_{group}"),
            (F.max(values) > F.min(values)).alias(f"varies_{group}"),
        ]
    case_se_sq = F.col("error_case")
    control_se_sq = F.col("error_control")
    log2_fold_change = F.col("mean_case") - F.col("mean_control")
    t = log2_fold_change / F.sqrt(case_se_sq + control_se_sq)
    case_fraction = case_se_sq / (case_se_sq + control_se_sq)
    dof = 1 / (
        case_fraction**2 / (F.col("n_case") - 1)
        + (1 - case_fraction) ** 2 / (F.col("n_control") - 1)
    )
    test_results = (
        with_sample_metadata(expression, sample_sheet, "diagnosis")
        .groupBy("transcript_cluster")
        .agg(*agg_exprs)
        .filter("n_case > 1 and n_control > 1 and (varies_case or varies_control)")
        .select(
            "transcript_cluster",
            "n_case",
            "n_control",
            log2_fold_change.alias("log2_fold_change"),
            t.alias("t_statistic"),
            flush_to_zero(two_sided_p_value(t, dof)).alias("p_value"),
        )
    )
    return adjust_p_values(materialize(test_results))


def select_most_variable(
    expression: DataFrame, sample_sheet: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each tissue's highest-variance clusters. Spark takes a per-task top N before sorting."""
    # Round so that floating-point summation error does not break ties between equal variances.
    sort_keys = [F.round("variance", _VARIANCE_DIGITS).desc(), "transcript_cluster"]
    rank = F.row_number().over(Window.partitionBy("tissue").orderBy(*sort_keys))
    return (
        with_sample_metadata(expression, sample_sheet, "tissue")
        .filter(F.isnotnull("tissue"))
        .groupBy("tissue", "transcript_cluster")
        .agg(
            F.count("*").alias("n_samples"),
            F.avg("value").alias("mean_value"),
            F.var_samp("value").alias("variance"),
        )
        .filter("n_samples > 1")
        .withColumn("variance_rank", rank)
        .filter(F.col("variance_rank") <= top_n)
        .select(
            "tissue",
            "variance_rank",
            "transcript_cluster",
            "n_samples",
            "mean_value",
            "variance",
        )
    )

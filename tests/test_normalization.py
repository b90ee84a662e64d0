import numpy as np
import pytest
from pyspark.sql import functions as F

from probeloom import HeaderError, quantile_normalize
from probeloom.operators.normalization.frozen import (
    fit_reference_distribution,
    normalize_to_reference,
)
from probeloom.operators.normalization.ranks import compute_rank_means
from probeloom.plans.normalization import normalization_job, study_normalization_job
from probeloom.queries.normalization import (
    approx_array_quantiles,
    approx_quantile_normalize,
)
from probeloom.sources.tables import load_table
from tests.support import get_query_plan, query_as_pandas, to_pandas

SCHEMA = "sample string, probe long, transcript_cluster string, intensity_value double"
FINITE_ROWS = "FROM corrected_transcripts WHERE isfinite(intensity_value)"

# The textbook example of quantile normalization. The second array contains a tie.
TEXTBOOK_INTENSITIES = [[5, 2, 3, 4], [4, 1, 4, 2], [3, 4, 6, 8]]


def arrays(spark, intensities):
    rows = [
        (f"s{sample_index}", probe, "T", float(value))
        for sample_index, values in enumerate(intensities)
        for probe, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def collect_normalized_values(normalized_df):
    return [row[-1] for row in normalized_df.orderBy("sample", "probe").collect()]


@pytest.mark.parametrize(
    "ties, second_array",
    [
        ("first", [4.67, 2, 5.67, 3]),
        ("dense", [4.67, 2, 4.67, 3]),
        ("average", [5.17, 2, 5.17, 3]),
    ],
)
def test_textbook_example(spark, ties, second_array):
    expected = [5.67, 2, 3, 4.67, *second_array, 2, 3, 4.67, 5.67]
    normalized_df = quantile_normalize(arrays(spark, TEXTBOOK_INTENSITIES), ties)
    assert collect_normalized_values(normalized_df) == pytest.approx(
        expected, abs=0.005
    )


def test_ties_can_be_broken_by_arrival_order(spark):
    df = arrays(
        spark, [[2, 5, 4, 3, 3], [4, 14, 8, 8, 9], [4, 4, 6, 5, 3], [5, 7, 9, 8, 5]]
    )
    with_arrival_df = df.withColumn(
        "arrival", F.expr("if(sample = 's3', -probe, probe)")
    )
    normalized = np.reshape(
        collect_normalized_values(
            quantile_normalize(with_arrival_df, tie_break=["arrival"])
        ),
        (4, 5),
    )
    assert normalized.tolist() == [
        [3.5, 8.5, 6.5, 5.0, 5.5],
        [3.5, 8.5, 5.0, 5.5, 6.5],
        [5.0, 5.5, 8.5, 6.5, 3.5],
        [5.0, 5.5, 8.5, 6.5, 3.5],
    ]


def test_random_arrays_match_numpy_reference(spark, either_plan):
    matrix = np.random.default_rng(1).uniform(0, 100, (5, 90))
    expected = np.sort(matrix).mean(axis=0)[matrix.argsort().argsort()]
    assert collect_normalized_values(
        quantile_normalize(arrays(spark, matrix))
    ) == pytest.approx(expected.ravel())


def test_unknown_tie_method_is_rejected(spark):
    with pytest.raises(ValueError, match="ties"):
        quantile_normalize(arrays(spark, TEXTBOOK_INTENSITIES), "last")


def test_rank_means_use_broadcast_join(spark, small_dir):
    plan = get_query_plan(
        quantile_normalize(load_table(spark, small_dir, "corrected_probesets"))
    )
    assert (
        "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "Python" not in plan
    )


def test_ties_spanning_rank_blocks_contribute_to_every_rank(spark, either_plan):
    intensities = [[1] * 255 + [2] * 2 + [3] * 343, [4] * 600, list(range(600))]
    means_pdf = to_pandas(compute_rank_means(arrays(spark, intensities))).sort_values(
        "rank_no"
    )
    assert means_pdf.rank_no.tolist() == list(range(1, 601))
    np.testing.assert_allclose(means_pdf.mean_intensity, np.mean(intensities, axis=0))


def test_rank_means_avoid_shuffle_by_rank(spark):
    plan = get_query_plan(compute_rank_means(arrays(spark, TEXTBOOK_INTENSITIES)))
    assert plan.count("Exchange") == 3 and "hashpartitioning(rank_no" not in plan


def test_job_infers_level_case_insensitively_and_never_overwrites(spark, tmp_path):
    both_levels_df = arrays(spark, TEXTBOOK_INTENSITIES).withColumn(
        "probeset", F.lit("P")
    )
    both_levels_df.toDF(
        "Sample", "PROBE", "Transcript_Cluster", "intensity_value", "ProbeSet"
    ).write.parquet(f"{tmp_path}/in")
    normalization_job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    columns = spark.read.parquet(f"{tmp_path}/out").columns
    assert columns == [
        "SAMPLE",
        "PROBE",
        "TRANSCRIPT_CLUSTER",
        "NORMALIZED_INTENSITY_VALUE",
    ]
    with pytest.raises(FileExistsError):
        normalization_job(spark, f"{tmp_path}/in", f"{tmp_path}/out")


@pytest.mark.parametrize(
    "column", ["sample", "probe", "transcript_cluster", "intensity_value"]
)
def test_missing_column_fails_fast(spark, column):
    with pytest.raises(HeaderError, match=column):
        quantile_normalize(arrays(spark, TEXTBOOK_INTENSITIES).drop(column))


def test_output_is_partitioned_by_study(spark, tmp_path):
    sample_sheet_df = spark.createDataFrame(
        [("s0", "x"), ("s1", "y"), ("s2", "y")], ["sample", "study"]
    )
    study_normalization_job(
        arrays(spark, TEXTBOOK_INTENSITIES), sample_sheet_df, f"{tmp_path}/out"
    )
    assert (
        collect_normalized_values(spark.read.parquet(f"{tmp_path}/out/study_folder=x"))
        == TEXTBOOK_INTENSITIES[0]
    )


def test_frozen_distribution_interpolates_short_arrays(spark):
    reference_df = fit_reference_distribution(arrays(spark, [[0, 1, 8], [10, 20], [2]]))
    assert dict(reference_df.collect()) == pytest.approx({0: 4, 1: 6, 2: 10})
    normalized_df = normalize_to_reference(
        arrays(spark, [[9, 7, 5, 3, 1], [42]]), reference_df
    )
    assert collect_normalized_values(normalized_df) == pytest.approx(
        [10, 8, 6, 5, 4, 6]
    )


def test_frozen_normalization_returns_nulls_for_empty_reference(spark):
    reference_df = fit_reference_distribution(arrays(spark, []))
    assert collect_normalized_values(
        normalize_to_reference(arrays(spark, [[1, 2]]), reference_df)
    ) == [None, None]


def test_approximate_percentiles_stay_within_rank_error_bound(spark, data_dir):
    actual_pdf = to_pandas(approx_array_quantiles(spark, data_dir)).sort_values(
        "percent"
    )
    values_by_sample = (
        query_as_pandas(data_dir, FINITE_ROWS).groupby("sample").intensity_value
    )
    assert len(actual_pdf) == 99 * values_by_sample.ngroups
    for sample, sample_pdf in actual_pdf.groupby("sample"):
        values = np.sort(values_by_sample.get_group(sample))
        min_rank = np.searchsorted(values, sample_pdf.intensity, "left") + 1
        max_rank = np.searchsorted(values, sample_pdf.intensity, "right")
        target_rank = len(values) * sample_pdf.percent / 100
        tolerance = 0.001 * len(values) + 1
        assert (
            (min_rank <= max_rank)
            & (min_rank <= target_rank + tolerance)
            & (max_rank >= target_rank - tolerance)
        ).all()
        assert (
            sample_pdf.intensity.is_monotonic_increasing
            and (sample_pdf.n_values == len(values)).all()
        )


def test_approximate_normalization_stays_within_rank_error_bound(spark, data_dir):
    actual_pdf = to_pandas(approx_quantile_normalize(spark, data_dir)).sort_values(
        "intensity_value"
    )
    values_by_sample = (
        query_as_pandas(data_dir, FINITE_ROWS).groupby("sample").intensity_value
    )
    sorted_by_sample = {sample: np.sort(values) for sample, values in values_by_sample}

    def compute_mean_quantiles(probabilities):
        quantiles = (
            np.quantile(v, probabilities.clip(0, 1), method="inverted_cdf")
            for v in sorted_by_sample.values()
        )
        return sum(quantiles) / len(sorted_by_sample)

    assert set(actual_pdf["sample"]) == set(sorted_by_sample)
    for sample, sample_pdf in actual_pdf.groupby("sample"):
        values, normalized = (
            sorted_by_sample[sample],
            sample_pdf.normalized_intensity_value.to_numpy(),
        )
        cdf_lower, cdf_upper = (
            np.searchsorted(values, values, side) / len(values)
            for side in ("left", "right")
        )
        assert (sample_pdf.intensity_value == values).all()
        assert (normalized >= compute_mean_quantiles(cdf_lower - 0.003) - 1e-9).all()
        assert (normalized <= compute_mean_quantiles(cdf_upper + 0.003) + 1e-9).all()
        assert (np.diff(normalized) >= 0).all() and (
            np.diff(normalized)[np.diff(values) == 0] == 0
        ).all()

import gzip
import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from probeloom import Chip, background_correct, build_annotation
from probeloom.operators.background.correction import remove_background
from probeloom.operators.background.density import estimate_histogram_mode
from probeloom.operators.background.estimation import estimate_background
from probeloom.operators.background.likelihood import fit_background
from probeloom.operators.joins import materialize_lookup
from probeloom.plans.correction import TextFormat, correct_to_text, correction_job
from probeloom.queries.background import (
    approx_background_parameters,
    background_model_likelihood_fit,
)
from probeloom.queries.sql import statement
from probeloom.settings import MAX_MEMORY_ROWS
from probeloom.sources.tables import load_table
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    get_query_plan,
    override_spark_conf,
    query_as_pandas,
)


def simulate_intensities(seed, n=3000, mu=100, sigma=10, alpha=0.01):
    rng = np.random.default_rng(seed)
    return rng.normal(mu, sigma, n) + rng.exponential(1 / alpha, n)


def scans(spark, **arrays):
    rows = [
        (path, probe, float(x))
        for path, values in arrays.items()
        for probe, x in enumerate(values)
    ]
    return spark.createDataFrame(rows, "cel_path string, probe long, intensity double")


def build_reference_kde(values):
    """Return the search grid and a naive, unnormalized KDE function, or None if undefined."""
    if len(values) < 2:
        return None
    q1, q3 = np.quantile(values, [0.25, 0.75])
    bandwidth = (
        0.9 * min(np.std(values, ddof=1), (q3 - q1) / 1.34) * len(values) ** -0.2
    )
    distinct, counts = np.unique(values, return_counts=True)
    grid = np.linspace(
        values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 16384
    )

    def kernel_sum(points):
        return sum(
            n * np.maximum(0, 5 - ((points - x) / bandwidth) ** 2)
            for x, n in zip(distinct, counts)
        )

    return (grid, kernel_sum) if bandwidth > 0 else None


@hypothesis_settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-50, 300) | st.sampled_from([65535, -(10**12)]), max_size=40)
)
def test_mode_maximizes_kernel_density(numbers):
    values = np.array(numbers, float)
    mode = estimate_histogram_mode(
        *np.unique(values, return_counts=True), approximate=False
    )
    if kde := build_reference_kde(values):
        grid, kernel_sum = kde
        nearest_point = grid[np.abs(grid - mode).argmin()]
        assert abs(nearest_point - mode) < 1e-9 * (grid[1] - grid[0])
        assert kernel_sum(nearest_point) >= kernel_sum(grid).max() * (1 - 1e-12)
    else:
        assert math.isnan(mode)


def test_mode_tie_resolves_to_lower_value():
    assert (
        estimate_histogram_mode(np.array([10.0, 90.0]), np.array([500, 500]), False)
        < 11
    )


def test_parameters_scale_with_intensities(spark):
    readings_df = scans(
        spark, dim=simulate_intensities(1), bright=4 * simulate_intensities(1)
    )
    bright, dim = estimate_background(readings_df).orderBy("cel_path").collect()
    assert bright[2:] == pytest.approx(
        (4 * dim.peak, 4 * dim.mu, 4 * dim.sigma, dim.alpha / 4)
    )


def test_distributed_estimates_match_in_memory_estimates(spark):
    mostly_constant = np.r_[np.full(4000, 20.0), simulate_intensities(4, 600)]
    readings_df = scans(
        spark,
        long=simulate_intensities(2),
        short=simulate_intensities(3).round(-1),
        flat=mostly_constant,
    )
    with override_spark_conf(spark, {MAX_MEMORY_ROWS.key: 500}):
        distributed_df = estimate_background(readings_df)
    assert_same_rows(distributed_df, estimate_background(readings_df))


def check_approximate_parameters(row, values):
    def check_mode(mode, subset):
        if kde := build_reference_kde(subset):
            grid, kernel_sum = kde
            assert kernel_sum(mode) >= 0.99 * kernel_sum(grid).max()
        else:
            assert mode is None

    peak, mu = (NAN if param is None else param for param in (row.peak, row.mu))
    noise = values[values < mu] - mu
    assert row.n_values == len(values)
    check_mode(row.peak, values)
    check_mode(row.mu, values[values < peak])
    if row.alpha is not None:
        check_mode(1 / row.alpha, values[values > mu] - mu)
    sigma = math.sqrt(2 * noise @ noise / (len(noise) - 1)) if len(noise) > 1 else None
    assert row.sigma == pytest.approx(sigma)


def load_finite_intensities(data_dir, annotation_sql):
    readings_sql = statement("readings")
    readings_pdf = query_as_pandas(
        data_dir,
        f"FROM ({readings_sql}) JOIN ({annotation_sql}) USING (probe) WHERE isfinite(intensity)",
    )
    return {
        path: values.to_numpy()
        for path, values in readings_pdf.groupby("cel_path").intensity
    }


def test_approximate_modes_have_near_maximum_density(spark, data_dir):
    arrays = load_finite_intensities(data_dir, statement("transcript_annotation"))
    rows = approx_background_parameters(spark, data_dir).collect()
    assert sorted(row.cel_path for row in rows) == sorted(arrays)
    for row in rows:
        check_approximate_parameters(row, arrays[row.cel_path])


def test_approximate_modes_of_large_arrays_have_near_maximum_density(spark):
    with override_spark_conf(spark, {MAX_MEMORY_ROWS.key: 500}):
        row = estimate_background(
            scans(spark, long=simulate_intensities(5)), approximate=True
        ).first()
    assert row.alpha is not None
    check_approximate_parameters(row, simulate_intensities(5))


def test_corrected_values_are_positive_and_strictly_increasing(spark):
    readings_df = scans(
        spark, known=[-1e6, *range(-200, 600, 5), NAN, INF], unknown=[50]
    )
    parameters_df = spark.createDataFrame(
        [dict(cel_path="known", mu=100.0, sigma=10.0, alpha=0.01)]
    )
    corrected_df = remove_background(readings_df, parameters_df)
    values = [
        row.intensity_value
        for row in corrected_df.orderBy("cel_path", "probe").collect()
    ]
    assert (
        values[0] > 0 and (np.diff(values[:-3]) > 0).all() and values[-3:] == [None] * 3
    )
    assert "Python" not in get_query_plan(corrected_df)


def test_estimation_and_correction_share_one_shuffle(spark, small_dir):
    annotation = materialize_lookup(build_annotation(Chip.load(spark, small_dir), "ps"))
    corrected_df = background_correct(
        load_table(spark, small_dir, "raw_intensities"), annotation
    )
    corrected_df.collect()
    final_plan = get_query_plan(corrected_df).partition("Initial Plan")[0]
    assert final_plan.count("+- Exchange") == 1 and "ReusedExchange" in final_plan


def mean_log_likelihood(values, mu, sigma, alpha):
    def normal_log_cdf(z):
        if z > -30:
            return math.log(math.erfc(-z / math.sqrt(2)) / 2)
        return (
            -z * z / 2
            - math.log(-z * math.sqrt(2 * math.pi))
            + math.log1p(3 / z**4 - 1 / z**2)
        )

    distinct, counts = np.unique(values, return_counts=True)
    log_cdfs = [normal_log_cdf(z) for z in (distinct - mu) / sigma - alpha * sigma]
    log_densities = (
        math.log(alpha) + alpha * (mu - distinct) + (alpha * sigma) ** 2 / 2 + log_cdfs
    )
    return np.average(log_densities, weights=counts)


def search_max_log_likelihood(values):
    """Return the best mean log-likelihood of the noise-only, signal-only and pattern search fits."""

    def objective(point):
        sigma, signal_mean = np.exp(point[1:])
        return mean_log_likelihood(values, point[0] * scale, sigma, 1 / signal_mean)

    scale = np.median(values) - values.min() + 1
    point = np.array(
        [np.quantile(values, 0.1) / scale, math.log(scale), math.log(values.std())]
    )
    directions = np.vstack([np.zeros(3), np.eye(3), -np.eye(3)])
    for step in np.repeat(0.5 ** np.arange(1, 9), 5):
        point = max(point + step * directions, key=objective)
    noise_log_likelihood = -math.log(values.std() * math.sqrt(2 * math.pi * math.e))
    return max(
        objective(point),
        noise_log_likelihood,
        -math.log(values.mean() - values.min()) - 1,
    )


def check_likelihood_fits(rows, arrays):
    assert {row.cel_path: row.n_values for row in rows} == {
        k: len(v) for k, v in arrays.items()
    }
    for path, _, *parameters, log_likelihood in rows:
        if len(set(arrays[path])) < 10:
            assert [*parameters, log_likelihood] == [None] * 4
        else:
            assert log_likelihood == pytest.approx(
                mean_log_likelihood(arrays[path], *parameters)
            )
            assert log_likelihood >= search_max_log_likelihood(arrays[path]) - 1e-4


def test_likelihood_fit_is_no_worse_than_reference_search(spark, data_dir):
    arrays = load_finite_intensities(
        data_dir, "SELECT DISTINCT fid AS probe FROM pmfeature"
    )
    check_likelihood_fits(
        background_model_likelihood_fit(spark, data_dir).collect(), arrays
    )


def test_likelihood_fit_recovers_parameters_and_handles_boundary_cases(spark):
    arrays = dict(
        both=simulate_intensities(6, 20_000),
        signal=simulate_intensities(7, sigma=0),
        skewed=-simulate_intensities(8),
    )
    rows = fit_background(scans(spark, **arrays)).orderBy("cel_path").collect()
    assert rows[0][2:5] == pytest.approx((100, 10, 0.01), rel=0.05)
    check_likelihood_fits(rows, arrays)


@pytest.mark.parametrize("level, output_format", [("gene", "text"), ("tc", "zip")])
def test_job_fails_fast_on_invalid_level_or_format(
    spark, tmp_path, level, output_format
):
    with pytest.raises(ValueError, match="gene|zip"):
        correction_job(
            spark, "nowhere", f"{tmp_path}/out", "nowhere", level, output_format
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("text_format, opener", [("text", open), ("gzip", gzip.open)])
def test_text_output_is_unquoted_with_header_and_na_for_nulls(
    spark, tmp_path, text_format, opener
):
    raw_df = scans(spark, **{'/x/#a "b", c.CEL': [5], "/y/d.CEL": [6]})
    annotation = spark.createDataFrame([(0, " P ")], "probe long, probeset string")
    correct_to_text(
        raw_df, annotation, f"{tmp_path}/new/folder", TextFormat(text_format)
    )
    contents = []
    for part_path in tmp_path.glob("new/folder/*/part-*"):
        with opener(part_path, "rt") as part_file:
            contents.append(part_file.read())
    header = "sample\tprobe\tprobeset\tintensity_value\n"
    assert sorted(contents) == [
        f'{header}#a "b", c.CEL\t0\t P \tNA\n',
        f"{header}d.CEL\t0\t P \tNA\n",
    ]

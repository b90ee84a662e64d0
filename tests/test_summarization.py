from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from probeloom import (
    HeaderError,
    Level,
    PolishOptions,
    PolishTable,
    median_polish,
    summarize,
)
from probeloom.operators.summarization import robust
from probeloom.operators.summarization.large_targets import DistributedPolish
from probeloom.operators.summarization.matrix import to_log2_readings
from probeloom.operators.summarization.polish import polish_readings
from probeloom.operators.summarization.robust import fit_robust_model
from probeloom.plans.summarization import summarization_job
from probeloom.queries.sql import statement
from probeloom.queries.summarization import approx_summarize, robust_probe_model
from probeloom.settings import MAX_MEMORY_ROWS
from probeloom.sources.tables import load_table
from tests.support import (
    INF,
    assert_same_rows,
    get_query_plan,
    override_spark_conf,
    query_as_pandas,
    query_as_arrow,
    to_pandas,
)

# A classic two-way table for median polish: deaths in sport parachuting, by experience and year.
DEATHS = np.array([[14, 15, 14], [7, 4, 7], [8, 2, 10], [15, 9, 10], [0, 2, 0]], float)


def matrix(spark, values, target_col="probeset"):
    rows = [("T", f"s{row}", col, float(x)) for (row, col), x in np.ndenumerate(values)]
    return spark.createDataFrame(rows, [target_col, "sample", "probe", "value"])


def column(df, name, order_by="sample"):
    return [row[name] for row in df.orderBy(order_by).collect()]


def test_known_decomposition(spark):
    readings_df = matrix(spark, DEATHS, "target")
    samples_df = polish_readings(readings_df, PolishTable.SAMPLES)
    assert column(samples_df, "value") == [14, 7, 8, 12, 0]
    assert column(samples_df, "grand_effect") == [8] * 5
    probe_effects_df = polish_readings(readings_df, PolishTable.COLUMNS)
    assert column(probe_effects_df, "probe_effect", "probe") == [0, -3, 0]
    assert tuple(polish_readings(readings_df, PolishTable.TARGETS).first()) == (
        "T",
        5,
        3,
        3,
        True,
        19,
    )


def test_known_log2_expression(spark):
    expected = pytest.approx([3.807355, 2.786918, 2.979563, 3.886453], abs=1e-6)
    assert column(summarize(matrix(spark, DEATHS[:4])), "value") == expected


def test_known_first_iteration_with_an_infinite_row(spark):
    with np.errstate(divide="ignore"):
        readings_df = matrix(spark, np.log2(DEATHS), "target")
    samples_df = polish_readings(
        readings_df, PolishTable.SAMPLES, PolishOptions(max_iterations=1)
    )
    assert column(samples_df, "value") == pytest.approx(
        [3.807355, 2.807355, 3, 3.906891, -INF]
    )


def test_single_probe_summary_equals_log2_intensity(spark):
    assert column(summarize(matrix(spark, [[2], [8], [0]])), "value") == [1, 3, None]


def test_doubling_intensities_adds_one_to_log2_expression(spark):
    values = np.random.default_rng(2).uniform(1, 500, (7, 6))
    baseline, doubled = (
        column(summarize(matrix(spark, k * values)), "value") for k in (1, 2)
    )
    assert doubled == pytest.approx(np.add(baseline, 1))


@pytest.mark.parametrize("align, max_iterations", [("position", 10), ("probe", 2)])
def test_distributed_polish_matches_in_memory_polish(
    spark, awkward_dir, align, max_iterations
):
    readings_df = to_log2_readings(
        load_table(spark, awkward_dir, "normalized_probes"), Level("tc")
    )
    options = PolishOptions(max_iterations, align=align)
    with override_spark_conf(
        spark, {MAX_MEMORY_ROWS.key: 40 if align == "probe" else 100}
    ):
        distributed = DistributedPolish(readings_df, options)
    for table in PolishTable:
        assert_same_rows(
            table.of(distributed), polish_readings(readings_df, table, options)
        )


def test_large_and_small_targets_are_summarized_in_one_run(spark, medium_dir):
    with override_spark_conf(spark, {MAX_MEMORY_ROWS.key: 2000}):
        expression_df = summarize(load_table(spark, medium_dir, "normalized_probes"))
    assert "Union" in get_query_plan(expression_df)
    assert_same_rows(
        expression_df, query_as_arrow(medium_dir, statement("summarize_transcript"))
    )


def test_small_targets_use_one_shuffle_and_column_pruning(spark, small_dir):
    plan = get_query_plan(summarize(load_table(spark, small_dir, "normalized_probes")))
    assert plan.count("Exchange") == 1 and "probeset" not in plan


def test_binned_medians_approximate_exact_polish(spark, medium_dir):
    in_memory_result = approx_summarize(spark, medium_dir).toArrow()
    with override_spark_conf(spark, {MAX_MEMORY_ROWS.key: 800}):
        assert_same_rows(approx_summarize(spark, medium_dir), in_memory_result)
    approximate = in_memory_result.to_pandas()
    exact = query_as_pandas(medium_dir, statement("summarize_transcript"))
    merged = approximate.merge(
        exact, on=["transcript_cluster", "sample"], validate="1:1"
    )
    assert (
        len(merged) == len(exact)
        and (merged.value_x.isna() == (merged.n_values == 0)).all()
    )
    assert 1e-6 < (merged.value_x - merged.value_y).abs().max() < 0.05


@pytest.mark.parametrize(
    "options",
    [{"max_iterations": invalid} for invalid in (0, -1, 2.0, "3", True)]
    + [{"tolerance": -0.1}, {"align": "left"}, {"resolution": 0}],
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        PolishOptions(**options)


def test_unknown_level_is_rejected(spark):
    with pytest.raises(HeaderError):
        summarize(matrix(spark, DEATHS, "gene"))
    with pytest.raises(ValueError, match="gene"):
        median_polish(matrix(spark, DEATHS), PolishTable.CELLS, level="gene")


def test_job_hints_do_not_change_results(spark, tmp_path):
    input_df = matrix(spark, DEATHS, "ProbeSet").withColumn(
        "Transcript_Cluster", F.lit("C")
    )
    input_df.write.parquet(input_path := f"{tmp_path}/in")
    baseline_df = summarization_job(spark, input_path, f"{tmp_path}/plain")
    hinted_df = summarization_job(
        spark, input_path, f"{tmp_path}/hinted", n_samples=5, partitions=3
    )
    headers = spark.read.parquet(f"{tmp_path}/plain").columns
    assert headers == ["TRANSCRIPT_CLUSTER", "SAMPLE", "VALUE"]
    assert_same_rows(baseline_df, hinted_df)
    with pytest.raises(FileExistsError):
        summarization_job(spark, input_path, f"{tmp_path}/plain")
    with pytest.raises(ValueError, match="s4"):
        summarization_job(spark, input_path, f"{tmp_path}/strict", allow_gaps=False)


def huber_loss(residuals):
    magnitude = np.abs(residuals)
    return np.where(
        magnitude <= 0.25, magnitude**2 / 2, 0.25 * (magnitude - 0.125)
    ).sum()


def compute_min_huber_loss(cells):
    """Return the minimum Huber loss, running IRLS on the full design matrix well past convergence."""
    design = pd.get_dummies(cells[["sample", "probe"]]).to_numpy(float)
    residuals = np.zeros(len(cells))
    for _ in range(60):
        weighted = design.T * (0.25 / np.maximum(np.abs(residuals), 0.25))
        normal_matrix = weighted @ design + 1e-9 * np.eye(design.shape[1])
        residuals = cells.x.to_numpy() - design @ np.linalg.solve(
            normal_matrix, weighted @ cells.x
        )
    return huber_loss(residuals)


def check_robust_model(model_df, data_dir):
    cells = query_as_pandas(
        data_dir,
        """SELECT transcript_cluster, sample, probe::VARCHAR AS probe, avg(log2(v)) AS x
           FROM (SELECT *, normalized_intensity_value AS v FROM normalized_probes)
           WHERE isfinite(v) AND v > 0 GROUP BY ALL""",
    )
    effect_groups = (
        to_pandas(model_df).set_index("member").groupby(["transcript_cluster", "kind"])
    )
    assert effect_groups.ngroups == 2 * cells.transcript_cluster.nunique()
    for cluster, cluster_cells in cells.groupby("transcript_cluster"):
        samples, probes = (
            effect_groups.get_group((cluster, kind)) for kind in ("sample", "probe")
        )
        residuals = (
            cluster_cells.x
            - cluster_cells["sample"].map(samples.effect)
            - cluster_cells.probe.map(probes.effect)
        )
        assert (
            huber_loss(residuals)
            <= 1.001 * compute_min_huber_loss(cluster_cells) + 1e-6
        )
        assert abs(probes.effect.mean()) < 1e-6
        assert (
            samples.n_cells.to_dict()
            == cluster_cells["sample"].value_counts().to_dict()
        )
        assert probes.n_cells.to_dict() == cluster_cells.probe.value_counts().to_dict()


def test_robust_model_minimizes_huber_loss(spark, data_dir):
    check_robust_model(robust_probe_model(spark, data_dir), data_dir)


@pytest.mark.parametrize(
    "length, limit", [(120, 1000), (6, 10)], ids=["in a task", "distributed"]
)
def test_robust_model_fits_bidiagonal_matrix_exactly(spark, length, limit):
    log2_values = np.random.default_rng(3).normal(8, 3, (length, 2))
    cells = {
        (f"s{row}", row + offset): value
        for (row, offset), value in np.ndenumerate(log2_values)
    }
    rows = [("T", *cell, float(2**value)) for cell, value in cells.items()]
    normalized_df = spark.createDataFrame(
        rows, ["probeset", "sample", "probe", "value"]
    )
    with override_spark_conf(spark, {MAX_MEMORY_ROWS.key: limit}):
        model_df = fit_robust_model(normalized_df)
    effects = {row.member: row.effect for row in model_df.collect()}
    residuals = [
        x - effects[sample] - effects[str(probe)]
        for (sample, probe), x in cells.items()
    ]
    assert huber_loss(residuals) < 1e-6


def test_distributed_robust_model_minimizes_huber_loss(spark, medium_dir):
    with override_spark_conf(spark, {MAX_MEMORY_ROWS.key: 2000}):
        check_robust_model(robust_probe_model(spark, medium_dir), medium_dir)


def write_noisy_cluster(spark, output_dir, n_samples, n_probes):
    """Write and return one transcript cluster whose probes range from low to very high noise."""
    rng = np.random.default_rng(5)
    noise = rng.normal(0, np.geomspace(0.05, 3, n_probes), (n_samples, n_probes))
    log2_values = rng.normal(8, 1, (n_samples, 1)) + rng.normal(0, 1, n_probes) + noise
    df = matrix(spark, 2**log2_values, "transcript_cluster")
    path = f"{output_dir}/normalized_probes.parquet"
    df.withColumnRenamed("value", "normalized_intensity_value").write.parquet(path)
    return spark.read.parquet(path)


def test_large_noisy_cluster_converges_in_few_passes(spark, tmp_path, monkeypatch):
    normalized_df = write_noisy_cluster(spark, tmp_path, 60, 40)
    monkeypatch.setattr(robust, "materialize", Mock(wraps=robust.materialize))
    with override_spark_conf(spark, {MAX_MEMORY_ROWS.key: 500}):
        check_robust_model(fit_robust_model(normalized_df), tmp_path)
    assert robust.materialize.call_count <= 24


def test_robust_model_fits_samples_exceeding_memory_limit(spark, tmp_path):
    normalized_df = write_noisy_cluster(spark, tmp_path, 2, 6)
    with override_spark_conf(spark, {MAX_MEMORY_ROWS.key: 5}):
        check_robust_model(fit_robust_model(normalized_df), tmp_path)

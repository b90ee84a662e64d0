"""Test expression analyses against brute-force NumPy reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from probeloom.analysis import coexpression
from probeloom.analysis import neighbors as neighbor_search
from probeloom.analysis.batches import shrink_batch_effects
from probeloom.analysis.classifier import fit_classifier, score_arrays
from probeloom.analysis.clustering import group_arrays
from probeloom.analysis.components import compute_principal_components
from probeloom.analysis.differential import adjust_p_values
from probeloom.analysis.neighbors import find_nearest_neighbors
from probeloom.functions.student import f_tail
from probeloom.queries import analysis, summarization
from probeloom.queries.sql import statement
from probeloom.settings import MAX_MEMORY_ROWS
from tests.support import override_spark_conf, query_as_pandas, to_pandas


def wide(data_dir):
    """Pivot current expression values to one row per sample, with NaN for missing values."""
    values = query_as_pandas(data_dir, statement("current_values"))
    return values.pivot(index="sample", columns="transcript_cluster", values="value")


def center_columns(matrix):
    return (matrix - matrix.mean()).fillna(0)


def load_sample_sheet(data_dir, matrix):
    return (
        query_as_pandas(data_dir, "FROM sample_sheet")
        .set_index("sample")
        .reindex(matrix.index)
    )


def to_long_format(spark, matrix):
    rows = [
        (f"c{j}", f"s{i}", float(x)) for (i, j), x in np.ndenumerate(matrix) if x == x
    ]
    return spark.createDataFrame(
        rows, "transcript_cluster string, sample string, value double"
    )


def check_neighbors(neighbors_df, data_dir):
    vectors = center_columns(wide(data_dir))
    expected = []
    for sample, vector in vectors.iterrows():
        distances = (
            np.sqrt(((vectors - vector) ** 2).sum(axis=1)).drop(sample).round(10)
        )
        for rank, (name, distance) in enumerate(
            distances.sort_values(kind="stable")[:3].items()
        ):
            expected.append((sample, rank + 1, name, pytest.approx(distance)))
    assert sorted(map(tuple, neighbors_df.collect())) == expected


def test_nearest_arrays_match_brute_force_search(spark, data_dir):
    check_neighbors(analysis.nearest_arrays(spark, data_dir), data_dir)


def test_nearest_arrays_across_many_blocks(spark, awkward_dir, everything_is_large):
    check_neighbors(analysis.nearest_arrays(spark, awkward_dir), awkward_dir)


def test_neighbor_search_limits_shuffle_volume_for_clustered_arrays(spark, monkeypatch):
    rng = np.random.default_rng(0)
    original_measure = neighbor_search._measure
    shuffle_counts = []
    centers = rng.normal(0, 5, (120, 6)) @ rng.normal(size=(6, 20))
    matrix = np.repeat(centers, 5, axis=0) + rng.normal(0, 0.05, (600, 20))

    def spy_on_measure(vectors, queries_df, count):
        shuffle_counts.append(queries_df.count())
        return original_measure(vectors, queries_df, count)

    monkeypatch.setattr(neighbor_search, "_measure", spy_on_measure)
    with override_spark_conf(spark, {MAX_MEMORY_ROWS.key: 225}):
        actual = find_nearest_neighbors(to_long_format(spark, matrix)).collect()
    assert len(actual) == 3 * 600
    assert all(
        int(row["sample"][1:]) // 5 == int(row.neighbor[1:]) // 5 for row in actual
    )
    # An all-pairs comparison of the 40 blocks would shuffle each vector 80 times.
    assert sum(shuffle_counts) < 6 * 600


def test_two_arrays_have_one_neighbor_each(spark):
    neighbors_df = find_nearest_neighbors(to_long_format(spark, [[0, 0], [3, 4]]))
    assert sorted(neighbors_df.collect()) == [
        ("s0", 1, "s1", 5.0),
        ("s1", 1, "s0", 5.0),
    ]


@pytest.mark.parametrize("n_arrays", [1, 3])
def test_identical_arrays_have_no_components_and_zero_distance(
    spark, tmp_path, n_arrays
):
    expression_df = to_long_format(spark, [[1, 2]] * n_arrays)
    assert compute_principal_components(expression_df, f"{tmp_path}/model").isEmpty()
    distances = [
        row.distance for row in find_nearest_neighbors(expression_df).collect()
    ]
    assert distances == [0] * (n_arrays * (n_arrays - 1))


def check_modules(modules_df, data_dir):
    matrix = wide(data_dir)
    adjacency = (matrix.corr(min_periods=10).abs() >= 0.7).to_numpy()
    np.fill_diagonal(adjacency, False)
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    for _ in range(len(adjacency).bit_length()):
        reachable = reachable.astype(float) @ reachable > 0
    names = matrix.columns
    expected = zip(
        names,
        names[reachable.argmax(axis=1)],
        reachable.sum(axis=1),
        adjacency.sum(axis=1),
    )
    assert adjacency.any() and sorted(map(tuple, modules_df.collect())) == list(
        expected
    )


def test_modules_match_full_correlation_matrix(spark, data_dir):
    check_modules(analysis.coexpression_modules(spark, data_dir), data_dir)


def test_modules_across_many_tiles(spark, awkward_dir, everything_is_large):
    check_modules(analysis.coexpression_modules(spark, awkward_dir), awkward_dir)


def test_find_modules_limits_arrow_batch_size(spark, monkeypatch):
    original_moments = coexpression._moments
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def compute_moments_with_memory_limit(x, y):
        if x.nbytes + y.nbytes > 5_000_000:
            raise MemoryError(f"{len(x)} arrays at once")
        return original_moments(x, y)

    monkeypatch.setattr(coexpression, "_moments", compute_moments_with_memory_limit)
    # Transcript clusters whose IDs end in the same digit have identical values.
    expression_df = spark.range(600_000).selectExpr(
        "format_string('c%02d', id % 100) AS transcript_cluster",
        "string(id div 100) AS sample",
        "double(hash(id div 100, id % 10)) AS value",
    )
    with override_spark_conf(spark, {MAX_MEMORY_ROWS.key: 10_000, conf_key: "100m"}):
        modules = coexpression.find_modules(expression_df).collect()
        assert spark.conf.get(conf_key) == "100m"
    assert sorted(modules) == [(f"c{n:02}", f"c{n % 10:02}", 10, 9) for n in range(100)]


@pytest.fixture
def small_tiles(spark):
    with override_spark_conf(spark, {MAX_MEMORY_ROWS.key: 200}):
        yield


def test_principal_components_match_numpy_svd(spark, data_dir, small_tiles):
    vectors = center_columns(wide(data_dir))
    left_vectors, singular_values, _ = np.linalg.svd(vectors, full_matrices=False)
    actual = to_pandas(analysis.expression_principal_components(spark, data_dir))
    assert len(actual) == 3 * len(vectors)
    for component, rows in actual.sort_values("sample").groupby("component"):
        scores = left_vectors[:, component - 1] * singular_values[component - 1]
        variance = scores @ scores / (len(vectors) - 1)
        np.testing.assert_allclose(rows.explained_variance, variance, rtol=1e-8)
        aligned_scores = rows.score * np.sign(rows.score @ scores)
        np.testing.assert_allclose(
            aligned_scores, scores, atol=0.001 * math.sqrt(variance)
        )


def test_pca_drops_zero_variance_components_and_saves_model(spark, tmp_path):
    collinear_df = to_long_format(spark, [[0, 0, 7], [3, 4, 7], [6, 8, 7]])
    scores = compute_principal_components(collinear_df, f"{tmp_path}/model").collect()
    assert [(row.component, round(row.explained_variance, 9)) for row in scores] == [
        (1, 25)
    ] * 3
    model = to_pandas(spark.read.parquet(f"{tmp_path}/model")).sort_values(
        "transcript_cluster"
    )
    np.testing.assert_allclose(model["mean"], [3, 4, 7])
    np.testing.assert_allclose(model.loading.abs(), [0.6, 0.8, 0], atol=1e-9)


def find_best_clustering(points, n_clusters=4):
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(60):
        centers = points[rng.choice(len(points), n_clusters, replace=False)]
        for _ in range(12):
            labels = ((centers**2).sum(axis=1) - 2 * points @ centers.T).argmin(axis=1)
            unique_labels, labels = np.unique(labels, return_inverse=True)
            centers = np.array(
                [
                    points[labels == label].mean(axis=0)
                    for label in range(len(unique_labels))
                ]
            )
        best_inertia = min(best_inertia, ((points - centers[labels]) ** 2).sum())
    return best_inertia


def test_clustering_inertia_is_close_to_best_kmeans_run(spark, data_dir):
    matrix = wide(data_dir)
    vectors = center_columns(matrix)
    actual = (
        to_pandas(analysis.cluster_arrays(spark, data_dir))
        .set_index("sample")
        .sort_index()
    )
    distances = (
        (vectors - vectors.groupby(actual.group_no).transform("mean")) ** 2
    ).sum(axis=1)
    assert (
        set(actual.group_no) == {0, 1, 2, 3}
        and (actual.n_values == matrix.count(axis=1)).all()
    )
    np.testing.assert_allclose(actual.squared_distance, distances, atol=1e-9)
    assert distances.sum() <= 1.1 * find_best_clustering(vectors.to_numpy())


@pytest.mark.parametrize(
    "values, n_groups",
    [([5], 1), ([1, 1, 2, 2, 2], 2), ([0] * 20 + [1e-3, 1e3, 1e6], 4)],
)
def test_group_count_matches_distinct_vector_count(spark, tmp_path, values, n_groups):
    actual = to_pandas(
        group_arrays(to_long_format(spark, np.c_[values]), f"{tmp_path}/centers")
    )
    assert (
        set(actual.group_no) == set(range(n_groups))
        and actual.squared_distance.max() < 1e-12
    )
    assert spark.read.parquet(f"{tmp_path}/centers").count() == n_groups


def test_classifier_matches_newtons_method(spark, data_dir, small_tiles):
    vectors = center_columns(wide(data_dir))
    sample_sheet = load_sample_sheet(data_dir, vectors)
    train_mask = (
        sample_sheet.is_reference.eq(True)
        & sample_sheet.diagnosis.isin(["case", "control"])
    ).to_numpy()
    design = np.c_[np.ones(len(vectors)), vectors]
    x = design[train_mask]
    y = (sample_sheet.diagnosis == "case")[train_mask].to_numpy()
    penalty = np.diag([0] + [0.1] * vectors.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) / len(y) + penalty @ weights
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x / len(y) + penalty, gradient)

    actual = to_pandas(analysis.diagnosis_classifier(spark, data_dir)).sort_values(
        "sample"
    )
    assert (actual.trained_on == train_mask).all()
    expected = 1 / (1 + np.exp(-design @ weights))
    np.testing.assert_allclose(actual.case_probability, expected, atol=0.002)


def test_single_class_training_data_yields_null_probabilities(spark):
    expression_df = to_long_format(spark, [[1, 2], [3, 5], [4, 4]])
    labels_df = spark.createDataFrame(
        [("s0", 1.0), ("s1", 1.0), ("absent", 0.0)], ["sample", "label"]
    )
    scores_df = score_arrays(expression_df, fit_classifier(expression_df, labels_df))
    assert [row.case_probability for row in scores_df.collect()] == [None] * 3


def compute_p_value_by_integration(t, freedom):
    """Compute a two-sided p-value by integrating the t density over atan(t / sqrt(freedom))."""
    nodes, weights = np.polynomial.legendre.leggauss(200)
    max_angle = math.atan2(math.sqrt(freedom), abs(t))
    unit_nodes = (nodes + 1) / 2
    integral = weights @ (
        np.sin(max_angle * unit_nodes**2) ** (freedom - 1) * max_angle * unit_nodes
    )
    gamma_ratio = math.exp(math.lgamma(freedom / 2 + 0.5) - math.lgamma(freedom / 2))
    return 2 * integral * gamma_ratio / math.sqrt(math.pi)


def adjust_benjamini_hochberg(p_values):
    scaled = np.array([p / (p_values <= p).mean() for p in p_values])
    return [scaled[p_values >= p].min() for p in p_values]


def test_differential_expression_matches_welch_t_test(spark, data_dir):
    matrix = wide(data_dir)
    groups = matrix.groupby(load_sample_sheet(data_dir, matrix).diagnosis)
    cases = groups.get_group("case")
    controls = groups.get_group("control")
    a = cases.var() / cases.count()
    b = controls.var() / controls.count()
    expected = pd.DataFrame({"n_case": cases.count(), "n_control": controls.count()})
    expected["log2_fold_change"] = cases.mean() - controls.mean()
    expected["t_statistic"] = expected.log2_fold_change / np.sqrt(a + b)
    expected = expected[(cases.nunique() > 1) | (controls.nunique() > 1)].dropna()
    dof = (a + b) ** 2 / (a**2 / (cases.count() - 1) + b**2 / (controls.count() - 1))
    expected["p_value"] = [
        *map(compute_p_value_by_integration, expected.t_statistic, dof[expected.index])
    ]
    expected["q_value"] = adjust_benjamini_hochberg(expected.p_value.to_numpy())

    actual = to_pandas(analysis.differential_expression(spark, data_dir))
    actual = actual.set_index("transcript_cluster").sort_index()
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-7, atol=0)


def test_tied_p_values_have_equal_q_values(spark, either_plan):
    p_values = np.sort(np.random.default_rng(3).uniform(0, 1, 80).round(1) ** 3)
    adjusted_df = adjust_p_values(
        spark.createDataFrame(pd.DataFrame({"p_value": p_values}))
    )
    assert [q for _, q in sorted(adjusted_df.collect())] == pytest.approx(
        adjust_benjamini_hochberg(p_values)
    )


@pytest.mark.parametrize(
    "confounded", [False, True], ids=["mixed batches", "one tissue per batch"]
)
def test_removes_batch_effects_and_preserves_tissue_differences(spark, confounded):
    rng = np.random.default_rng(5)
    batch = np.arange(48) // 4
    tissue = (batch if confounded else np.arange(48)) % 2
    truth = rng.normal(8, 1, 60) + np.outer(tissue, rng.normal(0, 2, 60))
    offsets = rng.normal(0, 1, (12, 1)) + rng.normal(0, 0.7, (12, 60))
    if confounded:
        offsets[1::2] += offsets[::2].mean(axis=0) - offsets[1::2].mean(axis=0)
    scales = np.where(np.arange(12) < 6, 0.1, 0.3)[batch, None]
    noise = scales * rng.normal(size=truth.shape)
    observed = truth + (offsets - offsets.mean(axis=0))[batch] + noise
    observed[rng.random(truth.shape) < 0.03] = np.nan
    sample_sheet_df = spark.createDataFrame(
        [(f"s{n}", f"b{batch[n]}", f"t{tissue[n]}", None) for n in range(47)],
        "sample string, batch string, tissue string, diagnosis string",
    )

    actual = to_pandas(
        shrink_batch_effects(to_long_format(spark, observed), sample_sheet_df).adjusted
    )
    adjusted = np.full(truth.shape, np.nan)
    indices = (
        actual[key].str[1:].astype(int) for key in ("sample", "transcript_cluster")
    )
    adjusted[tuple(indices)] = actual.adjusted_value
    errors = (adjusted - truth)[:47]
    assert len(actual) == np.isfinite(observed).sum()
    np.testing.assert_array_equal(adjusted[47], observed[47])
    assert np.nanstd(errors) < 0.25 < 0.8 < np.nanstd(observed - truth)
    assert 0.75 < np.nanstd(errors[:24]) / np.nanstd(errors[24:]) < 1.33


def test_batch_correction_returns_every_value(spark, data_dir):
    actual = to_pandas(analysis.empirical_bayes_batch_correction(spark, data_dir))
    assert (
        len(actual) == wide(data_dir).count().sum()
        and np.isfinite(actual.adjusted_value).all()
    )
    assert (actual.adjusted_value == actual.value)[actual.batch.isna()].all()
    assert (
        actual.adjusted_value - actual.value
    ).abs().max() < actual.value.max() - actual.value.min()


def test_batch_correction_preserves_differences_across_many_tissues(spark):
    rng = np.random.default_rng(6)
    sample_ids = np.arange(400)
    tissue = sample_ids % 100
    batch = rng.permutation(sample_ids) // 40
    truth = rng.normal(8, 2, (100, 6))[tissue]
    offsets = rng.normal(0, 1, (10, 6))
    observed = (
        truth
        + (offsets - offsets.mean(axis=0))[batch]
        + rng.normal(0, 0.05, truth.shape)
    )
    rows = [
        (f"s{n}", f"b{batch[n]}", f"t{tissue[n]}", ("case", "control")[n % 2])
        for n in sample_ids
    ]
    sample_sheet_df = spark.createDataFrame(
        rows, ["sample", "batch", "tissue", "diagnosis"]
    )
    actual = to_pandas(
        shrink_batch_effects(to_long_format(spark, observed), sample_sheet_df).adjusted
    )
    indices = tuple(
        actual[key].str[1:].astype(int) for key in ("sample", "transcript_cluster")
    )
    assert np.std(actual.adjusted_value - truth[indices]) < 0.07


def test_f_tail_matches_closed_forms():
    f_stat = np.array([0, 0.3, 4, 900])
    dof = np.array([1.0, 7, 30, 200])
    two_dof = np.full(4, 2.0)
    expected_dfn_two = (1 + 2 * f_stat / dof) ** (-dof / 2)
    expected_dfd_two = 1 - (dof * f_stat / (2 + dof * f_stat)) ** (dof / 2)
    np.testing.assert_allclose(
        f_tail(f_stat, two_dof, dof), expected_dfn_two, rtol=1e-10
    )
    np.testing.assert_allclose(
        f_tail(f_stat, dof, two_dof), expected_dfd_two, rtol=1e-10
    )


def test_differential_splicing_matches_one_way_anova(spark, data_dir):
    key_cols = ["transcript_cluster", "probeset"]
    values = query_as_pandas(
        data_dir,
        f"""SELECT transcript_cluster, probeset, tissue, splicing_index AS x
            FROM ({statement("splicing_index")}) JOIN sample_sheet USING (sample)""",
    ).dropna()
    values["mean"] = values.groupby([*key_cols, "tissue"]).x.transform("mean")
    values["within"] = (values.x - values["mean"]) ** 2
    values["among"] = (
        values["mean"] - values.groupby(key_cols).x.transform("mean")
    ) ** 2
    testable = values.groupby(key_cols).filter(
        lambda g: g.tissue.nunique() > 1 and g.within.sum() > 1e-9
    )
    groups = testable.groupby(key_cols)
    expected = pd.DataFrame(
        {"n_samples": groups.size(), "n_tissues": groups.tissue.nunique()}
    )
    dof_between = expected.n_tissues - 1
    dof_within = expected.n_samples - expected.n_tissues
    expected["index_range"] = groups["mean"].max() - groups["mean"].min()
    expected["f_statistic"] = (
        groups.among.sum() / dof_between / (groups.within.sum() / dof_within)
    )
    expected["p_value"] = f_tail(
        *(x.to_numpy() for x in (expected.f_statistic, dof_between, dof_within))
    )
    expected["q_value"] = adjust_benjamini_hochberg(expected.p_value.to_numpy())

    actual = to_pandas(summarization.differential_splicing(spark, data_dir))
    pd.testing.assert_frame_equal(
        actual.set_index(key_cols).sort_index(), expected, atol=1e-9
    )

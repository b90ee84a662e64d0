"""Test that every query with a reference SQL statement returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from probeloom.queries import all_queries
from probeloom.queries.sql import has_sql_file, statement
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, query_as_arrow

QUERIES = all_queries()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since each is latency-bound on small inputs."""

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", sorted(filter(has_sql_file, QUERIES)))
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), query_as_arrow(data_dir, statement(name)))


@pytest.mark.parametrize(
    "name",
    [
        "array_intensity_summary",
        "background_correct_probeset",
        "convert_tsv_folder",
        "detection_above_background",
        "frozen_quantile_normalize",
        "normalize_within_study",
        "quantile_normalize_average_ties",
        "rank_within_array",
    ],
)
def test_large_group_plans_match_reference_sql(
    spark, awkward_dir, everything_is_large, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), query_as_arrow(awkward_dir, statement(name))
    )


def test_approximate_background_is_independent_of_query_plan(spark, small_dir, request):
    default_plan_result = QUERIES["approx_background_parameters"](
        spark, small_dir
    ).toArrow()
    request.getfixturevalue("everything_is_large")
    assert_same_rows(
        QUERIES["approx_background_parameters"](spark, small_dir), default_plan_result
    )


@pytest.mark.parametrize(
    "name",
    [
        "background_correct_transcript",
        "cluster_arrays",
        "coexpression_modules",
        "differential_splicing",
        "exclude_poor_arrays_and_rerun",
        "expression_principal_components",
        "flat_files_to_normalized",
        "frozen_quantile_normalize",
        "nearest_arrays",
        "scan_files_to_expression",
        "scans_to_expression_probeset",
        "stream_rank_means",
    ],
)
def test_empty_tables_return_empty_result(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path, {})).count() == 0

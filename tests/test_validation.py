"""Tests for corrected-array validation counts and the query plan that limits hash table size."""

from probeloom.quality.corrected import validate_arrays
from probeloom.settings import MAX_MEMORY_ROWS
from tests.support import get_query_plan, override_spark_conf


def test_repartitions_based_on_row_count_before_deduplication(spark):
    n_partitions = 3 * spark.sparkContext.defaultParallelism
    corrected_df = spark.range(20_000 * n_partitions).selectExpr(
        "string(id div 10000) AS sample",
        "id % 10000 % 9000 AS probe",
        "string(id % 50) AS transcript_cluster",
        "1D AS intensity_value",
    )
    with override_spark_conf(spark, {MAX_MEMORY_ROWS.key: 20_000}):
        report_df = validate_arrays(corrected_df)
    plan_lines = get_query_plan(report_df).splitlines()
    repartition_indices = [
        i
        for i, line in enumerate(plan_lines)
        if f", {n_partitions}), REPARTITION_BY_NUM" in line
    ]
    assert (
        len(repartition_indices) == 1
        and "Aggregate" not in plan_lines[repartition_indices[0] + 1]
    )
    expected = (10_000, 9000, 50, 1000, 0, 0, 0, 10_000, True)
    assert report_df.drop("sample").collect() == [expected] * (2 * n_partitions)


def test_counts_duplicates_and_null_keys_consistently_across_array_sizes(
    spark, either_plan
):
    keys = [(1, "a"), (1, "b"), (2, None), (None, "a"), (None, None)]
    rows = [("short", *key, 1.0) for key in keys] + [
        ("long", *key, 1.0) for key in keys
    ] * 10
    schema = (
        "sample string, probe bigint, transcript_cluster string, intensity_value double"
    )
    report_df = validate_arrays(spark.createDataFrame(rows, schema))
    counts_df = report_df.select(
        "sample", "n_rows", "n_probes", "n_targets", "n_repeats"
    )
    assert sorted(counts_df.collect()) == [
        ("long", 50, 2, 2, 45),
        ("short", 5, 2, 2, 0),
    ]

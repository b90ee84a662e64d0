"""Test the operators that mitigate skew by distributing large groups across tasks."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from probeloom.operators.bundles import apply_to_group_batches
from probeloom.operators.connectivity import connected_components
from probeloom.operators.groups import compute_group_sizes
from probeloom.operators.joins import broadcast_if_small
from probeloom.operators.ordering import (
    partition_into_slices,
    expand_ranges,
    with_position,
    with_running_minima,
    with_running_sums,
)
from probeloom.operators.quantiles import QUARTILES, group_medians, group_quantiles
from probeloom.settings import MAX_BROADCAST_BYTES, MAX_MEMORY_ROWS
from tests.support import get_query_plan, override_spark_conf

rng = random.Random(4)
GROUPS = {
    "hot": [float(rng.randint(0, 30)) for _ in range(400)],
    "copies": [7.0] * 150,
    None: [3.0, -1.0, 2.0, 8.0],
    "single": [5.0],
}


@pytest.fixture
def values(spark):
    rows = [(key, value) for key, group in GROUPS.items() for value in group]
    return spark.createDataFrame(
        random.Random(5).sample(rows, len(rows)), "key string, x double"
    )


def test_positions_follow_sort_order_within_each_group(values, either_plan):
    rows = with_position(values, ["key"], ["x"]).collect()
    for key, group in GROUPS.items():
        actual = sorted(
            (row.position, row.x, row.group_size) for row in rows if row.key == key
        )
        assert actual == [(i + 1, x, len(group)) for i, x in enumerate(sorted(group))]


def test_running_sums_accumulate_across_slices(values, either_plan):
    rows = with_running_sums(
        values, ["key"], [F.desc("x")], {"sum": F.col("x")}
    ).collect()
    for key, group in GROUPS.items():
        expected = accumulate(sorted(group, reverse=True))
        assert sorted(row["sum"] for row in rows if row.key == key) == sorted(expected)


def test_running_minima_without_partition_keys(spark, either_plan):
    numbers = random.Random(6).sample(range(1000), 300)
    df = spark.createDataFrame(list(enumerate(numbers)), "place long, x long")
    minima_df = with_running_minima(df, [], ["place"], {"low": F.col("x")}).orderBy(
        "place"
    )
    assert [row.low for row in minima_df.collect()] == list(accumulate(numbers, min))


def test_quantiles_interpolate_and_skip_nulls(spark, values, either_plan):
    nulls_df = spark.createDataFrame([("hot", None), ("empty", None)], values.schema)
    rows = group_quantiles(
        values.union(nulls_df), ["key"], "x", QUARTILES, F.max("x")
    ).collect()
    actual = {row.key: tuple(row[1:]) for row in rows}
    assert actual.pop("empty") == (0, None, None, None, None)
    assert actual == {
        key: (len(group), *np.quantile(group, [0.25, 0.5, 0.75]), max(group))
        for key, group in GROUPS.items()
    }


def test_group_medians_include_sum_of_absolute_deviations(values, either_plan):
    actual = {
        row.key: row.distance for row in group_medians(values, ["key"], "x").collect()
    }
    assert actual == {
        key: np.abs(group - np.median(group)).sum() for key, group in GROUPS.items()
    }


def get_max_partition_fraction(df, partition_column):
    counts = [row["count"] for row in df.groupBy(partition_column).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    "hot_value", ["id", "0"], ids=["distinct rows", "identical rows"]
)
def test_skewed_group_is_split_across_tasks(spark, hot_value):
    skewed_df = spark.range(0, 300_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, -1, id % 100) as key", f"if(id % 3 = 0, {hot_value}, id) as x"
    )
    sliced_df = partition_into_slices(
        skewed_df, ["key"], ["x"], compute_group_sizes(skewed_df, ["key"])
    )
    assert get_max_partition_fraction(sliced_df, "_slice") < 0.3


def test_large_range_is_expanded_across_tasks(spark):
    ranges_df = spark.createDataFrame(
        [(5, 400_000), (4095, 4096)], "first long, last long"
    )
    expanded_df = expand_ranges(ranges_df, "first", "last", "n", 400_000)
    expected = [*range(5, 400_001), 4095, 4096]
    assert tuple(expanded_df.agg(F.count("n"), F.sum("n")).first()) == (
        len(expected),
        sum(expected),
    )
    assert get_max_partition_fraction(expanded_df, F.spark_partition_id()) < 0.7


def test_tables_are_broadcast_only_below_size_limit(spark):
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 100) as name")
    for max_bytes, expect_broadcast in ((20_000, True), (10_000, False)):
        conf = {
            MAX_BROADCAST_BYTES.key: max_bytes,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        with override_spark_conf(spark, conf):
            plan = get_query_plan(
                spark.range(1000).join(broadcast_if_small(lookup_df), "id")
            )
        assert ("BroadcastHashJoin" in plan) == expect_broadcast


def test_connected_components_handles_long_chain_and_hub(spark):
    chain = random.Random(7).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (900, 900),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, ["node", "other"])).collect()
    )
    assert actual == dict.fromkeys(chain, 0) | dict.fromkeys(
        [500, *range(200, 260)], 200
    )


def test_group_batches_stay_within_memory_limit(spark):
    df = spark.range(200).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") % 100))
    )

    def count_rows_and_groups(batch: pa.Table) -> pa.Table:
        return pa.table({"rows": [len(batch)], "groups": [len(batch["id"].unique())]})

    with override_spark_conf(spark, {MAX_MEMORY_ROWS.key: 100}):
        group_sizes = compute_group_sizes(df, ["id"])
        batch_stats = apply_to_group_batches(
            df, "id", count_rows_and_groups, "rows long, groups long", group_sizes
        ).collect()
    assert max(stats.rows for stats in batch_stats) <= 100
    assert np.sum(batch_stats, axis=0).tolist() == [group_sizes.rows, 200]

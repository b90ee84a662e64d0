import pytest

from probeloom.operators.connectivity import connected_components
from probeloom.operators.groups import join_lookup
from tests.support import get_max_task_fraction, collect_with_task_ids

pytestmark = pytest.mark.usefixtures("only_hot_keys_broadcast")


@pytest.mark.parametrize("hot_key, hot_value", [("6", 60), ("NULL", -1), ("-5", 0)])
def test_hot_key_rows_stay_distributed_across_tasks(spark, hot_key, hot_value):
    skewed_df = spark.range(0, 3000, 1, 8).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(2000).selectExpr(
        "nullif(id, 0) AS key", "if(id = 0, -1, 10 * id) AS value"
    )
    joined_pdf = collect_with_task_ids(
        join_lookup(skewed_df, lookup_df, ["key"], "left")
    ).sort_values("id")
    expected = [hot_value if n % 3 == 0 else 10 * n * (n < 2000) for n in range(3000)]
    assert joined_pdf.value.fillna(0).tolist() == expected
    assert get_max_task_fraction(joined_pdf[joined_pdf.id % 3 == 0]) < 0.2


def test_hot_keys_are_detected_from_precomputed_counts(spark):
    skewed_df = spark.range(0, 3000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(2000).selectExpr(
        "id AS key", "if(id = 0, 1000, 1) AS n_rows"
    )
    joined_pdf = collect_with_task_ids(
        join_lookup(skewed_df, lookup_df, ["key"], count="n_rows")
    )
    assert sorted(joined_pdf.id) == [n for n in range(3000) if n < 2000 or n % 3 == 0]
    assert get_max_task_fraction(joined_pdf[joined_pdf.key == 0]) < 0.2


def test_connected_components_handles_hub_with_lower_and_higher_neighbour_ids(spark):
    hub_edges_df = spark.range(1, 1500).selectExpr("id AS node", "750L AS other")
    pair_edges_df = spark.range(2000, 3000, 2).selectExpr("id", "id + 1")
    expected = dict.fromkeys(range(1, 1500), 1) | {
        n: n - n % 2 for n in range(2000, 3000)
    }
    assert sorted(
        connected_components(hub_edges_df.union(pair_edges_df)).collect()
    ) == sorted(expected.items())

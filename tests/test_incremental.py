"""Test that incremental loads are order-independent and idempotent."""

import pytest
from pyspark.sql import functions as F

from probeloom.operators.normalization.ranks import mean_intensity
from probeloom.plans.incremental import (
    CurrentExpression,
    CurrentScans,
    StoredRankTotals,
)
from probeloom.queries.sql import statement
from probeloom.sources.revisions import VersionedTables
from probeloom.sources.tables import load_table, create_local_table
from tests.support import assert_same_rows, snapshot_file_metadata, query_as_arrow


def merge_in_three_loads(store, df, split_column, store_dir):
    batches = [
        df.filter(F.pmod(F.hash(split_column), F.lit(3)) == bucket)
        for bucket in (2, 0, 1)
    ]
    for batch_df in batches:
        store.merge(batch_df)
    snapshot = snapshot_file_metadata(store_dir)
    store.merge(batches[0])
    assert snapshot_file_metadata(store_dir) == snapshot


@pytest.mark.parametrize(
    "unit", ["cel_path", "probe"], ids=["whole scans", "late readings"]
)
def test_rescans_replace_whole_scans(spark, awkward_dir, tmp_path, unit):
    store = CurrentScans(spark, str(tmp_path))
    raw_df = load_table(spark, awkward_dir, "raw_intensities")
    merge_in_three_loads(store, raw_df, unit, tmp_path)
    assert_same_rows(
        store.read(), query_as_arrow(awkward_dir, statement("upsert_rescanned_arrays"))
    )


def test_release_upserts_are_order_independent(spark, awkward_dir, tmp_path):
    store = CurrentExpression(spark, str(tmp_path))
    archive_df = load_table(spark, awkward_dir, "expression_archive")
    merge_in_three_loads(store, archive_df, "value", tmp_path)
    assert_same_rows(
        store.read(),
        query_as_arrow(awkward_dir, statement("upsert_expression_releases")),
    )


def test_rank_totals_accumulate_across_batches_of_whole_arrays(
    spark, awkward_dir, tmp_path
):
    store = StoredRankTotals(spark, str(tmp_path))
    corrected_df = load_table(spark, awkward_dir, "corrected_probesets")
    merge_in_three_loads(store, corrected_df, "sample", tmp_path)
    means_df = store.read().select("rank_no", "n_samples", mean_intensity())
    assert_same_rows(
        means_df, query_as_arrow(awkward_dir, statement("stream_rank_means"))
    )
    assert_same_rows(
        store.samples().select("sample"), corrected_df.select("sample").distinct()
    )


def test_revisions_replace_groups_atomically(spark, tmp_path):
    tables = VersionedTables(
        spark, str(tmp_path), "key", {"rows": "key string, x long"}
    )

    def replace_groups(keys, rows, fail_before_commit=False):
        with tables.revise(
            spark.createDataFrame([(key,) for key in keys], ["key"])
        ) as write:
            write("rows", spark.createDataFrame(rows, "key string, x long"))
            if fail_before_commit:
                raise RuntimeError("stopped")

    replace_groups("ab", [("a", 1), ("a", 2), ("b", 3)])
    replace_groups("ac", [("a", 4), ("c", 5)])
    with pytest.raises(RuntimeError):
        replace_groups("a", [("a", 6)], fail_before_commit=True)
    assert sorted(tables.read("rows").collect()) == [("a", 4), ("b", 3), ("c", 5)]
    assert tables.superseded_paths() == []

    replace_groups("b", [])
    assert sorted(tables.read("rows").collect()) == [("a", 4), ("c", 5)]
    assert tables.superseded_paths() == [f"{tmp_path}/revision=000000000000"]


def test_group_lookup_file_count_stays_bounded_as_revisions_accumulate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("probeloom.sources.revisions._REVISIONS_PER_SNAPSHOT", 3)
    tables = VersionedTables(
        spark, str(tmp_path), "key", {"rows": "key string, x long"}
    )
    expected, file_counts = {}, []
    for revision, key in enumerate("abcadbeeaf"):
        update_df = create_local_table(spark, "key string, x long", [(key, revision)])
        with tables.revise(update_df) as write:
            write("rows", update_df)
        expected[key] = revision
        file_counts.append(
            len(tables._owners(tables._revisions.finished()).inputFiles())
        )
    assert dict(tables.read("rows").collect()) == expected and max(file_counts) <= 4

import random

import pytest
from pyspark.sql import functions as F

from probeloom.llm.sharding import record_size, write_shards
from probeloom.llm.splitters import plan_partitioning
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_sorted_rows,
)
from tests.support import to_pandas


def listing(shards_df):
    flat_df = shards_df.select("shard", "slot", "document.doc_id", "document.text")
    sort_key = F.xxhash64(F.lit(0), F.coalesce("text", F.lit("")))
    pdf = to_pandas(flat_df.withColumns({"n_bytes": record_size(), "order": sort_key}))
    pdf = pdf.sort_values(["shard", "slot"], ignore_index=True)
    assert pdf.slot.equals(pdf.groupby("shard").cumcount())
    assert pdf.order.is_monotonic_increasing
    return pdf


def test_shards_are_balanced_despite_duplicate_text_skew(spark, tmp_path):
    rng = random.Random(0)
    texts = [generate_text(n // 2, 5 + n // 2 % 60) for n in range(4000)] + [
        generate_text(-1, 35)
    ] * 2000
    rng.shuffle(texts)
    docs_df = documents(spark, list(enumerate(texts)))
    pdf = listing(write_shards(docs_df, str(tmp_path / "a"), 8, part_bytes=50_000))

    sizes = pdf.groupby("shard").n_bytes.sum()
    assert sorted(pdf.doc_id) == list(range(6000)) and sizes.index.tolist() == list(
        range(8)
    )
    assert (sizes / sizes.mean()).between(0.98, 1.02).all()
    shards_per_text = pdf.groupby("text").shard.nunique()
    assert shards_per_text[shards_per_text > 1].index.tolist() == [
        generate_text(-1, 35)
    ]
    assert len(list((tmp_path / "a/records/shard=3").glob("*.parquet"))) > 1

    rerun_df = write_shards(
        docs_df.repartition(3), str(tmp_path / "b"), 8, part_bytes=50_000
    )
    assert listing(rerun_df).equals(pdf)


def test_identical_rows_are_balanced_across_partitions(spark):
    df = spark.range(18_000).selectExpr(
        "if(id < 9000, 5L, id) major", "7L minor", "10L size"
    )
    partitioned_df = plan_partitioning(df, 6).distribute(df)
    counts = [
        count
        for _, count in collect_sorted_rows(
            partitioned_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert counts == pytest.approx([3000] * 6, rel=0.06)


def test_edge_case_rows_round_trip(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    shards_df = write_shards(docs_df, str(tmp_path / "shards"), 8)
    assert listing(shards_df).shard.between(0, 7).all()
    assert collect_sorted_rows(shards_df, "document.*") == collect_sorted_rows(docs_df)
    with pytest.raises(FileExistsError):
        write_shards(docs_df, str(tmp_path / "shards"), 8)


def test_empty_table(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards"), 8).isEmpty()

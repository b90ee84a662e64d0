import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from probeloom.llm.mixing import (
    MixOptions,
    compute_mix_decisions,
    mix_sources,
    assign_cyclic_weights,
)
from probeloom.sources.tables import create_local_table
from tests.llm.support import EDGE_CASE_ROWS, documents, collect_sorted_rows
from tests.support import to_pandas

WEIGHT_SCHEMA = "source string, weight double"


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sources = [None, "src10", "src9", "Z", "😀", "\uffff"]
    weights = assign_cyclic_weights(
        documents(spark, [(1, "", source) for source in sources]), (3, 1, 2)
    )
    assert dict(weights.collect()) == {
        "Z": 3,
        "src10": 1,
        "src9": 2,
        "\uffff": 3,
        "😀": 1,
        None: 2,
    }


def test_redistributes_excess_until_no_target_exceeds_cap(spark, either_plan):
    doc_counts = {"tiny": 10, "small": 200, "large": 390, None: 300, "unwanted": 100}
    sources = [source for source, n in doc_counts.items() for _ in range(n)]
    docs = documents(
        spark, [(n, "w " * 10, source) for n, source in enumerate(sources)]
    )
    weights = [
        ("tiny", 3.0),
        ("small", 2.0),
        ("large", 2.0),
        (None, 2.0),
        ("absent", 5.0),
    ]
    mix = compute_mix_decisions(
        docs, create_local_table(spark, WEIGHT_SCHEMA, weights), MixOptions(share=1.5)
    )
    totals = mix.groupBy("source").agg(
        F.round(F.max("target")), F.sum(F.expr("size * copies"))
    )
    expected = {"tiny": 200, "small": 4000, "large": 5400, None: 5400, "unwanted": 0}
    assert {row[0]: row[1:] for row in totals.collect()} == {
        k: (v, v) for k, v in expected.items()
    }


def test_samples_lowest_pareto_ranks_per_stratum(spark):
    rng = random.Random(0)
    rows = [(n, "w " * int(rng.lognormvariate(4, 0.7))) for n in range(4000)]
    docs = documents(spark, rows).withColumn("quality", 1 + F.col("doc_id") % 2 * 2)
    weights = create_local_table(spark, WEIGHT_SCHEMA, [("a", 1.0)])
    options = MixOptions(share=1.3, priority="quality", seed=7)
    row_hash = F.xxhash64(F.lit(7), "doc_id", "size")
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    mix = to_pandas(
        compute_mix_decisions(docs.repartition(5), weights, options).withColumn(
            "u", uniform
        )
    )

    assert set(mix.copies) == {1, 2}
    assert (mix["size"] * mix.copies).sum() == pytest.approx(mix.target[0], rel=0.003)
    mix["quality"], mix["drawn"] = 1 + mix.doc_id % 2 * 2, mix.copies == 2
    assert mix.groupby("quality").drawn.mean().tolist() == pytest.approx(
        [0.15, 0.45], abs=0.02
    )
    for _, stratum in mix.groupby(
        mix["size"].map(lambda size: math.floor(4 * math.log2(size)))
    ):
        inclusion_prob = (
            stratum.drawn.sum() * stratum.quality / stratum.quality.sum()
        ).clip(upper=1)
        ranks = stratum.u / (1 - stratum.u) * (1 - inclusion_prob) / inclusion_prob
        assert stratum.drawn[ranks.nsmallest(stratum.drawn.sum()).index].all()


def test_replicates_edge_case_rows_per_decisions_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    options = MixOptions(share=1.5)
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    decisions = compute_mix_decisions(docs, weights, options).collect()
    assert len(decisions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.copies <= 2 for row in decisions
    )
    assert {row.doc_id for row in decisions if row.size == 0} == {1, 2, 3}

    mixed_docs = mix_sources(docs.repartition(3), weights, options)
    expected_counts = Counter(
        row.doc_id for row in decisions for _ in range(row.copies)
    )
    assert mixed_docs.columns == docs.columns and set(
        collect_sorted_rows(mixed_docs)
    ) <= set(collect_sorted_rows(docs))
    assert Counter(row.doc_id for row in mixed_docs.collect()) == expected_counts


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2))).isEmpty()

"""Data skew tests: a third of all rows share one key, and the lookup tables are not broadcast."""

import pytest

from probeloom.llm.corpus import drop_by_ids
from probeloom.llm.decontamination import flag_leaks
from probeloom.llm.exact_dedup import find_exact_duplicates
from probeloom.llm.mixing import MixOptions, compute_mix_decisions
from probeloom.llm.near_dedup import find_near_duplicates
from probeloom.llm.url_filter import BLOCK, RULE_SCHEMA, classify_pages
from probeloom.sources.tables import create_local_table
from tests.support import get_max_task_fraction, collect_with_task_ids

pytestmark = pytest.mark.usefixtures("only_hot_keys_broadcast")


@pytest.fixture
def keyed(spark):
    """Generate IDs in groups of three: the first gets hot key 0, the other two share a per-group key."""
    return spark.range(0, 3000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id - id % 3 + 1) AS key"
    )


def test_near_dedup_distributes_skewed_text_across_tasks(keyed):
    docs = keyed.selectExpr("id AS doc_id", "concat('text number ', key) AS text")
    groups = collect_with_task_ids(find_near_duplicates(docs)).sort_values("doc_id")
    assert groups.component_id.tolist() == [row.key for row in keyed.collect()]
    assert get_max_task_fraction(groups[groups.component_id == 0]) < 0.3


def test_classify_pages_distributes_skewed_url_across_tasks(spark, keyed):
    url_expr = "concat('https://example.org/', key) AS url"
    pages = keyed.selectExpr("id AS page_id", url_expr, "'' AS html")
    rules = create_local_table(spark, RULE_SCHEMA, [(BLOCK, "example.org", "/")])
    verdicts = collect_with_task_ids(classify_pages(pages, rules))
    assert sorted(verdicts.page_id[verdicts.verdict == BLOCK]) == list(range(3000))
    assert get_max_task_fraction(verdicts[verdicts.path == "/0"]) < 0.3


def test_mixing_distributes_skewed_source_across_tasks(keyed):
    docs = keyed.selectExpr(
        "id AS doc_id", "'two words' AS text", "string(key) AS source"
    )
    weights = docs.groupBy("source").count().toDF("source", "weight")
    decisions = collect_with_task_ids(
        compute_mix_decisions(docs, weights, MixOptions(share=1.5))
    )
    assert sorted(decisions.doc_id) == list(range(3000))
    assert set(decisions.groupby("source").copies.mean()) == {1.5}
    assert get_max_task_fraction(decisions[decisions.source == "0"]) < 0.3


def test_drop_by_ids_distributes_null_ids_across_tasks(spark, keyed):
    docs = keyed.selectExpr("nullif(key, 0) AS doc_id", "'text' AS text", "key")
    remaining_docs = collect_with_task_ids(drop_by_ids(docs, spark.range(1, 1500)))
    assert sorted(remaining_docs.key) == [0] * 1000 + sorted(
        [*range(1501, 3000, 3)] * 2
    )
    assert get_max_task_fraction(remaining_docs[remaining_docs.key == 0]) < 0.3


def test_exact_dedup_distributes_duplicates_with_same_id_across_tasks(keyed):
    docs = keyed.selectExpr("key AS doc_id", "concat('text number ', key) AS text")
    groups = collect_with_task_ids(find_exact_duplicates(docs))
    hot_key_rows = groups[groups.doc_id == 0]
    assert len(groups) == 3000 and set(groups.groupby("doc_id").kept.sum()) == {1}
    assert hot_key_rows.group_size.tolist() == [1000] * 1000
    assert get_max_task_fraction(hot_key_rows) < 0.5


def test_flag_leaks_distributes_skewed_document_across_tasks(spark, keyed):
    docs = keyed.selectExpr(
        "key AS doc_id", "if(key < 1500, 'name a prime', 'clean') AS text"
    )
    benchmark = create_local_table(
        spark, "item_id bigint, text string", [(7, "Name a prime.")]
    )
    flags = collect_with_task_ids(flag_leaks(docs, benchmark))
    assert len(flags) == 3000 and (flags.contaminated == (flags.doc_id < 1500)).all()
    assert get_max_task_fraction(flags[flags.doc_id == 0]) < 0.3

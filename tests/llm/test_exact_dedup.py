import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from probeloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, collect_sorted_rows
from tests.support import get_query_plan


def deduplicate_brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        sort_key = (-len(text or ""), doc_id is None, doc_id or 0)
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((sort_key, doc_id))
    return sort_rows(
        (doc_id, min(members)[1], len(members), rank == 0)
        for members in groups.values()
        for rank, (_, doc_id) in enumerate(sorted(members))
    )


def colliding_digest(content):
    return (F.length(content) % 2).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, colliding_digest])
def test_groups_by_content_despite_hash_collisions(spark, digest):
    hot_key_rows = [(100 + n, "a hot" + " " * (n % 7) + "text") for n in range(300)]
    whitespace_rows = [
        (20, "a b"),
        (21, "a\n\tb"),
        (22, "a\u00a0b"),
        (23, "a\r\fb"),
        (None, "a  b"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *hot_key_rows,
        *whitespace_rows,
        (20, "another text under a used id"),
    ]
    groups = find_exact_duplicates(documents(spark, rows), digest=digest)
    assert collect_sorted_rows(
        groups, "doc_id", "keep_id", "group_size", "kept"
    ) == deduplicate_brute_force(rows)
    assert not re.search("Python|Arrow", get_query_plan(groups))


def test_shuffle_joins_produce_same_groups(spark, everything_is_large):
    groups = find_exact_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_rows(
        groups, "doc_id", "keep_id", "group_size", "kept"
    ) == deduplicate_brute_force(EDGE_CASE_ROWS)


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    expected = sort_rows(
        {row for row in collect_sorted_rows(docs) if row[0] not in (1, 2, 8)}
    )
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == expected


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()

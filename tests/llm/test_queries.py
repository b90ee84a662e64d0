"""Tests for the predefined queries on the provided corpus."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from probeloom.llm import queries
from probeloom.llm.statements import EXACT_DUPLICATE_GROUPS, NEAR_DUPLICATE_GROUPS
from probeloom.llm.tokenizing import get_tokenizer_path
from tests.support import assert_same_rows, to_pandas


@pytest.fixture
def with_documents(spark, medium_dir):
    """Return a query runner that asserts one row per document and joins in the document columns."""
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet").fillna({"text": ""})

    def run_query(query):
        result = to_pandas(query(spark, medium_dir))
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        return result.merge(docs, on="doc_id").sort_values("doc_id")

    return run_query


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.exact_duplicate_groups, EXACT_DUPLICATE_GROUPS, id="exact"
        ),
        pytest.param(queries.near_duplicate_groups, NEAR_DUPLICATE_GROUPS, id="near"),
    ],
)
def test_duplicate_groups_match_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        assert_same_rows(query(spark, medium_dir), conn.sql(statement).to_arrow_table())


def test_source_mix_meets_targets_within_tolerance(with_documents):
    mix = with_documents(queries.source_mix)
    assert mix["size"].tolist() == [len(text.encode().split()) for text in mix.text]
    sources = mix.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert (mix.taken <= 2 * mix["size"]).all()


def test_toxicity_recall_and_false_positive_rate_on_holdout_set(
    with_documents, medium_dir
):
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    scores = with_documents(queries.toxicity_scores).merge(labels)
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.doc_id
    ]
    false_positive_rate, recall = (
        scores[scores.held_out].groupby("toxic").predicted.mean()
    )
    assert false_positive_rate < 0.02 and recall > 0.7


def test_secret_findings_report_counts_and_digests(with_documents):
    findings = with_documents(queries.secret_findings)
    assert findings.n_hex.tolist() == [
        len(re.findall("[0-9a-f]{16,}", text)) for text in findings.text
    ]
    assert findings.n_assign.tolist() == [
        len(re.findall('(?i)token = "', t)) for t in findings.text
    ]
    for row in findings.itertuples():
        pattern_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("random")
        )
        assert row.base_sha256 == hashlib.sha256(pattern_spans.encode()).hexdigest()


def test_shards_contain_all_texts_and_are_balanced_by_size(with_documents):
    assignments = with_documents(queries.balanced_shards)
    assert assignments.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in assignments.text
    ]
    sizes = assignments.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 8
        and (sizes - sizes.mean()).abs().max() <= assignments["size"].max()
    )


def test_flags_verbatim_benchmark_items_with_few_false_positives(
    with_documents, medium_dir
):
    items = pd.read_parquet(f"{medium_dir}/benchmark.parquet").text.str.casefold()
    flags = with_documents(queries.benchmark_leaks)
    has_verbatim_match = flags.text.str.casefold().map(
        lambda text: any(item in text for item in items)
    )
    assert has_verbatim_match.any() and flags.contaminated[has_verbatim_match].all()
    assert flags.contaminated[~has_verbatim_match].mean() < 0.002


def test_token_files_match_tokenizer_output(with_documents):
    token_records = with_documents(queries.token_files)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    sequences = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for text in token_records.text
    ]
    assert token_records.ids_crc32.tolist() == [
        zlib.crc32(np.array(token_ids, "<u4")) for token_ids in sequences
    ]
    assert (token_records.start + token_records.n_tokens).tolist() == np.cumsum(
        [*map(len, sequences)]
    ).tolist()


def test_detects_license_notices(with_documents):
    findings = with_documents(queries.license_findings)
    for notice, license_id in {
        "the MIT License": "MIT",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
    }.items():
        has_notice = findings.text.str.contains(notice, case=False, regex=False)
        assert has_notice.any() and has_notice.equals(
            findings.licenses.str.contains(license_id, regex=False)
        )


def test_page_verdicts_use_longest_matching_rule(spark, medium_dir):
    verdicts = to_pandas(queries.page_verdicts(spark, medium_dir))
    assert len(verdicts) == len(pd.read_parquet(f"{medium_dir}/pages.parquet"))
    for page in verdicts.itertuples():
        matching_rules = [
            (host + path, action)
            for action, host, path in queries.URL_RULES
            if f".{page.host}".endswith(f".{host}") and page.path.startswith(path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        assert (page.rule, page.verdict) == longest_match

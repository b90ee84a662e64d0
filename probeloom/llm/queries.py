"""Predefined queries built on the corpus operators, each a function of (spark, data_dir).

`data_dir` contains the tables in `CORPUS_SCHEMAS`. Each query reports on every row of its input
table. Output files go to the application's scratch directory; call the operators directly to
keep them.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.llm.corpus import load_corpus_table, text_or_empty
from probeloom.llm.decontamination import flag_leaks
from probeloom.llm.exact_dedup import find_exact_duplicates
from probeloom.llm.license_scan import scan_licenses
from probeloom.llm.mixing import (
    MixOptions,
    compute_mix_decisions,
    assign_cyclic_weights,
)
from probeloom.llm.near_dedup import NearDuplicateOptions, find_near_duplicates
from probeloom.llm.secret_scan import RANDOM, SECRET_PATTERNS, scan_secrets
from probeloom.llm.sharding import record_size, write_shards
from probeloom.llm.token_files import write_token_files
from probeloom.llm.tokenizing import get_tokenizer_path
from probeloom.llm.toxicity.model import score_toxicity, train_toxicity_model
from probeloom.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_pages
from probeloom.sources.scratch import scratch_path
from probeloom.sources.tables import create_local_table

SOURCE_WEIGHTS = (3, 1, 2)
MIX = MixOptions(share=1.5, max_copies=2)
N_SHARDS = 8
END_OF_DOCUMENT = 0
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training split of the labels. One third is held out for evaluation."""
    return load_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    return find_near_duplicates(
        _documents(spark, data_dir), NearDuplicateOptions(shingle_words=4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5x the corpus size."""
    docs = _documents(spark, data_dir)
    decisions = compute_mix_decisions(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return decisions.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _documents(spark, data_dir)
    scores = score_toxicity(
        docs, train_toxicity_model(docs, load_training_labels(spark, data_dir))
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    findings = scan_secrets(
        _documents(spark, data_dir), get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    pattern_spans = F.filter("spans", lambda span: span.kind != RANDOM)
    return findings.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards balanced by bytes, and read back each document's location."""
    shards = write_shards(
        _documents(spark, data_dir), scratch_path(spark, "shards"), N_SHARDS
    )
    return shards.select("shard", "slot", "document.doc_id", "document.text").select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the best-matching item."""
    return flag_leaks(
        _documents(spark, data_dir), load_corpus_table(spark, data_dir, "benchmark")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on its own URL or an alias."""
    rules = create_local_table(spark, RULE_SCHEMA, URL_RULES)
    return classify_pages(load_corpus_table(spark, data_dir, "pages"), rules)


def token_checksums(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files, and return (doc_id, start, n_tokens, ids_crc32) as read back from them."""

    @F.arrow_udf("long")
    def checksum(token_lists: pa.Array) -> pa.Array:
        ids = token_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = token_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
        )

    path = path or scratch_path(docs.sparkSession, "tokens")
    records = write_token_files(
        docs, path, get_tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT
    )
    return records.select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `token_checksums` on the whole corpus."""
    return token_checksums(_documents(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the reference sentences that matched."""
    findings = scan_licenses(_documents(spark, data_dir))
    csv_columns = (
        F.array_join(name, ",").alias(name) for name in ("licenses", "sentence_ids")
    )
    return findings.select("doc_id", "license", "category", *csv_columns)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and mark the one to keep."""
    groups = find_exact_duplicates(_documents(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")

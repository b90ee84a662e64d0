"""Detect benchmark items in documents, tolerating changes in case, punctuation or a word.

Each document is scanned with sliding windows as long as each item. Windows whose SimHash is within
a Hamming radius of an item's are candidates, verified by the exact weighted Jaccard similarity of
their shingles. The benchmark is sent to the executors in bounded blocks, so no text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeloom.llm.corpus import filter_by_keys, text_or_empty
from probeloom.llm.simhash import FULL_WEIGHT, ItemIndex
from probeloom.llm.words import Words, list_array, text_chunks
from probeloom.operators.groups import join_lookup
from probeloom.operators.ordering import with_running_sums
from probeloom.sources.scratch import materialize
from probeloom.sources.tables import create_local_table

_LEAK_SCHEMA = "doc_key bigint, doc_id bigint, item_id bigint, first_word bigint, similarity double"
_SEARCH_CHUNK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class LeakOptions:
    """Options for benchmark leak detection.

    A window matches an item if their 64-bit SimHashes differ in at most `radius` bits and their
    similarity is at least `threshold`. At similarity 0.8 the Hamming distance is about 10, and over
    99% of such windows fall within the default radius.

    `hamming_blocks` and `shingles_per_pass` affect only the execution plan. A benchmark larger than
    `shingles_per_pass` takes multiple passes over the documents.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 19
    hamming_blocks: int = 5
    shingles_per_pass: int = 500_000

    def __post_init__(self):
        if (
            min(self.shingle_words, self.shingles_per_pass) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )
        if not (2 <= self.hamming_blocks <= 64 and 0 <= self.radius < 64):
            raise ValueError(
                "there are 2 to 64 Hamming blocks, and the radius is from 0 to 63"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Return the best window per matching row and item as (doc_id, item_id, first_word, similarity).

    `benchmark` has columns (item_id, text). Words are case-insensitive runs of letters and digits.
    Shingles are down-weighted by the number of items containing them, so shared boilerplate has
    little effect. An item shorter than a shingle becomes a single shingle, and a window may be
    truncated at the end of its text. Ties go to the earliest window; `first_word` is zero-based.

    Null texts and texts without words never match, on either side. Duplicate items count once,
    while duplicate documents are each reported. Null ids are preserved, other columns are ignored,
    and the result is empty if either input is empty.
    """
    return _find_keyed_leaks(docs, benchmark, options).drop("doc_key")


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Return (doc_id, contaminated, n_items, item_id, similarity) for every row.

    `item_id` is the most similar item, with ties broken by smallest id. Rows with the same id get
    the same result, while rows with a null id are keyed by their text.
    """
    leaks = _find_keyed_leaks(docs, benchmark, options)
    summary = leaks.groupBy("doc_key").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    keyed_docs = docs.select("doc_id", _document_key().alias("doc_key"))
    return (
        join_lookup(keyed_docs, materialize(summary), ["doc_key"], "left")
        .fillna({"n_items": 0, "similarity": 0.0})
        .selectExpr(
            "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "similarity"
        )
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Drop the rows that `flag_leaks` marks as contaminated, preserving all columns."""
    contaminated_keys = (
        _find_keyed_leaks(docs, benchmark, options).select("doc_key").distinct()
    )
    return filter_by_keys(
        docs, _document_key(), materialize(contaminated_keys), "left_anti"
    )


def _document_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))


def _find_keyed_leaks(
    docs: DataFrame, benchmark: DataFrame, options: LeakOptions
) -> DataFrame:
    shingles = _weighted_shingles(benchmark, options)
    texts = docs.select(_document_key(), F.col("doc_id").cast("long"), text_or_empty())
    texts = texts.toDF("doc_key", "doc_id", "text")
    last_block = shingles.agg(F.coalesce(F.max("block"), F.lit(-1))).first()[0]
    blocks = (
        shingles.filter(F.col("block") == n).toArrow() for n in range(last_block + 1)
    )
    results = [
        materialize(_search(texts, block, options)) for block in blocks if len(block)
    ]
    return reduce(
        DataFrame.union,
        results or [create_local_table(docs.sparkSession, _LEAK_SCHEMA)],
    )


def _weighted_shingles(benchmark: DataFrame, options: LeakOptions) -> DataFrame:
    """Return (block, item, item_id, width, shingle, weight). Items are never split across blocks."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            n_words = np.diff(Words.of_letters(chunk["text"]).bounds)
            widths = np.minimum(n_words, options.shingle_words)
            for width in set(widths.tolist()) - {0}:
                rows = chunk.append_column("width", pa.array(widths)).filter(
                    widths == width
                )
                hashes, offsets = Words.of_letters(rows["text"]).shingle_hashes(width)
                shingles = list_array(offsets, hashes.view(np.int64))
                yield rows.drop_columns("text").append_column("shingles", shingles)

    texts = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    schema = "item_id bigint, width bigint, shingles array<bigint>"
    items = materialize(texts.mapInArrow(shingle_batches, schema).distinct())
    numbered_items = with_running_sums(
        items, [], items.columns, {"item": F.size("shingles")}
    )
    block = F.expr(f"(item - size(shingles)) div {options.shingles_per_pass}").alias(
        "block"
    )
    item_shingles = items.select(
        F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    shared_counts = materialize(
        item_shingles.groupBy("shingle").count().filter("count > 1")
    )
    weight = F.ceil(FULL_WEIGHT / (1 + F.log(F.coalesce("count", F.lit(1)))))
    shingle_col = F.explode("shingles").alias("shingle")
    shingles = numbered_items.select(block, "item", "item_id", "width", shingle_col)
    shingles_with_counts = join_lookup(shingles, shared_counts, ["shingle"], "left")
    return materialize(shingles_with_counts.withColumn("weight", weight).drop("count"))


def _search(texts: DataFrame, block: pa.Table, options: LeakOptions) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [
            _build_item_index(block, width, options)
            for width in pc.unique(block["width"]).to_pylist()
        ]
        for chunk in text_chunks(batches, _SEARCH_CHUNK_BYTES):
            words = Words.of_letters(chunk["text"])
            for width, item_ids, index in indexes:
                hashes, offsets = words.shingle_hashes(width)
                if matches := list(index.matches(hashes, offsets, options.threshold)):
                    yield _select_best_windows(
                        chunk, offsets, item_ids, *map(np.concatenate, zip(*matches))
                    )

    return texts.mapInArrow(search_batches, _LEAK_SCHEMA)


def _build_item_index(
    block: pa.Table, width: int, options: LeakOptions
) -> tuple[int, pa.Array, ItemIndex]:
    rows = block.filter(pc.equal(block["width"], width)).sort_by("item")
    offsets = np.flatnonzero(np.diff(rows["item"].to_numpy(), prepend=-1, append=-1))
    hashes = rows["shingle"].to_numpy().view(np.uint64)
    weights = rows["weight"].to_numpy()
    index = ItemIndex(hashes, weights, offsets, options.radius, options.hamming_blocks)
    return width, rows["item_id"].combine_chunks().take(offsets[:-1]), index


def _select_best_windows(
    chunk: pa.RecordBatch,
    offsets: np.ndarray,
    item_ids: pa.Array,
    window_starts: np.ndarray,
    item_indices: np.ndarray,
    similarity: np.ndarray,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(offsets, window_starts, "right") - 1
    order = np.lexsort((window_starts, -similarity))
    best = order[
        np.unique((row_indices << 32 | item_indices)[order], return_index=True)[1]
    ]
    return pa.record_batch(
        {
            "doc_key": chunk["doc_key"].take(row_indices[best]),
            "doc_id": chunk["doc_id"].take(row_indices[best]),
            "item_id": item_ids.take(item_indices[best]),
            "first_word": window_starts[best] - offsets[row_indices[best]],
            "similarity": similarity[best],
        }
    )

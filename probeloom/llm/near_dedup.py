"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Compute every document's signature in one pass, keeping one representative of identical texts.
2. Cluster all signatures within the Hamming radius using a multi-index Hamming join.
3. Fetch only the texts in those clusters and verify matches against their full shingle sets.

No step materializes pairs as rows, and no task holds more than two blocks of a group at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.llm.corpus import select_id_and_text, deduplicate_by_id, drop_by_ids
from probeloom.llm.linking import Linker, PairPredicate
from probeloom.llm.minhash import SignatureScheme, find_shared_buckets
from probeloom.llm.words import (
    Words,
    counts_to_offsets,
    concat_ranges,
    offsets_to_parent_indices,
    sorted_distinct,
    text_chunks,
)
from probeloom.operators.groups import join_lookup
from probeloom.operators.joins import broadcast_if_small, materialize_lookup
from probeloom.sources.scratch import materialize

_MAX_MISS_PROBABILITY = 1e-4


@dataclass(frozen=True)
class NearDuplicateOptions:
    """Matching options. `percent` is the minimum Jaccard similarity of two documents' shingles.

    `block_bytes` only affects the execution plan: a group whose signatures or text exceed it is
    split across tasks.
    """

    shingle_words: int = 5
    percent: int = 80
    scheme: SignatureScheme = SignatureScheme()
    block_bytes: int = 2 * 1024 * 1024

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and percent is from 1 to 100"
            )
        if self.scheme.miss_probability(self.percent / 100) > _MAX_MISS_PROBABILITY:
            raise ValueError(
                f"the scheme would miss links of {self.percent}%; use shorter chunks"
            )

    def shingles_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return Words.between_spaces(texts).shingle_hashes(self.shingle_words)


def find_near_duplicates(
    docs: DataFrame, options: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """Group near duplicates and return (doc_id, n_shingles, component_id, kept) per document.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle
    size forms a single shingle. `component_id` is the smallest id in the connected component, and
    that document is kept.

    Null texts and texts without words have no shingles and no matches. Rows with the same id are
    deduplicated, keeping the longest text. A row with a null id has no matches and no component,
    and is kept. Other columns are ignored, and an empty input returns no rows.
    """
    return _find_near_duplicates(deduplicate_by_id(select_id_and_text(docs)), options)


def drop_near_duplicates(
    docs: DataFrame, options: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """Return one row, with all columns, for each document that `find_near_duplicates` keeps."""
    docs = deduplicate_by_id(docs)
    groups = _find_near_duplicates(select_id_and_text(docs), options)
    return drop_by_ids(docs, groups.filter("NOT kept").select("doc_id"))


def _find_near_duplicates(docs: DataFrame, options: NearDuplicateOptions) -> DataFrame:
    texts = docs.toDF("id", "text")
    scheme = options.scheme
    sketches = materialize(_compute_sketches(texts, options))
    find_unmatchable = partial(_find_unmatchable_ids, texts, sketches, options)
    is_matchable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    digest_counts = (
        sketches.filter(is_matchable).groupBy("digest").agg(F.min("id"), F.count("*"))
    )
    exact_duplicates = (
        digest_counts.toDF("digest", "original", "count")
        .filter("count > 1")
        .drop("count")
    )
    sketches = join_lookup(
        sketches, materialize(exact_duplicates), ["digest"], "left"
    ).withColumn("node", F.coalesce(F.when(is_matchable, F.col("original")), "id"))
    representatives = sketches.filter(is_matchable & (F.col("id") == F.col("node")))

    signature_linker = Linker(
        scheme.within_radius, options.block_bytes, find_unmatchable
    )
    signatures = representatives.select("id", "signature")
    buckets = find_shared_buckets(signatures, scheme)
    clusters = signature_linker.components(buckets, signatures.toDF("id", "payload"))

    jaccard_linker = Linker(
        partial(_build_jaccard_predicate, options),
        options.block_bytes,
        find_unmatchable,
    )
    members = representatives.join(broadcast_if_small(clusters), "node")
    members = materialize(
        members.select(F.col("component").alias("group"), "id", "n_bytes")
    )
    components = jaccard_linker.components(members, texts.toDF("id", "payload"))

    component_id = F.coalesce("component", "node")
    return join_lookup(sketches, components, ["node"], "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, options: NearDuplicateOptions) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            hashes, offsets = options.shingles_of(chunk["text"])
            yield (
                chunk.drop_columns("text")
                .append_column("n_shingles", pa.array(_count_distinct(hashes, offsets)))
                .append_column("signature", options.scheme.sign(hashes, offsets))
            )

    metadata_columns = {
        "digest": F.unhex(F.sha2("text", 256)),
        "n_bytes": F.octet_length("text"),
    }
    schema = "id bigint, digest binary, n_bytes int, n_shingles bigint, signature array<bigint>"
    return texts.withColumns(metadata_columns).mapInArrow(compute_signatures, schema)


def _count_distinct(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count distinct hashes per text in one sort by packing the text index into the high bits."""
    n_texts = len(offsets) - 1
    shift = n_texts.bit_length()
    packed = (
        offsets_to_parent_indices(offsets).view(np.uint64) << (64 - shift)
        | hashes >> shift
    )
    return np.bincount(
        (sorted_distinct(packed) >> (64 - shift)).view(np.int64), minlength=n_texts
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _build_jaccard_predicate(
    options: NearDuplicateOptions, texts: pa.Array, tiles: np.ndarray
) -> PairPredicate:
    """Build an exact Jaccard predicate. Shingles are dictionary-encoded per tile, not hashed."""
    words = Words.between_spaces(texts)
    text_indices = offsets_to_parent_indices(
        words.shingle_bounds(options.shingle_words)
    )
    shingles = tiles[text_indices]
    for column in words.shingle_columns(
        _dictionary_encode(words.strings()) + 1, options.shingle_words
    ):
        shingles = _dictionary_encode(pa.array(shingles << 32 | column))
    text_indices, shingles = np.divmod(
        sorted_distinct(text_indices << 32 | shingles), 1 << 32
    )
    set_sizes = np.bincount(text_indices, minlength=len(texts))
    doc_freq = np.bincount(shingles)

    # Only shingles that occur in multiple texts can be part of an intersection.
    is_shared = doc_freq[shingles] > 1
    shingles, n_shared = shingles[is_shared], np.bincount(
        text_indices[is_shared], minlength=len(texts)
    )
    offsets = counts_to_offsets(n_shared)

    def get_shared_shingles(rows: np.ndarray) -> np.ndarray:
        return shingles[concat_ranges(offsets[rows], n_shared[rows])]

    def meets_threshold(
        overlap: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= options.percent * (
            set_sizes[left] + set_sizes[right] - overlap
        )

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matched = meets_threshold(
            np.minimum(n_shared[left], n_shared[right]), left, right
        )
        left, right = left[matched], right[matched]
        in_left = np.zeros(len(doc_freq), bool)
        in_left[get_shared_shingles(sorted_distinct(left))] = True
        overlap = np.diff(
            counts_to_offsets(in_left[get_shared_shingles(right)])[
                counts_to_offsets(n_shared[right])
            ]
        )
        matched[matched] = meets_threshold(overlap, left, right)
        return matched

    return is_match


def _find_unmatchable_ids(
    texts: DataFrame, sketches: DataFrame, options: NearDuplicateOptions, ids: DataFrame
) -> DataFrame:
    """Return the ids with too many unique shingles to match any other document in `ids`.

    This prunes hot buckets caused by boilerplate that many unrelated documents share. Shingles are
    pre-aggregated within each chunk, so even the most frequent one sends few rows to a task.
    """

    def aggregate_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            hashes, offsets = options.shingles_of(chunk["text"])
            postings = {
                "shingle": hashes.view(np.int64),
                "id": chunk["id"].take(offsets_to_parent_indices(offsets)),
            }
            grouped = pa.table(postings).group_by("shingle", use_threads=False)
            id_ranges = grouped.aggregate([("id", "min"), ("id", "max")])
            yield from id_ranges.select(["shingle", "id_min", "id_max"]).to_batches()

    unique_counts = (
        texts.join(materialize_lookup(ids), "id", "left_semi")
        .mapInArrow(aggregate_shingles, "shingle bigint, id_min bigint, id_max bigint")
        .groupBy("shingle")
        .agg(F.min("id_min").alias("id"), F.max("id_max").alias("last"))
        .filter("id = last")
        .groupBy("id")
        .count()
    )
    too_few_shared = f"100 * (n_shingles - count) < {options.percent} * n_shingles"
    return (
        sketches.join(materialize_lookup(unique_counts), "id")
        .filter(too_few_shared)
        .select("id")
    )

"""Exact deduplication using a three-stage salted aggregation that is robust to data skew.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeloom.llm.corpus import (
    select_id_and_text,
    filter_by_keys,
    deduplicate_by_id,
    drop_by_ids,
)
from probeloom.sources.scratch import materialize

# ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
_WHITESPACE = " \t\n\v\f\r"


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace. Byte-level replacements avoid the decoding a regex would need."""
    for character in _WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = remove_whitespace,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, digest) for every row.

    Rows with identical normalized text form a duplicate group. The row with the most code points
    in its original text is kept, with ties broken by smallest id.

    Texts whose digest occurs once are unique and skip comparison. For the rest, the digest only
    identifies candidates: every stage also groups by the full content, so a hash collision cannot
    merge different texts.

    Null text is treated as empty, and null ids sort last. Identical rows count as separate members,
    so exactly one row per group is kept. Other columns are ignored, and empty input returns no
    rows.
    """
    # Duplicates may also share an id, so the salt includes the row position. Materialize salts
    # before any shuffle so that a retried task sends each row to the same partition.
    n_salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = F.xxhash64("doc_id", F.monotonically_increasing_id())
    salt = F.pmod(row_hash, F.lit(n_salts)).alias("salt")
    texts = select_id_and_text(docs)
    doc_id = F.col("doc_id")

    text_digest = digest(normalize(F.col("text"))).alias("digest")
    digests = materialize(texts.select(doc_id, salt, text_digest))
    candidate_ids = materialize(_ids_with_shared_digest(digests))
    unique_docs = filter_by_keys(digests, doc_id, candidate_ids, "left_anti").select(
        doc_id,
        doc_id.alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "digest",
    )

    rank = F.struct(
        (-F.length("text")).alias("shortness"),
        doc_id.isNull().alias("nameless"),
        doc_id,
        F.monotonically_increasing_id().alias("row"),
    )
    candidates = (
        filter_by_keys(texts, doc_id, candidate_ids, "left_semi")
        .select(salt, rank.alias("rank"), normalize(F.col("text")).alias("content"))
        .withColumn("digest", digest(F.col("content")))
    )
    return unique_docs.unionByName(_assign_canonical_ids(materialize(candidates)))


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = remove_whitespace
) -> DataFrame:
    """Return the documents that `find_exact_duplicates` keeps, preserving all columns.

    Rows are first deduplicated by id, keeping the longest text. Rows with a null id are all kept.
    """
    docs = deduplicate_by_id(docs)
    duplicates = find_exact_duplicates(docs, normalize).filter("NOT kept")
    return drop_by_ids(docs, duplicates.select("doc_id").dropna())


def _ids_with_shared_digest(digests: DataFrame) -> DataFrame:
    salted_counts = digests.groupBy("digest", "salt").count()
    shared_digests = (
        salted_counts.groupBy("digest")
        .agg(F.sum("count").alias("count"), F.collect_list("salt").alias("salts"))
        .filter("count > 1")
        .select("digest", F.explode("salts").alias("salt"))
    )
    return (
        digests.join(shared_digests, ["digest", "salt"], "left_semi")
        .select("doc_id")
        .distinct()
    )


def _assign_canonical_ids(candidates: DataFrame) -> DataFrame:
    """Select the canonical row per content and attach its id to each member with a salted join.

    Spark runs the first aggregation in two phases: each task deduplicates its own rows, then the
    partial results are merged per salt. The final stage sees at most one row per salt and content.
    """
    best_per_salt = candidates.groupBy("digest", "salt", "content").agg(
        F.min("rank").alias("winner"), F.count("*").alias("group_size")
    )
    canonical = best_per_salt.groupBy("digest", "content").agg(
        F.min("winner").alias("winner"),
        F.sum("group_size").alias("group_size"),
        F.collect_list("salt").alias("salt"),
    )
    salted_canonical = canonical.withColumn("salt", F.explode("salt")).hint("merge")
    return candidates.join(salted_canonical, ["digest", "salt", "content"]).select(
        "rank.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank.row") == F.col("winner.row")).alias("kept"),
        "digest",
    )

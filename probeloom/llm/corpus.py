"""Corpus table schemas and helpers for loading, filtering and deduplicating documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.operators.groups import join_lookup
from probeloom.sources.scratch import materialize
from probeloom.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024


def load_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Several copies of each batch are held at once, mostly in off-heap memory that Spark does not track.
    """
    spark.conf.set(
        _BATCH_BYTES_CONFIG_KEY,
        spark.conf.get(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES)),
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def filter_by_keys(
    docs: DataFrame, join_key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Apply a null-safe semi- or anti-join against a materialized single-column table.

    Each document is packed into a struct so that its column names cannot collide with the join key.
    Rows with a skewed key, such as a null id, are not shuffled.
    """
    packed = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    return join_lookup(packed, keys.toDF("key"), ["key"], how).select("row.*")


def drop_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents by id. Documents are shuffled only if `ids` is too large to broadcast."""
    return filter_by_keys(docs, F.col("doc_id"), materialize(ids), "left_anti")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the longest text. All rows with a null id are retained."""
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.filter("count > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    join_key = F.col("doc_id")
    duplicates = filter_by_keys(docs, join_key, duplicate_ids, "left_semi").select(
        F.struct("*").alias("row")
    )
    longest_row = F.max_by("row", F.struct(F.length("row.text"), F.to_json("row")))
    deduplicated = (
        duplicates.groupBy("row.doc_id").agg(longest_row.alias("row")).select("row.*")
    )
    return filter_by_keys(docs, join_key, duplicate_ids, "left_anti").union(
        deduplicated
    )

"""Write and read size-balanced shards, deterministically shuffled by text hash."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probeloom.llm.corpus import text_or_empty
from probeloom.llm.splitters import plan_partitioning
from probeloom.operators.joins import broadcast_if_small
from probeloom.sources.tables import require_absent


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the record terminator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    part_bytes: int | None = None,
) -> DataFrame:
    """Write all documents to `n_shards` directories under a new path, and return `read_shards`.

    Documents are ordered by a seeded hash of their text and range-partitioned at sampled
    boundaries, so a shard's total `record_size` is within one range or one document of the mean
    (2% for up to 655 shards). Identical texts are adjacent and share a shard unless they exceed
    a range's size limit. Each shard is written by multiple tasks, as files holding about
    `part_bytes` of text (default: the input partition size). The texts are shuffled once.

    A null text is treated as empty. Rows with null or duplicate ids are written like any other.
    All columns are preserved, regardless of name. If there are fewer documents than shards, some
    shards are empty.
    """
    spark = docs.sparkSession
    require_absent(spark, path)
    keyed_docs = docs.select(
        F.xxhash64(F.lit(seed), text_or_empty()).alias("major"),
        F.xxhash64(F.lit(seed), "doc_id").alias("minor"),
        record_size().alias("size"),
        F.struct("*").alias("document"),
    )
    plan = plan_partitioning(keyed_docs, n_shards, part_bytes)
    records = (
        plan.distribute(keyed_docs)
        .withColumn("shard", F.expr(f"int(part div {plan.parts_per_shard})"))
        .sortWithinPartitions("shard", "major", "minor")
        .select("document", "part", "shard")
    )
    # A partitioned write of an empty DataFrame would leave no file to infer the schema from.
    partition_columns = [] if docs.isEmpty() else ["shard"]
    one_file_per_part_writer = records.write.option("maxRecordsPerFile", 0).partitionBy(
        *partition_columns
    )
    one_file_per_part_writer.parquet(f"{path}/records", compression="zstd")

    counts = spark.read.parquet(f"{path}/records").groupBy("shard", "part").count()
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("part")
    ) - F.col("count")
    counts.select("part", first_slot.alias("first_slot")).write.parquet(f"{path}/parts")
    return read_shards(spark, path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read shards as (shard, slot, document).

    `slot` is the zero-based position within the shard, and `document` is the original row as a
    struct. Filtering on `shard` prunes the other shards' directories.
    """
    records = spark.read.parquet(f"{path}/records").select("*", "_metadata.row_index")
    parts = broadcast_if_small(spark.read.parquet(f"{path}/parts"))
    slot = F.col("first_slot") + F.col("row_index")
    return records.join(parts, "part").select("shard", slot.alias("slot"), "document")

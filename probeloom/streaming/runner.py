"""File sources and exactly-once sinks shared by the streaming jobs.

Each job stores its checkpoint inside its output directory so that the two stay in sync. Without a
trigger `interval`, a job processes the available data and stops; with one, it keeps running.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from probeloom.sources.revisions import VersionedTables, TableWriter
from probeloom.sources.scratch import materialize, scratch_scope
from probeloom.sources.storage import Location


def read_stream(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream Parquet files from a landing directory, or replay a single file.

    Options such as maxFilesPerTrigger and maxBytesPerTrigger are passed to Spark's file source.
    """
    source = Location(spark, path)
    # The file source accepts a single file only as a glob pattern.
    pattern = f"{source.parent.literal}/{{{source.name}}}" if source.is_file() else path
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def _start_query(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def append_to_table(
    df: DataFrame, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Append to Parquet with Spark's file sink, whose metadata log hides files from failed batches."""
    return _start_query(
        df.writeStream.format("parquet").option("path", output_dir),
        output_dir,
        interval,
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Run `handler` on each micro-batch. It must be idempotent, since batches can be replayed."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return _start_query(
        stream_df.writeStream.foreachBatch(process_batch), output_dir, interval
    )


def write_revision_per_batch(
    stream_df: DataFrame,
    tables: VersionedTables,
    reduce_batch: Callable[[DataFrame], DataFrame],
    update: Callable[[DataFrame, DataFrame, TableWriter], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Commit exactly one revision of `tables` per micro-batch.

    The batch is reduced and materialized, then `update(updates_df, affected_keys_df, write)` writes
    the revision. The batch ID is used as the revision ID, so a batch replayed after a restart is
    not written twice.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate replayed batches too, since stateful operators commit state only when they run.
        updates_df = materialize(reduce_batch(batch_df))
        if tables.has_revision(batch_id):
            return
        affected_keys_df = updates_df.select(tables.key).distinct()
        with tables.revise(affected_keys_df, batch_id) as write:
            update(updates_df, affected_keys_df, write)

    return for_each_batch(stream_df, commit_batch, output_dir, interval)

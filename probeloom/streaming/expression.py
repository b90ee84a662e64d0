"""Upsert releases into the current expression table, tolerating late and duplicate delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from probeloom.plans.incremental import CurrentExpression
from probeloom.streaming.runner import for_each_batch


def start_release_upserts(
    archive_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the `CurrentExpression` table in `output_dir`.

    The merge ignores previously seen rows, so replaying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        CurrentExpression(batch_df.sparkSession, output_dir).merge(batch_df)

    return for_each_batch(archive_df, upsert_batch, output_dir, interval)

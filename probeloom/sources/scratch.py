"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from probeloom.sources.storage import Location

# Small row groups let several tasks read a single task's output in parallel.
_ROW_GROUP_BYTES = 8 * 1024 * 1024

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session can do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="probeloom-"))
    return sc.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> str:
    if scope_dir := _scope.get():
        return scope_dir
    base_dir = get_checkpoint_dir(spark)
    if base_dir not in _application_folders:
        _application_folders[base_dir] = (
            Location(spark, base_dir).application_folder("probeloom").path
        )
    return _application_folders[base_dir]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application ends."""
    return f"{_get_scratch_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the `with` block when it exits."""
    with Location(spark, _get_scratch_folder(spark)).temporary_folder(
        "scope"
    ) as scope_dir:
        token = _scope.set(scope_dir.path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(frame: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to Parquet.

    Spark splits reads by byte size, and duplicate rows compress to almost nothing. Set
    `rows_per_file` to spread such data over many read tasks.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, "table")
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "maxRecordsPerFile": rows_per_file,
    }
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)

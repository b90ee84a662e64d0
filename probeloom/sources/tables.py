"""Parquet I/O for named input tables, stage outputs and resumable stages."""

import hashlib
import io
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from probeloom.schema import TABLE_SCHEMAS, lower_case_headers
from probeloom.sources.scratch import scratch_scope
from probeloom.sources.storage import Location

log = logging.getLogger(__name__)

_FINGERPRINT_FILE = "_recipe.json"


class StaleStageError(ValueError):
    """A completed stage in the work directory was built from different inputs or options."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a known input table from a directory, using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory and lowercase its column names."""
    return lower_case_headers(spark.read.parquet(path))


def create_local_table(
    spark: SparkSession, schema: str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small DataFrame, e.g. of file names, whose exact size is known to the planner."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def build_empty_parquet(schema: str) -> bytes:
    """Build a Parquet file with no rows, which a partitioned Spark write does not produce."""
    buffer = io.BytesIO()
    pq.write_table(to_arrow_schema(StructType.fromDDL(schema)).empty_table(), buffer)
    return buffer.getvalue()


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if Location(spark, path).exists():
        raise FileExistsError(f"output already exists: {path}")


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Snappy-compressed Parquet table and return a DataFrame that reads from it."""
    frame.write.parquet(path, mode="errorifexists", compression="snappy")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def content_digest(frame: DataFrame) -> str:
    """Hash a DataFrame's schema and rows, ignoring row order. Requires one full scan."""
    hash_sum = F.sum(
        F.xxhash64(F.struct("*"), *map(F.isnull, frame.columns)).cast("decimal(38, 0)")
    )
    return _compute_digest([frame.dtypes, frame.agg(hash_sum).first()[0]])


def source_digest(frame: DataFrame) -> str:
    """Hash the file metadata of a whole stored table, or use `content_digest` if it has no files."""
    files = (
        Location(frame.sparkSession, unquote(uri)) for uri in sorted(frame.inputFiles())
    )
    return _compute_digest([file.describe() for file in files] or content_digest(frame))


def _compute_digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:20]


def run_stage(
    spark: SparkSession,
    path: str,
    write: Callable[[str], object],
    config: Mapping[str, object],
    renew: bool = False,
) -> DataFrame:
    """Return the table at `path`, calling `write(path)` first unless a previous run completed it.

    `config` describes the stage's inputs and options, and is stored with the table as a
    fingerprint. A mismatch raises `StaleStageError` unless `renew` is set, in which case the table
    is archived and rebuilt.
    """
    output = Location(spark, path)
    expected = json.dumps(config, sort_keys=True)
    if output.is_finished() and (output / _FINGERPRINT_FILE).exists():
        stored = (output / _FINGERPRINT_FILE).read_bytes().decode()
        if stored == expected:
            log.info("keeping finished table %s", path)
            return read_table(spark, path)
        if not renew:
            raise StaleStageError(
                f"{path} was made from {stored}, not {expected}; use a new folder"
            )
        output.set_aside("superseded")
    elif output.exists():
        log.warning("setting aside unfinished table %s", path)
        output.set_aside()
    with scratch_scope(spark):
        write(path)
    (output / f"{_FINGERPRINT_FILE}.part").write_bytes(expected.encode())
    (output / f"{_FINGERPRINT_FILE}.part").move_to(output / _FINGERPRINT_FILE)
    return read_table(spark, path)

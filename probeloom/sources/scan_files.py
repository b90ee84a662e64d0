"""List scanner files without loading their content, and decode them into readings."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.functions.text import decode_uri
from probeloom.sources.cel_format import CorruptScanError, decode_means
from probeloom.sources.storage import Location
from probeloom.sources.tables import create_local_table

_SCHEMA = "cel_path string, probe bigint, intensity double, error string"
_CELLS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class ScanFiles:
    """A `listing` of (cel_path, modified_at) and a `fetch` function that loads `content` by path."""

    listing: DataFrame
    fetch: Callable[[Sequence[str]], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> "ScanFiles":
        """Create a source from a single CEL file or, recursively, all files in a directory."""

        def fetch(paths: Sequence[str]) -> DataFrame:
            content_df = spark.read.load(
                [Location(spark, p).literal for p in paths], "binaryFile"
            )
            return content_df.withColumnRenamed("path", "cel_path")

        files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        listing_df = files_df.select("path", "modificationTime").toDF(
            "cel_path", "modified_at"
        )
        return cls(
            listing_df.unionByName(
                _find_empty_files(files_df), allowMissingColumns=True
            ),
            fetch,
        )

    @classmethod
    def in_table(cls, files_df: DataFrame) -> "ScanFiles":
        """Create a source from files archived as (cel_path, modified_at, content) rows."""
        listing_df = files_df.select("cel_path", "modified_at")
        return cls(
            listing_df,
            lambda paths: files_df.filter(F.col("cel_path").isin(list(paths))),
        )

    def decode(self, paths: Sequence[str]) -> DataFrame:
        """Decode the given files into (cel_path, probe, intensity, error) rows.

        Probes are numbered from 1 in the chip's row-major order. A corrupt file yields a single
        row with `error` set and no readings. An empty file yields no rows.
        """
        files_df = (
            self.fetch(paths)
            .select("cel_path", "content")
            .filter(F.length("content") > 0)
        )
        return files_df.mapInArrow(_decode_files, _SCHEMA)


def _find_empty_files(files_df: DataFrame) -> DataFrame:
    """Find zero-byte files so they can be reported. Spark lists them but returns no rows for them."""
    uris_df = create_local_table(
        files_df.sparkSession, "uri string", [(uri,) for uri in files_df.inputFiles()]
    )
    empty_files_df = uris_df.join(
        files_df.select(F.input_file_name().alias("uri")), "uri", "left_anti"
    )
    path = F.replace(decode_uri(F.col("uri")), F.lit(":///"), F.lit(":/"))
    return empty_files_df.select(path.alias("cel_path"))


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["cel_path"], batch["content"]):
            try:
                means = decode_means(content.as_py())
            except CorruptScanError as error:
                yield _rows(
                    path, pa.nulls(1, pa.int64()), pa.nulls(1, pa.float64()), str(error)
                )
                continue
            for start in range(0, len(means), _CELLS_PER_BATCH):
                chunk = means[start : start + _CELLS_PER_BATCH].astype(float)
                yield _rows(path, start + 1 + np.arange(len(chunk)), chunk, None)


def _rows(path: pa.Scalar, probes, intensities, error: str | None) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "cel_path": pa.repeat(path, len(probes)),
            "probe": probes,
            "intensity": intensities,
            "error": pa.repeat(pa.scalar(error, pa.string()), len(probes)),
        }
    )

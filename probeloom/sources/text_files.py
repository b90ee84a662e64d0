"""Convert between text files and a table of (file_name, line_no, line).

A file too large for one task is stored as a directory of part files, which are treated as a single
file concatenated in name order. Files ending in .gz are decompressed.
"""

import logging
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import filterfalse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probeloom.functions.text import decode_uri, portable_file_name
from probeloom.operators.groups import sizes_from_counts
from probeloom.operators.joins import materialize_lookup
from probeloom.operators.ordering import distribute
from probeloom.session import map_concurrently
from probeloom.sources.scratch import materialize
from probeloom.sources.storage import Location
from probeloom.sources.tables import create_local_table

log = logging.getLogger(__name__)

_OUTPUT_PREFIX = "output_name="
_PARQUET_MAGIC = b"PAR1\x15"
_METADATA_NAME_PATTERN = re.compile(
    r"_SUCCESS|_staging-\w+|_unfinished|_rejected|_manifest|\..+\.crc"
)
_HIDDEN_PREFIXES = ("_", ".")
_BLOCK_KEYS = ["file_path", "file_block_start"]
_SCHEME_AND_HOST = r"\A[^/]*(?://[^/]*)?"


def classify_files(
    spark: SparkSession, path: str
) -> tuple[dict[str, Location], dict[str, str]]:
    """Return (text files, skip reasons) for a file or directory, both keyed by file name.

    An entry is skipped as 'hidden' if Spark ignores its name, 'unfinished' if another job has not
    completed it, or 'parquet' based on its content. Marker and checksum files are omitted.
    """
    source = Location(spark, path)
    if not source.exists():
        raise FileNotFoundError(path)
    base_dir = source.parent if source.is_file() else source
    names = source.glob("*") if base_dir is source else [source.name]
    finished = base_dir.finished_children()
    files = {}
    skipped = {}
    for name in filterfalse(_METADATA_NAME_PATTERN.fullmatch, names):
        file_name = name.removeprefix(_OUTPUT_PREFIX)
        if name.startswith(_HIDDEN_PREFIXES):
            skipped[file_name] = "hidden"
        elif is_job_output(base_dir / name) and name not in finished:
            skipped[file_name] = "unfinished"
        elif name.endswith(".parquet") and _contains_parquet(base_dir / name):
            skipped[file_name] = "parquet"
        else:
            files[file_name] = base_dir / name
    if skipped:
        log.warning(
            "%s has entries that are not read: %s",
            path,
            dict(Counter(skipped.values())),
        )
    return files, skipped


def list_text_files(spark: SparkSession, path: str) -> dict[str, Location]:
    return classify_files(spark, path)[0]


def is_job_output(file: Location) -> bool:
    """Return whether a probeloom job wrote the file, in which case it may contain escaped fields."""
    return file.name.startswith(_OUTPUT_PREFIX)


def _contains_parquet(entry: Location) -> bool:
    if entry.is_file():
        return entry.read_bytes(len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
    return entry.is_finished() or bool(entry.glob("*.parquet"))


class TextScan:
    """A single parallel scan of files in one directory that numbers the lines matching a predicate.

    Spark reads files in blocks and does not track line numbers. The scan stores matching lines with
    a monotonically increasing ID and only counts the rest. Cumulative line counts over a file's
    blocks then convert each ID to a line number. LF is the only line terminator.
    """

    def __init__(
        self, spark: SparkSession, files: Mapping[str, Location], predicate: Column
    ):
        self._spark, self._files = spark, files
        self._tallies = materialize(
            self._read(files)
            .withColumn("serial", F.monotonically_increasing_id())
            .groupBy(
                *_BLOCK_KEYS,
                F.when(predicate, F.struct("serial", "line")).alias("kept"),
            )
            .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        )
        depth = next(iter(files.values())).absolute_path.count("/")
        name_segment = F.split(
            F.regexp_replace("file_path", _SCHEME_AND_HOST, ""), "/"
        )[depth]
        names = [(name, file.name) for name, file in files.items()]
        cumulative_window = Window.partitionBy("file_name").orderBy(*_BLOCK_KEYS)
        self._blocks = materialize_lookup(
            self._tallies.groupBy(*_BLOCK_KEYS)
            .agg(
                F.sum("n_lines").alias("n_lines"),
                F.max("last_serial").alias("last_serial"),
            )
            .withColumn("stored_name", decode_uri(name_segment))
            .join(
                create_local_table(
                    spark, "file_name string, stored_name string", names
                ),
                "stored_name",
            )
            .withColumn(
                "shift", F.sum("n_lines").over(cumulative_window) - F.col("last_serial")
            )
            .select(*_BLOCK_KEYS, "file_name", "shift")
        )

    def _read(self, file_names: Iterable[str]) -> DataFrame:
        paths = [self._files[name].literal for name in file_names]
        df = self._spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        return df.select(
            *(f"_metadata.{key}" for key in _BLOCK_KEYS), F.col("value").alias("line")
        )

    def numbered_lines(self) -> DataFrame:
        """Return (file_name, line_no, line) for the matching lines, with 1-based line numbers."""
        matched_df = self._tallies.filter(F.isnotnull("kept")).join(
            self._blocks, _BLOCK_KEYS
        )
        line_no = F.col("kept.serial") + F.col("shift")
        return matched_df.select("file_name", line_no.alias("line_no"), "kept.line")

    def all_lines(self, file_names: Iterable[str]) -> DataFrame:
        """Re-read the given files without a shuffle and return (file_name, line) for every line."""
        # Block boundaries may differ between reads, so join on the file path only.
        paths_df = self._blocks.filter(F.col("file_block_start") == 0).select(
            "file_path", "file_name"
        )
        return (
            self._read(file_names)
            .join(paths_df, "file_path")
            .select("file_name", "line")
        )


def write_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write a table of lines as UTF-8 files and return the `file_name` to `stored_name` mapping.

    The two differ only when the original is not a valid file name. If a file is missing line 1, a
    blank line is inserted so that a data line is not mistaken for the header.
    """
    spark = lines_df.sparkSession
    destination = Location(lines_df.sparkSession, output_dir)
    files = materialize(
        lines_df.groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.bool_or(F.col("line_no") == 1).alias("has_header"),
        )
        .withColumn("stored_name", portable_file_name(F.col("file_name")))
    )
    blank_headers_df = files.filter(~F.col("has_header")).select(
        "file_name", F.lit(1), F.lit("")
    )
    all_lines_df = lines_df.select("file_name", "line_no", "line").union(
        blank_headers_df
    )
    sizes = sizes_from_counts(files, ["file_name"], "n_lines")
    names_df = sizes.broadcast(files.select("file_name", "stored_name"))
    sorted_df = (
        distribute(
            all_lines_df.join(names_df, "file_name"),
            ["stored_name"],
            ["line_no"],
            sizes,
        )
        .sortWithinPartitions("stored_name", "line_no")
        .select("stored_name", "line")
    )

    with destination.temporary_folder("_staging") as staging_dir:
        staged = staging_dir / "files"
        sorted_df.write.partitionBy("stored_name").text(staged.path, lineSep="\n")

        def publish_partition(partition: str) -> None:
            name = partition.removeprefix("stored_name=")
            parts = (staged / partition).glob("part-*")
            is_plain_file = len(parts) == 1 and not name.endswith(".gz")
            source = (
                staged / partition / parts[0] if is_plain_file else staged / partition
            )
            source.move_to(destination / name)

        map_concurrently(spark, publish_partition, staged.glob("stored_name=*"))
    return names_df

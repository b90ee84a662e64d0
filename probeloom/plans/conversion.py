"""Convert delimited text files to Snappy Parquet, one restartable output per file.

Files are read twice. The first pass finds headers and invalid lines. The second writes the valid
lines without a shuffle, in one Spark job for all files that have the same header.
"""

import logging
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.functions.text import portable_file_name
from probeloom.operators.flat_lines import (
    FIELD_TYPES,
    FIELDS,
    Delimiter,
    get_invalid_lines,
    get_rejection_reason,
    get_valid_lines,
    split_fields,
    drop_header_lines,
)
from probeloom.schema import TABLE_SCHEMAS
from probeloom.session import map_concurrently
from probeloom.settings import OUTPUTS_PER_STEP
from probeloom.sources.outputs import OutputFolder
from probeloom.sources.scratch import scratch_scope
from probeloom.sources.storage import Location
from probeloom.sources.tab_text import unescape_field
from probeloom.sources.tables import build_empty_parquet, create_local_table
from probeloom.sources.text_files import TextScan, is_job_output, classify_files

log = logging.getLogger(__name__)

_NAMES_SCHEMA = "file_name string, output_name string"
_MANIFEST_SCHEMA = f"{_NAMES_SCHEMA}, columns array<string>"

Header = tuple[str, ...]


def conversion_job(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    delimiter: Delimiter | str = "tab",
    accept: Callable[[str, Header], bool] = lambda file_name, header: True,
) -> DataFrame:
    """Convert one array file or a folder of them, skipping files with a completed output.

    Returns (file_name, action) for every input. The action is 'converted', 'skipped', 'left_out'
    if `accept` rejects the file's name and header, or an exclusion reason from `classify_files`.
    """
    delimiter = Delimiter(delimiter)
    files, excluded = classify_files(spark, input_path)
    folder = OutputFolder(spark, output_folder)
    folder.root.make_folder()
    completed = set(folder.finished())
    output_names = get_output_names(spark, files)
    pending = [name for name in files if output_names[name] not in completed]
    actions = (
        excluded | dict.fromkeys(files, "skipped") | dict.fromkeys(pending, "left_out")
    )
    batch_size = OUTPUTS_PER_STEP.get(spark)
    for start in range(0, len(pending), batch_size):
        batch = {name: files[name] for name in pending[start : start + batch_size]}
        with scratch_scope(spark):
            scanned = _ScannedFiles(spark, batch, delimiter)
            accepted = [
                name for name in batch if accept(name, scanned.headers.get(name, ()))
            ]
            log.info(
                "converting %d of %d files into %s",
                len(accepted),
                len(files),
                output_folder,
            )
            scanned.convert({name: output_names[name] for name in accepted}, folder)
        actions |= dict.fromkeys(accepted, "converted")
    return create_local_table(
        spark, "file_name string, action string", list(actions.items())
    )


def get_output_names(spark: SparkSession, file_names: Iterable[str]) -> dict[str, str]:
    files_df = create_local_table(
        spark, "file_name string", [(name,) for name in file_names]
    )
    output_name = F.concat(portable_file_name(F.col("file_name")), F.lit(".parquet"))
    return dict(files_df.select("file_name", output_name).collect())


class _ScannedFiles:
    """First-pass results for a batch of files. Holds only a small metadata entry per file."""

    def __init__(
        self, spark: SparkSession, files: Mapping[str, Location], delimiter: Delimiter
    ):
        self._files, self._delimiter = files, delimiter
        self._scan = TextScan(
            spark, files, get_rejection_reason(split_fields(delimiter)).isNotNull()
        )
        self.headers = self._first_lines(self._scan)
        # A first line that parses as valid data can only be identified by its line number.
        self._lookalikes = {
            name: file for name, file in files.items() if name not in self.headers
        }
        if self._lookalikes:
            self._full_scan = TextScan(spark, self._lookalikes, F.lit(True))
            self.headers |= self._first_lines(self._full_scan)

    def _first_lines(self, scan: TextScan) -> dict[str, Header]:
        first_lines_df = scan.numbered_lines().filter(F.col("line_no") == 1)
        headers = first_lines_df.select(
            "file_name", split_fields(self._delimiter)
        ).collect()
        return {file_name: tuple(header) for file_name, header in headers}

    def _columns(self, file_name: str) -> Header:
        """Return a file's column names, or the defaults if line 1 is not a valid header."""
        header = self.headers.get(file_name, ())
        if len(header) == len(FIELDS) and file_name not in self._lookalikes:
            return sanitize_column_names(header)
        log.warning(
            "line 1 of %s is no header of four names; using %s", file_name, FIELDS
        )
        return FIELDS

    def _rows(self, file_names: Sequence[str]) -> DataFrame:
        """Return the valid lines of the given files. May also include lines from other files."""
        dfs = []
        if files_with_header := [
            name for name in file_names if name not in self._lookalikes
        ]:
            dfs.append(self._scan.all_lines(files_with_header))
        if len(files_with_header) < len(file_names):
            dfs.append(
                drop_header_lines(self._full_scan.numbered_lines()).drop("line_no")
            )
        return get_valid_lines(reduce(DataFrame.union, dfs), self._delimiter)

    def convert(self, outputs: Mapping[str, str], folder: OutputFolder) -> None:
        """Quarantine each file's invalid lines, then publish its output under the given name."""
        spark = folder.spark
        run_id = f"{time.time_ns()}-{uuid4().hex}"
        entries = [
            (name, output, self._columns(name)) for name, output in outputs.items()
        ]
        manifest_df = create_local_table(spark, _MANIFEST_SCHEMA, entries).coalesce(1)
        rejected_df = get_invalid_lines(
            drop_header_lines(self._scan.numbered_lines()), self._delimiter
        )
        rejected_df = rejected_df.join(manifest_df, "file_name", "left_semi")
        dfs = {
            _get_manifest_folder(spark, folder.root.path): manifest_df,
            get_quarantine_folder(spark, folder.root.path): rejected_df,
        }
        map_concurrently(
            spark, lambda dest: dfs[dest].write.parquet(dest.output(run_id).path), dfs
        )

        by_header: dict[Header, dict[str, str]] = defaultdict(dict)
        for file_name, output_name, columns in entries:
            by_header[columns][file_name] = output_name
        map_concurrently(
            spark, lambda group: self._publish(*group, folder), by_header.items()
        )

    def _publish(
        self, columns: Header, outputs: Mapping[str, str], folder: OutputFolder
    ) -> None:
        entries = [
            (name, outputs[name], is_job_output(self._files[name])) for name in outputs
        ]
        names_df = create_local_table(
            folder.spark, f"{_NAMES_SCHEMA}, escaped boolean", entries
        )
        unescaped_columns = {
            field: F.when(F.col("escaped"), unescape_field(F.col(field))).otherwise(
                F.col(field)
            )
            for field in ("sample", "target")
        }
        output_df = (
            self._rows([*outputs])
            .join(names_df, "file_name")
            .withColumns(unescaped_columns)
            .select(*FIELDS, "output_name")
            .toDF(*columns, "output_name")
        )
        with folder.staging() as staging:
            output_df.write.parquet(
                staging.path, partitionBy="output_name", compression="snappy"
            )
            expected_partitions = {
                folder.output(name).name for name in outputs.values()
            }
            for empty_partition in expected_partitions.difference(staging.glob("*")):
                part_file = staging / empty_partition / "part-00000.parquet"
                part_file.write_bytes(build_empty_parquet(_build_schema(columns)))


def sanitize_column_names(header: Sequence[str]) -> Header:
    """Suffix empty, duplicate or reserved column names with their 1-based position."""
    used_names = {"", "output_name", "_metadata"}
    names = []
    for position, name in enumerate(header, 1):
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        names.append(name)
    return tuple(names)


def _build_schema(columns: Sequence[str]) -> str:
    escaped_names = (name.replace("`", "``") for name in columns)
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in zip(escaped_names, FIELD_TYPES)
    )


def read_converted(spark: SparkSession, output_folder: str) -> DataFrame:
    """All finished outputs as (file_name, sample, probe, target, intensity_value), by position."""
    folder = OutputFolder(spark, output_folder)
    # A file retried after an interrupted run appears in two manifests; use the latest entry.
    manifest_df = (
        _get_manifest_folder(spark, output_folder)
        .read(_MANIFEST_SCHEMA)
        .groupBy("file_name", "output_name")
        .agg(F.max_by("columns", "run"))
    )
    completed = set(folder.finished())
    by_header = defaultdict(list, {FIELDS: []})
    sources = []
    for file_name, output_name, columns in manifest_df.collect():
        if output_name in completed:
            by_header[tuple(columns)].append(output_name)
            sources.append((file_name, output_name))
    dfs = (
        folder.read(_build_schema(columns), names).toDF(*FIELDS, "output_name")
        for columns, names in by_header.items()
    )
    return (
        reduce(DataFrame.union, dfs)
        .join(create_local_table(spark, _NAMES_SCHEMA, sources), "output_name")
        .select("file_name", *FIELDS)
    )


def _get_manifest_folder(spark: SparkSession, output_folder: str) -> OutputFolder:
    return OutputFolder(spark, f"{output_folder}/_manifest", "run")


def get_quarantine_folder(spark: SparkSession, output_folder: str) -> OutputFolder:
    return OutputFolder(spark, f"{output_folder}/_rejected", "run")


def read_rejected(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read this folder's quarantined lines and rejection reasons, deduplicated across runs."""
    schema = f"{TABLE_SCHEMAS['flat_lines']}, reason string"
    return (
        get_quarantine_folder(spark, output_folder).read(schema).drop("run").distinct()
    )

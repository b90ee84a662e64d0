"""Exact round-trip tests for CEL scan files. All files, including corrupt ones, are synthetic."""

import gzip
import os
import struct
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from probeloom.plans.decoding import decoding_job
from probeloom.plans.incremental import CurrentScans
from probeloom.plans.scan_archive import update_expression
from probeloom.queries.sql import statement
from probeloom.queries.workflows import scan_file_report, scan_files_to_expression
from probeloom.settings import OUTPUTS_PER_STEP
from probeloom.sources.cel_format import CorruptScanError, decode_means
from tests.awkward_tables import write_rows
from tests.support import (
    assert_same_rows,
    snapshot_file_metadata,
    override_spark_conf,
    query_as_arrow,
)

# (mean intensity, pixel count) for each cell of a 3x2 chip.
CELLS = [(101.0, 9), (65535.0, 9), (0.0, 9), (7.5, 4), (3.0, 0), (88.25, 9)]
READINGS = [(probe, mean) for probe, (mean, _) in enumerate(CELLS, 1)]


def make_binary_file():
    text_fields = [
        struct.pack("<i", len(text)) + text for text in (b"Cols=3", b"Percentile", b"")
    ]
    cells = [struct.pack("<ffh", mean, 1.5, pixels) for mean, pixels in CELLS]
    header = struct.pack("<5i", 64, 4, 3, 2, 6)
    counts = struct.pack("<4i", 2, 0, 0, 0)
    return b"".join([header, *text_fields, counts, *cells])


def make_text_file():
    cells = [
        f"{i % 3:3}\t{i // 3:3}\t{mean}\t1.5\t{pixels}"
        for i, (mean, pixels) in enumerate(CELLS)
    ]
    lines = [
        "[CEL]",
        "Version=3",
        "",
        "[HEADER]",
        "Cols=3",
        "Rows=2",
        "",
        "[INTENSITY]",
    ]
    lines += ["NumberCells=6", "CellHeader=X\tY\tMEAN\tSTDV\tNPIXELS", *reversed(cells)]
    return "\r\n".join([*lines, "", "[MASKS]"]).encode()


def make_generic_file():
    def encode_wide_string(text):
        return struct.pack(">i", len(text)) + text.encode("utf-16-be")

    means, pixels = zip(*CELLS)
    data_sets = [
        ("Intensity", "f", means),
        ("StdDev", "f", means),
        ("Pixel", "h", pixels),
    ]
    content = struct.pack(">BBiI", 59, 1, 1, 30) + bytes(20)
    content += struct.pack(">IIi", 0, 46, len(data_sets)) + encode_wide_string("")
    for name, type_code, values in data_sets:
        column = encode_wide_string(name) + struct.pack(
            ">bi", 6, struct.calcsize(type_code)
        )
        header = (
            encode_wide_string(name)
            + struct.pack(">iI", 0, 1)
            + column
            + struct.pack(">I", 6)
        )
        data = struct.pack(f">6{type_code}", *values)
        data_offset = len(content) + 8 + len(header)
        content += (
            struct.pack(">II", data_offset, data_offset + len(data)) + header + data
        )
    return content


CONTENT_BY_FORMAT = {
    "binary": make_binary_file(),
    "text": make_text_file(),
    "generic": make_generic_file(),
}
CONTENT_BY_FORMAT |= {
    f"{name}.gz": gzip.compress(content, mtime=0)
    for name, content in CONTENT_BY_FORMAT.items()
}


def test_decodes_all_formats_and_reports_corrupt_files(spark, tmp_path):
    corrupt_files = {
        f"cut {name}": content[:-30] for name, content in CONTENT_BY_FORMAT.items()
    }
    corrupt_files |= {"letter": b"Dear all", "empty + 1": b""}
    corrupt_files["checksum"] = (
        CONTENT_BY_FORMAT["text.gz"][:-8] + bytes(4) + CONTENT_BY_FORMAT["text.gz"][-4:]
    )
    (input_dir := tmp_path / "in" / "day 1").mkdir(parents=True)
    for name, content in (CONTENT_BY_FORMAT | corrupt_files).items():
        (input_dir / name).write_bytes(content)

    readings_df, failures_df = decoding_job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    expected = [
        (f"file:{input_dir}/{name}", *reading)
        for name in CONTENT_BY_FORMAT
        for reading in READINGS
    ]
    assert sorted(readings_df.drop("scanned_at").collect()) == sorted(expected)
    failed_paths = sorted(path for path, _ in failures_df.collect())
    assert failed_paths == sorted(f"file:{input_dir}/{name}" for name in corrupt_files)


@pytest.mark.filterwarnings("ignore")
@hypothesis_settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(
    st.sampled_from(sorted(CONTENT_BY_FORMAT)),
    st.integers(0, 400),
    st.binary(max_size=4),
)
def test_fuzzed_input_raises_only_corrupt_scan_error(file_format, offset, replacement):
    content = bytearray(CONTENT_BY_FORMAT[file_format])
    offset %= len(content)
    content[offset : offset + max(len(replacement), 1)] = replacement
    try:
        means = decode_means(bytes(content))
    except CorruptScanError:
        return
    assert len(means)


def write_file_with_mtime(path, content, mtime):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (mtime, mtime))


def test_rerun_reads_only_new_repaired_and_uncommitted_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for name, content in {
        "a": CONTENT_BY_FORMAT["text"],
        "b": CONTENT_BY_FORMAT["binary"],
        "c": b"[CEL]",
    }.items():
        write_file_with_mtime(input_dir / name, content, 1000)
    with override_spark_conf(spark, {OUTPUTS_PER_STEP.key: 1}):
        decoding_job(spark, str(input_dir), str(output_dir))
    (output_dir / "step=000000001" / "_SUCCESS").unlink()
    write_file_with_mtime(input_dir / "a", b"must not be read again", 1000)
    for name in "cd":
        write_file_with_mtime(input_dir / name, CONTENT_BY_FORMAT["generic"], 2000)

    readings_df, failures_df = decoding_job(spark, str(input_dir), str(output_dir))
    assert failures_df.isEmpty() and spark.read.parquet(
        str(output_dir)
    ).count() == 4 * len(CELLS)
    current_scans = CurrentScans(spark, f"{tmp_path}/current")
    current_scans.merge(readings_df)
    stored_df = current_scans.read().select("sample", "probe", "intensity")
    assert sorted(stored_df.collect()) == [
        (name, *reading) for name in "abcd" for reading in READINGS
    ]


def test_rescans_and_level_change_refresh_expression_table(spark, tmp_path):
    rows = [(probe, "T", "P") for probe in range(1, 7)]
    annotation_df = spark.createDataFrame(
        rows, ["probe", "transcript_cluster", "probeset"]
    )

    def run_update(level):
        expression_df = update_expression(
            f"{tmp_path}/in", annotation_df, level, f"{tmp_path}/out", 3, 1
        )
        return [row[:3] for row in expression_df.collect()]

    write_file_with_mtime(tmp_path / "in/first/s", CONTENT_BY_FORMAT["text"], 1000)
    assert run_update("tc") == [("T", "s", f"file:{tmp_path}/in/first/s")]
    before = snapshot_file_metadata(tmp_path)
    assert run_update("tc") and snapshot_file_metadata(tmp_path) == before
    write_file_with_mtime(tmp_path / "in/second/s", CONTENT_BY_FORMAT["binary"], 2000)
    write_file_with_mtime(tmp_path / "in/third/s", b"[CEL]", 3000)
    assert run_update("ps") == [("P", "s", f"file:{tmp_path}/in/second/s")]


def test_incremental_updates_match_full_run_on_latest_valid_files(
    spark, medium_dir, tmp_path
):
    report = {
        row.cel_path: row for row in scan_file_report(spark, medium_dir).collect()
    }
    files = pq.read_table(f"{medium_dir}/scan_files.parquet").sort_by(
        [("cel_path", "descending")]
    )
    assert (
        len(report) == len(files)
        and sum(bool(row.error) for row in report.values()) == 10
    )

    min_timestamp = datetime.min.replace(tzinfo=timezone.utc)
    valid_files = [
        file for file in files.to_pylist() if report[file["cel_path"]].n_cells
    ]
    valid_files.sort(key=lambda file: file["modified_at"] or min_timestamp)
    latest_by_sample = {
        file["cel_path"].rpartition("/")[2]: file for file in valid_files
    }
    readings = [
        (file["cel_path"], probe, mean, None)
        for file in latest_by_sample.values()
        for probe, mean in enumerate(decode_means(file["content"]).tolist(), 1)
    ]
    write_rows(tmp_path / "raw_intensities.parquet", "raw_intensities", readings)
    for name in ("pmfeature", "featureset", "core_mps"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{medium_dir}/{name}.parquet")

    expression_df = scan_files_to_expression(spark, medium_dir)
    expected = query_as_arrow(tmp_path, statement("scans_to_expression_transcript"))
    assert_same_rows(expression_df.drop("cel_path"), expected)
    path_by_sample = dict(expression_df.select("sample", "cel_path").collect())
    assert path_by_sample == {
        sample: file["cel_path"] for sample, file in latest_by_sample.items()
    }

import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from probeloom.plans.conversion import conversion_job, read_converted, read_rejected
from probeloom.plans.table_conversion import describe_tables, table_conversion_job
from probeloom.plans.workflows import text_to_normalized
from probeloom.settings import OUTPUTS_PER_STEP
from probeloom.sources.outputs import OutputFolder
from probeloom.sources.tab_text import read_tab_text, write_tab_text
from probeloom.sources.text_files import TextScan, list_text_files
from tests.support import snapshot_file_metadata, override_spark_conf

HEADER = "sample\tprobe\tprobeset\tintensity_value\n"


def deliver(directory, files):
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        content = (
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
        (directory / name).write_bytes(content)
    return str(directory)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}\r" if line_no % 7 else "" for line_no in range(1, 3001)]
    input_dir = deliver(
        tmp_path, {"a b+[1]%20.tsv": "\n".join(lines), "c.gz": "one\ntwo\n"}
    )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        scan = TextScan(
            spark, list_text_files(spark, input_dir), ~F.col("line").contains("3")
        )
    expected = [("a b+[1]%20.tsv", index + 1, line) for index, line in enumerate(lines)]
    expected += [("c.gz", 1, "one"), ("c.gz", 2, "two")]
    assert sorted(scan.numbered_lines().collect()) == [
        row for row in expected if "3" not in row[2]
    ]
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": 3100}):
        unfiltered_rows = scan.all_lines(["a b+[1]%20.tsv", "c.gz"]).collect()
    assert sorted(unfiltered_rows) == sorted((name, line) for name, _, line in expected)


def test_outputs_use_snappy_and_preserve_file_and_column_names(spark, tmp_path):
    files = {
        "a.tsv": HEADER + "s\t1\tP\t2.5\n",
        "b.tsv": "ID\tProbe\tgene\tSignal\n",
        "c.tsv": "",
    }
    conversion_job(spark, deliver(tmp_path / "in", files), f"{tmp_path}/new/out")
    part_paths = {
        name: [*tmp_path.glob(f"new/out/output_name={name}.parquet/part-*")]
        for name in files
    }
    (file_a,), (file_b,), (file_c,) = (
        map(pq.ParquetFile, paths) for paths in part_paths.values()
    )
    assert file_a.read().to_pylist() == [
        dict(sample="s", probe=1, probeset="P", intensity_value=2.5)
    ]
    assert file_a.metadata.row_group(0).column(0).compression == "SNAPPY"
    assert file_b.schema.names == ["ID", "Probe", "gene", "Signal"]
    assert file_b.metadata.num_rows == file_c.metadata.num_rows == 0


def test_converts_single_file_and_quarantines_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    text = 'sample,probe,probeset,value\n"s,1",1,P,2\ns,x,P,2\ns,1,"P,2\ns,1,P,two\n'
    input_dir = deliver(tmp_path / "in", {"a.csv": text, "other.csv": text})
    conversion_job(
        spark, f"{input_dir}/a.csv", output_dir := f"{tmp_path}/out", "comma"
    )
    assert read_converted(spark, output_dir).collect() == [
        ("a.csv", "s,1", 1, "P", 2.0)
    ]
    reasons = {
        row.line_no: row.reason for row in read_rejected(spark, output_dir).collect()
    }
    assert reasons == {3: "bad_probe", 4: "field_count", 5: "bad_value"}


def test_restart_converts_only_unfinished_files(spark, tmp_path):
    output_dir = tmp_path / "out"
    input_dir = deliver(tmp_path / "in", {"done": HEADER + "d\t1\tP\t1\n"})
    conversion_job(spark, input_dir, str(output_dir))
    initial_snapshot = snapshot_file_metadata(output_dir)
    deliver(
        tmp_path / "in",
        {"torn": HEADER + "t\t1\tP\t2\n", "new": HEADER + "n\t1\tP\t3\n"},
    )
    deliver(output_dir / "output_name=torn.parquet", {"part-0.parquet": "PAR1"})

    with override_spark_conf(spark, {OUTPUTS_PER_STEP.key: 1}):
        actions = dict(conversion_job(spark, input_dir, str(output_dir)).collect())
    assert actions == {"done": "skipped", "torn": "converted", "new": "converted"}
    assert sorted(
        row["sample"] for row in spark.read.parquet(str(output_dir)).collect()
    ) == list("dnt")
    restart_snapshot = snapshot_file_metadata(output_dir)
    assert initial_snapshot.items() <= restart_snapshot.items()

    assert set(
        dict(conversion_job(spark, input_dir, str(output_dir)).collect()).values()
    ) == {"skipped"}
    assert snapshot_file_metadata(output_dir) == restart_snapshot


def test_unknown_delimiter_and_missing_input_raise_errors(spark, tmp_path):
    with pytest.raises(ValueError, match="pipe"):
        conversion_job(spark, str(tmp_path), f"{tmp_path}/out", "pipe")
    with pytest.raises(FileNotFoundError):
        conversion_job(spark, f"{tmp_path}/absent", f"{tmp_path}/out")


def test_reports_action_for_every_directory_entry(spark, tmp_path):
    row, long_name = "s\t1\tP\t2\n", "x" * 500
    files = {
        "text.parquet": HEADER.replace("probeset", long_name) + row,
        "_a": row,
        ".b": row,
    }
    input_dir = deliver(tmp_path / "in", files)
    spark.range(1).write.parquet(f"{input_dir}/folder.parquet")
    pq.write_table(spark.range(1).toArrow(), f"{input_dir}/file.parquet")
    assert dict(conversion_job(spark, input_dir, f"{tmp_path}/out").collect()) == {
        "text.parquet": "converted",
        "_a": "hidden",
        ".b": "hidden",
        "folder.parquet": "parquet",
        "file.parquet": "parquet",
    }
    assert spark.read.parquet(f"{tmp_path}/out").first()[long_name] == "P"


def test_special_characters_round_trip_through_text_and_conversion(spark, tmp_path):
    names = ["a\tb", "a\r\nb", "␉␊␍", "␛t", "␛e␛", "\\t", "␛\t"]
    schema = "sample string, probe bigint, probeset string, intensity_value double"
    rows = sorted((name, 1, name, 2.0) for name in names)
    df = spark.createDataFrame(rows, schema).withColumn("output_name", F.lit("a"))
    text_outputs = OutputFolder(spark, f"{tmp_path}/text")
    with text_outputs.staging() as staged:
        write_tab_text(df, staged.path, "output_name", "none")
    assert (
        sorted(read_tab_text(text_outputs, schema).drop("output_name").collect())
        == rows
    )
    conversion_job(spark, f"{tmp_path}/text", f"{tmp_path}/out")
    assert (
        sorted(read_converted(spark, f"{tmp_path}/out").drop("file_name").collect())
        == rows
    )


def test_single_table_with_arbitrary_schema_is_written_to_output_path(spark, tmp_path):
    input_dir = deliver(
        tmp_path / "in", {"sheet.csv": 'name,age,dose\n"a ""b""",3,NA\nc,4,0.5\n'}
    )
    table_conversion_job(
        spark, f"{input_dir}/sheet.csv", f"{tmp_path}/new/doses", "comma"
    )
    converted_df = spark.read.parquet(f"{tmp_path}/new/doses")
    assert sorted(converted_df.collect()) == [('a "b"', 3, None), ("c", 4, 0.5)]
    with pytest.raises(FileExistsError):
        table_conversion_job(spark, f"{input_dir}/sheet.csv", input_dir, "comma")


def test_schema_is_inferred_from_all_rows_and_restart_converts_only_new_files(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    mixed_types_tsv = f"n\tN\t\tbig\tnone\n+1\t0\tTRUE\t1\n\n1\t-0.0\tfalse\t{2**63}\r\n2\n1\t2\t3\t4\t5\t6\n"
    input_dir = deliver(
        tmp_path / "in", {"a b": mixed_types_tsv, "headless": "\n1\t2\n"}
    )
    table_conversion_job(spark, input_dir, output_dir := f"{tmp_path}/out")
    initial_snapshot = snapshot_file_metadata(tmp_path / "out")
    deliver(tmp_path / "in", {"rowless": '"x"\n'})
    outputs = table_conversion_job(spark, input_dir, output_dir)

    assert initial_snapshot.items() <= snapshot_file_metadata(tmp_path / "out").items()
    assert sorted(describe_tables(spark, outputs).collect()) == [
        ("a b", 1, "n", "bigint", 3, 0, 2),
        ("a b", 2, "N", "double", 3, 1, 1),
        ("a b", 3, "", "boolean", 3, 1, 2),
        ("a b", 4, "big", "double", 3, 1, 2),
        ("a b", 5, "none", "double", 3, 3, 0),
        ("rowless", 1, '"x"', "string", 0, 0, 0),
    ]
    rejected_df = read_rejected(spark, output_dir).select(
        "file_name", "line_no", "reason"
    )
    assert sorted(rejected_df.collect()) == [
        ("a b", 6, "field_count"),
        ("headless", 2, "no_header"),
    ]


def test_files_with_mismatched_level_are_reported(spark, tmp_path):
    files = {
        "a": HEADER.upper() + "s\t1\tP\t2\n",
        "b": "sample\tprobe\tgene\tx\nt\t1\tG\t9\n",
    }
    input_dir = deliver(tmp_path / "in", files)
    normalized_df = text_to_normalized(spark, input_dir, "ps", f"{tmp_path}/work")
    assert normalized_df.collect() == [("s", 1, "P", 2.0)]
    assert spark.read.parquet(f"{tmp_path}/work/left_out.parquet").collect() == [("b",)]

import gzip
from datetime import datetime

from probeloom.plans.archive import matrix_export_job, typing_job
from probeloom.queries.quality import approx_input_census
from probeloom.schema import TABLE_SCHEMAS
from tests.support import query_as_pandas


def test_exported_part_files_concatenate_into_one_gzip_matrix(spark, tmp_path):
    rows = [("T2", "b", 2.5), ("T1", "a, x", 1.0), ("T1", "B", -3.0), ("T2", "B", 4.0)]
    expression_df = spark.createDataFrame(
        rows, ["transcript_cluster", "sample", "value"]
    )
    matrix_export_job(expression_df, f"{tmp_path}/matrix")
    concatenated = b"".join(
        part.read_bytes() for part in sorted(tmp_path.glob("matrix/part-*.gz"))
    )
    assert gzip.decompress(concatenated).decode().splitlines() == [
        "transcript_cluster\tB\ta, x\tb",
        "T1\t-3.0\t1.0\tNA",
        "T2\t4.0\tNA\t2.5",
    ]


def test_quarantined_values_preserve_raw_text(spark, tmp_path):
    raw_values = [" 7.5 ", " 7,5 ", "NA"]
    rows = [
        ("T", f"s{n}", text, datetime(2024, 1, 1)) for n, text in enumerate(raw_values)
    ]
    archive_df = spark.createDataFrame(rows, TABLE_SCHEMAS["expression_archive"])
    typed_df, quarantined_df = typing_job(
        archive_df, f"{tmp_path}/typed", f"{tmp_path}/others"
    )
    assert [row.value for row in typed_df.collect()] == [7.5]
    statuses = dict(quarantined_df.select("text", "status").collect())
    assert statuses == {" 7,5 ": "malformed", "NA": "missing"}


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows = approx_input_census(spark, data_dir).collect()
    assert [row.level for row in rows] == [
        "transcript_cluster",
        "probeset",
        "transcript_cluster",
    ]
    for table, level, n_rows, *estimates in rows:
        keys = ("sample", "probe", level, f"({level}, sample)")
        count_exprs = ", ".join(f"count(DISTINCT {key})" for key in keys)
        total, *exact_counts = query_as_pandas(
            data_dir, f"SELECT count(*), {count_exprs} FROM {table}"
        ).iloc[0]
        assert n_rows == total
        assert all(
            abs(estimate - n) <= 0.02 * n
            for estimate, n in zip(estimates, exact_counts)
        )

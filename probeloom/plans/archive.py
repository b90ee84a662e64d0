"""Jobs for released expression data: parse legacy text values and export the wide matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.operators.expression import (
    EXPRESSION_KEYS,
    parse_finite_value,
    classify_value,
    pivot_to_wide_matrix,
)
from probeloom.operators.groups import estimate_task_count
from probeloom.session import map_concurrently
from probeloom.sources.scratch import materialize
from probeloom.sources.tab_text import NULL_TEXT, escape_field
from probeloom.sources.tables import require_absent, write_table


def typing_job(
    archive_df: DataFrame, typed_path: str, quarantine_path: str
) -> list[DataFrame]:
    """Write finite values to a typed table and quarantine other rows with their original text.

    Both outputs are deduplicated. Returns the two tables as written.
    """
    classified_df = archive_df.withColumn("status", classify_value())
    parsed_value = parse_finite_value().alias("value")
    typed_df = classified_df.filter("status = 'ok'").select(
        *EXPRESSION_KEYS, "released_at", parsed_value
    )
    quarantine_df = classified_df.filter("status != 'ok'").select(
        *EXPRESSION_KEYS, "released_at", F.col("value").alias("text"), "status"
    )
    outputs = [
        (typed_df.distinct(), typed_path),
        (quarantine_df.distinct(), quarantine_path),
    ]
    return map_concurrently(
        archive_df.sparkSession, lambda output: write_table(*output), outputs
    )


def matrix_export_job(expression_df: DataFrame, output_dir: str) -> DataFrame:
    """Export a cluster-by-sample expression matrix as gzipped TSV and return its rows.

    Part files are written in parallel. Concatenated in filename order, they form one gzip file
    that starts with the header line and lists the clusters in byte order.
    """
    spark = expression_df.sparkSession
    require_absent(spark, output_dir)
    expression_df = materialize(expression_df)
    matrix = pivot_to_wide_matrix(expression_df)
    rows_df = materialize(matrix.rows)

    samples = F.sort_array(F.collect_list(F.struct("column_no", "sample")))["sample"]
    header_line = F.concat_ws(
        "\t", F.lit("transcript_cluster"), F.transform(samples, escape_field)
    )
    header_sort_key = F.lit(None).cast("string")
    header_df = matrix.columns.agg(
        header_sort_key.alias("transcript_cluster"), header_line.alias("line")
    )
    values_tsv = F.array_join(
        F.col("sample_values").cast("array<string>"), "\t", NULL_TEXT
    )
    body_df = rows_df.select(
        "transcript_cluster",
        F.concat_ws("\t", escape_field(F.col("transcript_cluster")), values_tsv),
    )
    (
        header_df.union(body_df)
        .repartitionByRange(
            estimate_task_count(spark, expression_df.count()), "transcript_cluster"
        )
        .sortWithinPartitions("transcript_cluster")
        .select("line")
        .write.text(output_dir, compression="gzip")
    )
    return rows_df

"""Convert delimited tables of any schema to Snappy Parquet, with types inferred from whole files.

Types are inferred in one pass per batch of files, and files with the same schema share one write.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from probeloom.functions.text import is_decimal, parent_name
from probeloom.operators.flat_lines import (
    MISSING,
    Delimiter,
    split_all_fields,
    is_blank,
)
from probeloom.operators.joins import materialize_lookup
from probeloom.plans.conversion import (
    get_output_names,
    get_quarantine_folder,
    sanitize_column_names,
)
from probeloom.session import map_concurrently
from probeloom.settings import OUTPUTS_PER_STEP
from probeloom.sources.scratch import scratch_scope
from probeloom.sources.storage import Location
from probeloom.sources.tables import create_local_table
from probeloom.sources.text_files import TextScan, list_text_files

log = logging.getLogger(__name__)

_INTEGER = r"\A[+-]?[0-9]++\z"
_REPORT_SCHEMA = (
    "file_name string, column_no int, column_name string, data_type string, "
    "n_rows bigint, n_null bigint, n_distinct bigint"
)


class _Field(NamedTuple):
    name: str
    kind: str


def table_conversion_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    delimiter: Delimiter | str = "tab",
) -> dict[str, Location]:
    """Convert one file to exactly `output_path`, or a folder's files to `<name>.parquet` under it.

    Line 1 is the header. A column is bigint if all its values are integers, otherwise double or
    boolean if all non-null values match that type, and string otherwise. Missing fields are null.
    Lines with malformed quotes or extra fields, and files without a valid header, are quarantined;
    call `read_rejected` on the output folder to read them. Completed outputs are skipped.

    Returns the output locations keyed by file name.
    """
    delimiter = Delimiter(delimiter)
    target = Location(spark, output_path)
    files = list_text_files(spark, input_path)
    if Location(spark, input_path).is_file():
        if target.exists() and not target.glob("part-*.parquet"):
            raise FileExistsError(f"{output_path} exists and is no earlier output")
        folder, output_names = target.parent, dict.fromkeys(files, target.name)
    else:
        folder, output_names = target, get_output_names(spark, files)
    folder.make_folder()
    completed = folder.finished_children()
    pending = [name for name in files if output_names[name] not in completed]
    batch_size = OUTPUTS_PER_STEP.get(spark)
    for start in range(0, len(pending), batch_size):
        with scratch_scope(spark):
            batch = {name: files[name] for name in pending[start : start + batch_size]}
            _convert_files(
                TextScan(spark, batch, ~is_blank()).numbered_lines(),
                delimiter,
                folder,
                output_names,
            )
    completed = folder.finished_children()
    if invalid_files := [name for name in files if output_names[name] not in completed]:
        log.warning(
            "%d files have no usable header, among them %s",
            len(invalid_files),
            invalid_files[0],
        )
    return {
        name: folder / output_names[name]
        for name in files
        if output_names[name] in completed
    }


def _convert_files(
    lines: DataFrame,
    delimiter: Delimiter,
    folder: Location,
    output_names: Mapping[str, str],
) -> None:
    spark = lines.sparkSession
    parsed = lines.withColumn(
        "fields", F.explode_outer(F.array(split_all_fields(delimiter)))
    )
    headers = parsed.filter("line_no = 1").select(
        "file_name", F.col("fields").alias("header")
    )
    headers = materialize_lookup(headers.dropna())
    reject_reason = (
        F.when(F.isnull("header"), "no_header")
        .when(F.isnull("fields"), "bad_quotes")
        .when(F.size("fields") > F.size("header"), "field_count")
    )
    validated = parsed.join(headers, "file_name", "left").withColumn(
        "reason", reject_reason
    )
    rejected = validated.filter(F.isnotnull("reason")).select(*lines.columns, "reason")
    rejected.write.parquet(
        get_quarantine_folder(spark, folder.path).output(uuid4().hex).path
    )

    def get_field_or_null(_name: Column, index: Column) -> Column:
        return F.when(~F.get("fields", index).isin(*MISSING), F.get("fields", index))

    rows = validated.filter("reason IS NULL AND line_no > 1")
    rows = rows.select(
        "file_name", F.transform("header", get_field_or_null).alias("values")
    )
    outputs_by_schema: dict[tuple[_Field, ...], dict[str, Location]] = defaultdict(dict)
    for file_name, header, dtypes in headers.join(
        _infer_types(rows), "file_name", "left"
    ).collect():
        schema = tuple(map(_Field, header, dtypes or ["string"] * len(header)))
        outputs_by_schema[schema][file_name] = folder / output_names[file_name]
    map_concurrently(
        spark, lambda group: _publish(rows, *group, folder), outputs_by_schema.items()
    )


def _infer_types(rows: DataFrame) -> DataFrame:
    """Infer column types, returning (file_name, kinds) for each file that has data rows."""
    value = F.col("value")
    is_integer = F.when(value.rlike(_INTEGER), value.try_cast("bigint")).isNotNull()
    inferred_type = (
        F.when(F.bool_and(is_integer), "bigint")
        .when(F.bool_and(value.isNull() | is_decimal(value)), "double")
        .when(F.bool_and(value.rlike(r"(?i)\A(?:true|false)\z")), "boolean")
        .otherwise("string")
    )
    return (
        rows.select("file_name", F.posexplode("values").alias("place", "value"))
        .groupBy("file_name", "place")
        .agg(inferred_type.alias("kind"))
        .groupBy("file_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "kind")))["kind"].alias(
                "kinds"
            )
        )
    )


def _publish(
    rows: DataFrame,
    schema: tuple[_Field, ...],
    outputs: Mapping[str, Location],
    folder: Location,
) -> None:
    """Write all files that share a schema, keeping the unsanitized column names as metadata."""
    spark = rows.sparkSession
    sanitized_names = sanitize_column_names([field.name for field in schema])
    columns = [
        F.col("values")[index]
        .try_cast(dtype)
        .alias(sanitized_name, metadata={"header": name})
        for index, ((name, dtype), sanitized_name) in enumerate(
            zip(schema, sanitized_names)
        )
    ]
    output_ids = create_local_table(
        spark, "output_name int, file_name string", [*enumerate(outputs)]
    )
    table = rows.join(output_ids, "file_name").select(*columns, "output_name")
    with folder.temporary_folder("_staging") as staging:
        table.write.parquet(
            (staging / "all").path, partitionBy="output_name", compression="snappy"
        )
        for output_id, output in enumerate(outputs.values()):
            staged = staging / "all" / f"output_name={output_id}"
            if not staged.exists():
                table.drop("output_name").limit(0).write.parquet(
                    staged.path, compression="snappy"
                )
            staged.publish_as(output)


def describe_tables(spark: SparkSession, outputs: Mapping[str, Location]) -> DataFrame:
    """Profile each stored column: its name, type, and row, null and distinct counts."""

    def read_schema_json(output: Location) -> str:
        return spark.read.parquet(output.literal).schema.json()

    outputs_by_schema: dict[str, dict[str, Location]] = defaultdict(dict)
    for name, schema in zip(
        outputs, map_concurrently(spark, read_schema_json, outputs.values())
    ):
        outputs_by_schema[schema][name] = outputs[name]
    reports = (
        _describe_same_schema_tables(spark, group)
        for group in outputs_by_schema.values()
    )
    return reduce(DataFrame.union, reports, create_local_table(spark, _REPORT_SCHEMA))


def _describe_same_schema_tables(
    spark: SparkSession, outputs: Mapping[str, Location]
) -> DataFrame:
    table = spark.read.parquet(*(output.literal for output in outputs.values()))
    schema = table.schema
    # Adding zero normalizes -0.0 to 0.0, so they count as one distinct value.
    string_columns = [
        (F.col(f"c{n}") + 0.0 if dtype == "double" else F.col(f"c{n}")).cast("string")
        for n, (_, dtype) in enumerate(table.dtypes)
    ]
    counts = (
        table.select("*", parent_name(F.col("_metadata.file_path")))
        .toDF(*(f"c{n}" for n in range(len(schema))), "output")
        .select(
            "output", F.posexplode(F.array(*string_columns)).alias("place", "value")
        )
        .groupBy("output", (F.col("place") + 1).alias("column_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("value")).alias("n_null"),
            F.count_distinct("value").alias("n_distinct"),
        )
    )
    metadata_rows = [
        (output.name, name, column_no, field.metadata.get("header", field.name), dtype)
        for name, output in outputs.items()
        for column_no, (field, (_, dtype)) in enumerate(zip(schema, table.dtypes), 1)
    ]
    metadata_schema = "output string, file_name string, column_no int, column_name string, data_type string"
    report = create_local_table(spark, metadata_schema, metadata_rows).join(
        counts, ["output", "column_no"], "left"
    )
    return report.fillna(0).select(StructType.fromDDL(_REPORT_SCHEMA).names)

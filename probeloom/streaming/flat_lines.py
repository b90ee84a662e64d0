"""Parse a stream of lines from tab-separated array files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from probeloom.operators.flat_lines import (
    FIELD_TYPES,
    FIELDS,
    Delimiter,
    get_invalid_lines,
    get_valid_lines,
    is_comma_separated,
    drop_header_lines,
)
from probeloom.schema import TABLE_SCHEMAS
from probeloom.streaming.runner import append_to_table


class ConvertedLinesSink:
    """Appends valid lines to a typed table and invalid lines to a quarantine table.

    Fields are parsed by position, so the job is stateless and a file's header may arrive last.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._rows_path = f"{output_dir}/rows"
        self._quarantine_path = f"{output_dir}/quarantine"

    def start(
        self, lines_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        lines_df = drop_header_lines(lines_df).filter(~is_comma_separated())
        return [
            append_to_table(
                get_valid_lines(lines_df, Delimiter.TAB), self._rows_path, interval
            ),
            append_to_table(
                get_invalid_lines(lines_df, Delimiter.TAB),
                self._quarantine_path,
                interval,
            ),
        ]

    def read(self) -> DataFrame:
        fields = ", ".join(
            f"{name} {dtype}" for name, dtype in zip(FIELDS, FIELD_TYPES)
        )
        schema = f"file_name string, line_no bigint, {fields}"
        return self._spark.read.schema(schema).parquet(self._rows_path)

    def read_quarantine(self) -> DataFrame:
        schema = f"{TABLE_SCHEMAS['flat_lines']}, reason string"
        return self._spark.read.schema(schema).parquet(self._quarantine_path)

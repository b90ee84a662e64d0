"""Read and write the TSV format that analysis tools expect: unquoted, with a header and NA for null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from probeloom.sources.outputs import OutputFolder

NULL_TEXT = "NA"

# Unquoted fields cannot contain tabs or line breaks. These, and the escape character itself, are
# encoded as the escape character followed by a letter. All other characters are left unchanged.
_ESCAPE = "␛"
_ESCAPE_SEQUENCES = {_ESCAPE: "␛e", "\t": "␛t", "\n": "␛n", "\r": "␛r"}


def escape_field(name: Column) -> Column:
    """Escape tabs, line breaks and the escape character for use in a TSV field."""
    for char, escaped in _ESCAPE_SEQUENCES.items():
        name = F.replace(name, F.lit(char), F.lit(escaped))
    return name


def unescape_field(field: Column) -> Column:
    """Reverse the escaping applied by `escape_field`."""
    unescaped = field
    for char, escaped in reversed(_ESCAPE_SEQUENCES.items()):
        unescaped = F.replace(unescaped, F.lit(escaped), F.lit(char))
    return F.when(field.contains(_ESCAPE), unescaped).otherwise(field)


def write_tab_text(
    df: DataFrame, path: str, partition_by: str, compression: str
) -> None:
    """Write one TSV directory per `partition_by` value, without repartitioning the DataFrame."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name != partition_by
    ]
    df.withColumns(
        {name: escape_field(F.col(name)) for name in string_cols}
    ).write.options(
        sep="\t",
        header=True,
        quote="",
        comment="\n",
        nullValue=NULL_TEXT,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        compression=compression,
    ).partitionBy(
        partition_by
    ).csv(
        path
    )


def read_tab_text(
    folder: OutputFolder, schema: str, output_names: Sequence[str] | None = None
) -> DataFrame:
    """Read the output of `write_tab_text`. 'NA' is parsed as null except in string columns."""
    struct = StructType.fromDDL(schema)
    fields = F.col("fields")
    columns = [
        (
            unescape_field(fields[index]).alias(field.name)
            if field.dataType == StringType()
            else F.nullif(fields[index], F.lit(NULL_TEXT))
            .cast(field.dataType)
            .alias(field.name)
        )
        for index, field in enumerate(struct)
    ]
    return (
        folder.read("value string", output_names, file_format="text")
        .filter(F.col("value") != "\t".join(struct.names))
        .select(F.split("value", "\t").alias("fields"), folder.key)
        .select(*columns, folder.key)
    )

"""Parse and validate the lines of array text files, given as (file_name, line_no, line).

Line 1 of a file is its header. Every other non-empty line holds sample, probe, target and
intensity, in that order. One trailing carriage return is ignored and whitespace is not trimmed.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeloom.functions.text import is_decimal
from probeloom.operators.joins import materialize_lookup
from probeloom.schema import Level

FIELDS = ("sample", "probe", "target", "intensity_value")
FIELD_TYPES = ("string", "bigint", "string", "double")

# Markers for a missing value.
MISSING = ("", "NA", "NaN")

# Headers required for normalization, in addition to a target column.
REQUIRED_HEADERS = ("SAMPLE", "PROBE", "INTENSITY_VALUE")

_PROBE_PATTERN = r"\A[0-9]{1,18}\z"

# A field is either quoted or contains no quotes. Matching lines are rewritten as unquoted fields
# separated by line feeds, which is safe because no field can contain a line feed.
_CSV_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
_CSV_LINE_PATTERN = r"\A" + ",".join([_CSV_FIELD_PATTERN] * len(FIELDS)) + r"\z"
_UNQUOTED_FIELDS_REPLACEMENT = "$1$2\n$3$4\n$5$6\n$7$8"


class Delimiter(Enum):
    """Comma-separated fields may be quoted. In tab-separated files, quotes are literal text."""

    TAB = "tab"
    COMMA = "comma"


def is_comma_separated() -> Column:
    """Check for a .csv extension. In mixed-format input, only these files are comma-separated."""
    return F.col("file_name").endswith(".csv")


def _strip_trailing_cr() -> Column:
    line = F.col("line")
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(delimiter: Delimiter) -> Column:
    """Split `line` into fields. A line with malformed quoting is returned as a single field."""
    text = _strip_trailing_cr()
    if delimiter is Delimiter.TAB:
        return F.split(text, "\t", len(FIELDS) + 1)
    unquoted = F.replace(
        F.regexp_replace(text, _CSV_LINE_PATTERN, _UNQUOTED_FIELDS_REPLACEMENT),
        F.lit('""'),
        F.lit('"'),
    )
    simple_split = F.split(text, ",", len(FIELDS) + 1)
    return F.when(text.contains('"'), F.split(unquoted, "\n")).otherwise(simple_split)


def split_all_fields(delimiter: Delimiter) -> Column:
    """Split `line` into any number of fields, returning null if its quoting is malformed."""
    text = _strip_trailing_cr()
    if delimiter is Delimiter.TAB:
        return F.split(text, "\t")

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = text.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
    )
    simple_split = F.when(~text.contains('"'), F.split(text, ","))
    return simple_split.when(has_valid_quoting, F.transform(fields, unquote))


def is_blank() -> Column:
    return F.col("line").isin("", "\r")


def get_rejection_reason(fields: Column) -> Column:
    """Return the reason these fields fail validation, or null if they are valid."""
    _, probe, _, value = (F.get(fields, index) for index in range(len(FIELDS)))
    return (
        F.when(~F.array_size(fields).eqNullSafe(len(FIELDS)), "field_count")
        .when(~probe.rlike(_PROBE_PATTERN), "bad_probe")
        .when(~value.isin(*MISSING) & ~is_decimal(value), "bad_value")
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") != 1)


def parse_lines(lines: DataFrame, delimiter: Delimiter) -> DataFrame:
    """Parse non-empty lines into typed columns, with a rejection `reason` for invalid lines.

    Each line is validated independently, so this also works on streaming DataFrames.
    """
    typed_cols = []
    for index, (name, data_type) in enumerate(zip(FIELDS, FIELD_TYPES)):
        field = F.get("fields", index)
        typed_cols.append(
            F.when(~field.isin(*MISSING), field).try_cast(data_type).alias(name)
        )
    # The generator blocks predicate pushdown, so each line is split once, not once per reference.
    return (
        lines.filter(~is_blank())
        .withColumn("fields", F.explode_outer(F.array(split_fields(delimiter))))
        .select(
            *lines.columns,
            *typed_cols,
            get_rejection_reason(F.col("fields")).alias("reason"),
        )
    )


def get_valid_lines(lines: DataFrame, delimiter: Delimiter) -> DataFrame:
    return (
        parse_lines(lines, delimiter).filter(F.isnull("reason")).drop("line", "reason")
    )


def get_invalid_lines(lines: DataFrame, delimiter: Delimiter) -> DataFrame:
    return parse_lines(lines, delimiter).filter(F.isnotnull("reason")).drop(*FIELDS)


def get_rejected_lines(lines: DataFrame, delimiter: Delimiter) -> DataFrame:
    """Return the invalid lines of complete files, marking copies of line 1 as 'repeated_header'."""
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", _strip_trailing_cr().alias("header")
    )
    reason = F.when(
        _strip_trailing_cr() == F.col("header"), "repeated_header"
    ).otherwise(F.col("reason"))
    return (
        get_invalid_lines(drop_header_lines(lines), delimiter)
        .join(materialize_lookup(headers), "file_name", "left")
        .select(*lines.columns, reason.alias("reason"))
    )


def _normalize_header(field: Column) -> Column:
    """Strip one pair of enclosing quotes from a header and convert it to upper case."""
    return F.upper(F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1"))


def describe_files(lines: DataFrame) -> DataFrame:
    """Infer each file's level from its header and check that it is valid for normalization."""
    separator = F.when(is_comma_separated(), ",").otherwise("\t")
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"))
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name",
        F.transform(F.split(_strip_trailing_cr(), separator), _normalize_header).alias(
            "names"
        ),
    )
    names = F.coalesce("names", F.array())
    level = F.coalesce(
        *(F.when(F.array_contains(names, lvl.name), lvl.name) for lvl in Level)
    )
    missing_headers = F.array_except(F.lit(list(REQUIRED_HEADERS)), names)
    return line_counts.join(headers, "file_name", "left").select(
        "file_name",
        level.alias("level"),
        F.array_join(missing_headers, ",").alias("missing_headers"),
        (level.isNotNull() & (F.size(missing_headers) == 0)).alias("accepted"),
        "n_lines",
    )

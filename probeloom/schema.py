"""Table schemas, target levels and column validation shared by all stages."""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "pmfeature": "fid bigint, fsetid bigint, x int, y int",
    "featureset": "fsetid bigint, man_fsetid string, set_type string",
    "core_mps": "fsetid bigint, transcript_cluster_id string",
    "sample_sheet": (
        "sample string, study string, batch string, tissue string, diagnosis string, "
        "is_reference boolean, note string"
    ),
    "raw_intensities": "cel_path string, probe bigint, intensity double, scanned_at timestamp",
    "scan_files": "cel_path string, modified_at timestamp, content binary",
    "flat_lines": "file_name string, line_no bigint, line string",
    "corrected_transcripts": (
        "sample string, probe bigint, transcript_cluster string, intensity_value double"
    ),
    "corrected_probesets": "sample string, probe bigint, probeset string, intensity_value double",
    "normalized_probes": (
        "sample string, probe bigint, probeset string, transcript_cluster string, "
        "normalized_intensity_value double"
    ),
    "expression_archive": (
        "transcript_cluster string, sample string, value string, released_at timestamp"
    ),
}


class HeaderError(ValueError):
    """Raised when a table is missing a required column."""


class Level(Enum):
    """The target level that probes are summarized to. Members are in order of precedence."""

    TRANSCRIPT_CLUSTER = "tc"
    PROBESET = "ps"

    @property
    def column(self) -> str:
        """Name of the column that holds this level's targets."""
        return self.name.lower()


def find_column(df: DataFrame, *candidates: str) -> str:
    """Return the first lowercase candidate that matches a column of `df`, ignoring case."""
    column_names = {name.lower() for name in df.columns}
    for candidate in candidates:
        if candidate in column_names:
            return candidate
    raise HeaderError(
        f"expected a column {' or '.join(candidates)}, found {df.columns}"
    )


def infer_level(df: DataFrame) -> Level:
    """Infer the level from column names, preferring transcript clusters if both are present."""
    return Level[find_column(df, *(level.column for level in Level)).upper()]


def resolve_level(df: DataFrame, level: Level | str | None) -> Level:
    """Return the requested level ('tc' or 'ps'), or infer it from column names if None."""
    return infer_level(df) if level is None else Level(level)


def conform_schema(df: DataFrame, **column_types: str) -> DataFrame:
    """Cast the given columns and lowercase their names, failing fast if any is missing."""
    return df.withColumns(
        {
            name: F.col(find_column(df, name)).cast(dtype)
            for name, dtype in column_types.items()
        }
    )


def upper_case_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.upper() for name in df.columns))


def lower_case_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))

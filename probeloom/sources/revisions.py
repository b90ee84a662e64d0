"""Versioned Parquet tables with atomic, group-level updates."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.operators.joins import broadcast_if_small
from probeloom.sources.outputs import OutputFolder
from probeloom.sources.scratch import materialize
from probeloom.sources.tables import write_table

_GROUPS, _SNAPSHOT = "groups", "snapshot"

# Snapshot the group-to-revision mapping at this interval. Reads start from the latest snapshot.
_REVISIONS_PER_SNAPSHOT = 16

# Writes a DataFrame to the named table in the pending revision and returns the stored table.
TableWriter = Callable[[str, DataFrame], DataFrame]


class VersionedTables:
    """Tables updated by replacing whole groups of rows, such as all rows of one array.

    Each update appends a numbered revision with the new rows of the affected groups, so its cost
    scales with the update size, not the table size. A group's current rows come from the latest
    revision that lists it. Revisions are immutable and visible only once committed, so a failure
    at any point leaves the previous state readable. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, schemas: Mapping[str, str]
    ):
        self.spark = spark
        self.key = key
        key_schema = f"{key} string"
        self._schemas = {
            **schemas,
            _GROUPS: key_schema,
            _SNAPSHOT: f"{key_schema}, owner string",
        }
        self._revisions = OutputFolder(spark, path, "revision")

    def has_revision(self, revision_id: int) -> bool:
        return self._revisions.output(_format_revision(revision_id)).is_finished()

    def _read(self, table: str, revisions: list[str]) -> DataFrame:
        return self._revisions.read(self._schemas[table], revisions, subfolder=table)

    def _owners(self, revisions: list[str]) -> DataFrame:
        snapshot_end = len(revisions) - len(revisions) % _REVISIONS_PER_SNAPSHOT
        groups_df = self._read(_GROUPS, revisions[max(snapshot_end - 1, 0) :])
        if snapshot_end:
            groups_df = groups_df.union(
                self._read(_SNAPSHOT, [revisions[snapshot_end - 1]]).drop("revision")
            )
        return groups_df.groupBy(self.key).agg(F.max("revision").alias("revision"))

    def read(self, table: str, groups_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows of the given groups (default: all), scanning only their revisions."""
        revisions = self._revisions.finished()
        if not revisions or (len(revisions) == 1 and groups_df is None):
            return self._read(table, revisions).drop("revision")
        index_df = self._owners(revisions)
        if groups_df is not None:
            index_df = index_df.join(groups_df, self.key, "left_semi")
        index_df = materialize(index_df)
        df = self._read(table, _distinct_revisions(index_df))
        current_df = df.join(
            broadcast_if_small(index_df), index_df.columns, "left_semi"
        )
        return current_df.select(df.columns).drop("revision")

    def read_summary(self, table: str) -> DataFrame:
        """Read the latest version of a table that every revision rewrites in full."""
        return self._read(table, self._revisions.finished()[-1:]).drop("revision")

    @contextmanager
    def revise(
        self, groups_df: DataFrame, revision_id: int | None = None
    ) -> Iterator[TableWriter]:
        """Replace the given groups with the rows written inside the `with` block."""
        committed = self._revisions.finished()
        if revision_id is None:
            revision_id = 1 + max(map(int, committed), default=-1)
        with self._revisions.staging() as staging_dir:
            revision_dir = (
                staging_dir / self._revisions.output(_format_revision(revision_id)).name
            )

            def write(table: str, df: DataFrame) -> DataFrame:
                return write_table(df, (revision_dir / table).path)

            write(_GROUPS, groups_df.select(self.key))
            if (len(committed) + 1) % _REVISIONS_PER_SNAPSHOT == 0:
                write(
                    _SNAPSHOT,
                    self._owners(committed).withColumnRenamed("revision", "owner"),
                )
            yield write

    def superseded_paths(self) -> list[str]:
        """Return the paths of revisions with no current rows, for manual archiving or deletion."""
        revisions = self._revisions.finished()
        active = set(_distinct_revisions(self._owners(revisions)))
        return [
            self._revisions.output(name).path
            for name in revisions[:-1]
            if name not in active
        ]


def _format_revision(revision_id: int) -> str:
    return f"{revision_id:012d}"


def _distinct_revisions(index_df: DataFrame) -> list[str]:
    return sorted(
        row.revision for row in index_df.select("revision").distinct().collect()
    )

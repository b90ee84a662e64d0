"""A directory of independently committed outputs, such as one per array."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from probeloom.session import map_concurrently
from probeloom.sources.storage import Location
from probeloom.sources.tables import create_local_table


class OutputFolder:
    """A directory of outputs named `<key>=<name>`, which Spark reads as one partitioned table.

    Outputs are written to a hidden staging directory, moved into place and then committed with a
    marker. Only marked outputs count as finished, so this is safe even on stores without atomic
    directory renames. Committed outputs are never modified. Names must be portable file names.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "output_name"):
        self.spark = spark
        self.root = Location(spark, path)
        self.key = key

    def output(self, name: str) -> Location:
        return self.root / f"{self.key}={name}"

    def finished(self) -> list[str]:
        prefix = f"{self.key}="
        children = self.root.finished_children()
        return sorted(
            child.removeprefix(prefix) for child in children if child.startswith(prefix)
        )

    def set_aside_unfinished(self) -> None:
        """Hide outputs that an interrupted run moved into place but did not commit."""
        for partition in (
            set(self.root.glob(f"{self.key}=*")) - self.root.finished_children()
        ):
            (self.root / partition).set_aside()

    def finished_table(self) -> DataFrame:
        """Return a snapshot of the committed output names as a DataFrame."""
        return create_local_table(
            self.spark, f"{self.key} string", [(name,) for name in self.finished()]
        )

    def unfinished(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose partition key has no committed output."""
        return df.join(self.finished_table(), self.key, "left_anti")

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a staging path for output partitioned by the key, and commit it on success."""
        with self.root.temporary_folder("_staging") as temp_dir:
            staging_dir = temp_dir / "outputs"
            yield staging_dir

            def commit_partition(partition: str) -> None:
                (staging_dir / partition).publish_as(self.root / partition)

            map_concurrently(
                self.spark, commit_partition, staging_dir.glob(f"{self.key}=*")
            )

    def read(
        self,
        schema: str,
        names: Sequence[str] | None = None,
        subfolder: str = "",
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read the named outputs, or all committed ones, with the key as the last column."""
        names = self.finished() if names is None else names
        schema = f"{schema}, {self.key} string"
        if not names:
            return create_local_table(self.spark, schema)
        paths = [(self.output(name) / subfolder).literal for name in names]
        return self.spark.read.load(
            paths, file_format, schema, basePath=self.root.path, **options
        )

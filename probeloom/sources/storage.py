"""Path operations for any file system accessible to the Spark session."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

# Marker file that Spark creates once an output directory is fully written.
SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        child = Location(self.spark, f"{self.path}/{name}")
        # All children share the Path class and FileSystem, so reuse them to avoid JVM calls.
        child._path_class, child._files = self._path_class, self._files
        return child

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _handle(self):
        return self._path_class(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self._files.makeQualified(self._handle).getParent().toString()
        )

    @property
    def absolute_path(self) -> str:
        """The absolute path, without the URI scheme and host."""
        return self._files.makeQualified(self._handle).toUri().getPath()

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, so Spark readers match it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def is_finished(self) -> bool:
        return (self / SUCCESS_MARKER).exists()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        matches = self._files.globStatus(self._path_class(f"{self.literal}/{pattern}"))
        if not matches:
            return []
        jvm = self.spark._jvm
        depth = pattern.count("/") + 1
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        # Fetch all paths as a single string to avoid several JVM calls per path.
        path_iter = getattr(
            jvm, "org.apache.commons.collections4.iterators.ArrayIterator"
        )(paths)
        joined = getattr(jvm, "org.apache.commons.lang3.StringUtils").join(
            path_iter, "\0\0"
        )
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined.split("\0\0")
        )

    def finished_children(self) -> set[str]:
        return {match.rpartition("/")[0] for match in self.glob(f"*/{SUCCESS_MARKER}")}

    def describe(self) -> str:
        """Return the full path, file count, size and modification time, for change detection."""
        summary = self._files.getContentSummary(self._handle)
        status = self._files.getFileStatus(self._handle)
        return (
            f"{status.getPath().toString()} ({summary.getFileCount()} files, "
            f"{summary.getLength()} bytes, modified at {status.getModificationTime()})"
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def move_to(self, destination: "Location") -> None:
        if destination.exists():
            raise FileExistsError(destination.path)
        if not self._files.rename(self._handle, destination._handle):
            raise OSError(f"could not move {self.path} to {destination.path}")

    def publish_as(self, output: "Location") -> None:
        """Move this directory to `output` and add a success marker, unless `output` already has one."""
        if output.exists():
            if output.is_finished():
                return
            output.set_aside()
        self.move_to(output)
        self._files.createNewFile((output / SUCCESS_MARKER)._handle)

    def set_aside(self, reason: str = "unfinished") -> None:
        """Archive a previous run's output in a hidden sibling directory so this path can be reused."""
        archive_dir = self.parent / f"_{reason}" / uuid4().hex
        archive_dir.make_folder()
        self.move_to(archive_dir / self.name)

    def read_bytes(self, limit: int = 2**31 - 1) -> bytes:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readNBytes(limit))
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._files.create(self._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _new_folder(self, prefix: str) -> "Location":
        subdir = self / f"{prefix}-{uuid4().hex}"
        subdir.make_folder()
        return subdir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator["Location"]:
        """Create a uniquely named subdirectory and delete it when the `with` block exits."""
        temp_dir = self._new_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._handle, True)

    def application_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the Spark application exits."""
        app_dir = self._new_folder(prefix)
        self._files.deleteOnExit(app_dir._handle)
        return app_dir

"""Helpers for small files and directories on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of path segments below the file system root."""
        return self._system.makeQualified(self._path(path)).depth()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory."""
        return self._system.isDirectory(self._path(path))

    def matches(self, pattern: str) -> Iterator[str]:
        """Return the paths matching a glob pattern, in reverse lexicographic order."""
        statuses = self._system.globStatus(self._path(pattern)) or ()
        return (
            statuses[index].getPath().toString()
            for index in reversed(range(len(statuses)))
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def claim(self, directory: str, filename: str, content: str) -> bool:
        """Atomically create a directory with one file. Return False if another writer won the race.

        Uses a directory rename, which never overwrites its destination. A file rename does on some
        file systems.
        """
        staging_dir = f"{directory}.{uuid4().hex}.draft"
        self.publish(f"{staging_dir}/{filename}", content.encode())
        self._system.rename(self._path(staging_dir), self._path(directory))
        return self.read_text(f"{directory}/{filename}") == content

    def session_folder(self) -> str:
        """Create a directory under the root that is deleted when the Spark application exits."""
        directory = self._new_folder()
        self._system.deleteOnExit(self._path(directory))
        return directory

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Yield a new directory under the root and delete it when the context exits."""
        directory = self._new_folder()
        try:
            yield directory
        finally:
            self._system.delete(self._path(directory), True)

    def _new_folder(self) -> str:
        directory = f"{self._root}/lettermend-{uuid4().hex}"
        self._system.mkdirs(self._path(directory))
        return directory

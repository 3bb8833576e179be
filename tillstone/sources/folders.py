"""Lightweight metadata operations on any file system Spark supports (HDFS, object stores, local disk)."""

import contextlib
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_type(location)
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._fs.makeQualified(path).toString()

    def _path(self, relative_path: str):
        return self._path_type(f"{self.location}/{relative_path}")

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.location}/")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._path_type(self.location))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths matching ``pattern``, sorted by name."""
        return [
            self._relative(status)
            for status in self._fs.globStatus(self._path(pattern)) or []
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last path matching ``pattern`` in name order, or None if nothing matches."""
        matches = self._fs.globStatus(self._path(pattern))
        return self._relative(matches[-1]) if matches else None

    def read_text(self, relative_path: str) -> str:
        """Read the entire contents of a small text file."""
        stream = self._fs.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, relative_path: str, text: str) -> None:
        """Write a new file atomically. Raise ``FileExistsError`` instead of overwriting an existing file."""
        temp_path = self._path(f"{relative_path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(relative_path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.location}/{relative_path}")

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is removed when the application exits; return its location."""
        child = self._new_child(prefix)
        self._fs.deleteOnExit(child)
        return child.toString()

    @contextlib.contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is removed when the ``with`` block exits; yield its location."""
        location, cleanup = self.removable_child(prefix)
        try:
            yield location
        finally:
            cleanup()

    def removable_child(self, prefix: str) -> tuple[str, Callable[[], object]]:
        """Create a uniquely named subfolder; return its location and a function that removes it."""
        child = self._new_child(prefix)
        return child.toString(), lambda: self._fs.delete(child, True)

    def _new_child(self, prefix: str):
        child = self._path(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        return child

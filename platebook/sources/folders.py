"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

# Rename overwrites the destination on some file systems, so serialize renames within the process.
_RENAME_LOCK = Lock()


class Folder:
    """A directory, with file operations on paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def _path(self, name: str):
        return self._to_path(f"{self.uri}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._path(name))

    def is_file(self) -> bool:
        """Return whether this path is a file rather than a directory."""
        return self._files.isFile(self._to_path(self.uri))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern))
        if not statuses:
            return []
        # Fetching one joined string from the JVM is much faster than one Py4J call per path.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        return sorted(path.removeprefix(f"{self.uri}/") for path in listing.split("\0"))

    def size_of(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            # Read the file back: where rename overwrites, another process may have won the race.
            if (
                not self.has(name)
                and self._files.rename(temp_path, self._path(name))
                and self.read_text(name) == text
            ):
                return
        self._files.delete(temp_path, False)
        error_type = FileExistsError if self.has(name) else OSError
        raise error_type(f"Could not create {self.uri}/{name}")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Intended for directories the caller has just created."""
        self._files.delete(self._path(name), True)

"""File operations for any Hadoop-compatible file system."""

import hashlib
import re

from pyspark.sql import SparkSession

STATUS_FIELDS = re.compile(r"(?:path|length|modification_time)=[^;]*")


class FileSystem:
    """Thin Hadoop FileSystem wrapper for operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, location: str):
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = hadoop.Path
        self._paths_of = hadoop.FileUtil.stat2Paths
        self._as_sequence = spark._jvm.scala.Predef.genericWrapArray
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        paths = self._lines(
            self._paths_of(self._files.listStatus(self._path(directory)))
        )
        return [path.rpartition("/")[2] for path in paths]

    def fingerprint(self, path: str) -> str:
        """Hash the metadata of a file or a directory's entries to detect additions and rewrites."""
        statuses = self._lines(self._files.listStatus(self._path(path)))
        metadata = sorted(map(STATUS_FIELDS.findall, statuses))
        return hashlib.sha256(repr(metadata).encode()).hexdigest()

    def create_empty(self, path: str) -> None:
        self._files.create(self._path(path), False).close()

    def rename(self, src_path: str, dst_path: str) -> None:
        """Move a file created by the current write to its final path."""
        if not self._files.rename(self._path(src_path), self._path(dst_path)):
            raise OSError(f"could not rename {src_path} to {dst_path}")

    def discard(self, path: str) -> None:
        """Recursively delete a uniquely named file or directory created by the current write."""
        self._files.delete(self._path(path), True)

    def _lines(self, java_array) -> list[str]:
        """Convert a Java array to strings, joining in the JVM to avoid a Py4J call per element."""
        return [
            line
            for line in self._as_sequence(java_array).mkString("\n").split("\n")
            if line
        ]

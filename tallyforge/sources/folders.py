"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of a file or subdirectory under this directory."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or directory named ``name`` exists."""
        return self._files.exists(self._locate(name))

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file."""
        return self.has(name) and self._files.getFileStatus(self._locate(name)).isFile()

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )

    def bytes_in(self, name: str) -> int:
        """Return the total size in bytes of the files in a subdirectory."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if ``name`` already exists."""
        temp_path = self._locate(f"{name}.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(self.child(name))

    def make_scratch(self, prefix: str) -> str:
        """Create a uniquely named temporary subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_dir = self._locate(name)
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return self.child(name)

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))

"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class Folder:
    """A directory on any filesystem the Spark session is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def resolved(self) -> str:
        """Return the path with any ViewFS mount point resolved to the underlying filesystem."""
        is_mounted = self.path.startswith("viewfs:") and self.exists()
        return (
            self._fs.resolvePath(self._child("")).toString()
            if is_mounted
            else self.path
        )

    def create(self) -> None:
        self._fs.mkdirs(self._child(""))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._child("")).getLength()

    def subfolders(self, name: str = "") -> list[str]:
        """Return the immediate subdirectory names, or an empty list if the directory is missing."""
        if not self.exists(name):
            return []
        entries = self._fs.listStatus(self._child(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_edges(self, name: str, num_bytes: int) -> tuple[bytes, bytes]:
        """Return the first and last ``num_bytes`` bytes of a file."""
        size = self._fs.getFileStatus(self._child(name)).getLen()
        stream = self._fs.open(self._child(name))
        try:
            head = bytes(stream.readNBytes(num_bytes))
            stream.seek(max(size - num_bytes, 0))
            return head, bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        return False

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Create a uniquely named temporary subdirectory and delete it on exit."""
        temp_dir = self._child(f"scratch-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

"""Directory listing and small metadata file I/O on any file system that Spark can read."""

from __future__ import annotations

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Generate a directory name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def literal_path(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


# Directories created by this run. Deletion is restricted to these and their contents.
_created_in_this_run: set[str] = set()


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports file paths."""
        return self._files.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._root):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.child(name)))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def modified_at(self, name: str) -> datetime:
        status = self._files.getFileStatus(self._hadoop_path(self.child(name)))
        return datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)

    def signature(self, name: str) -> str:
        """Return a fingerprint that changes on a rewrite or when part files are added or removed."""
        summary = self._files.getContentSummary(self._hadoop_path(self.child(name)))
        return (
            f"{summary.getFileCount()} {summary.getLength()} {self.modified_at(name)}"
        )

    def new_child(self, prefix: str) -> str:
        """Return a unique subdirectory name and register it as safe for this run to delete."""
        name = prefix + unique_name()
        _created_in_this_run.add(f"{self.qualified_path()}/{name}")
        return name

    def add_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        path = self.child(prefix + unique_name())
        self._files.mkdirs(self._hadoop_path(path))
        self._files.deleteOnExit(self._hadoop_path(path))
        return path

    def is_own(self, name: str) -> bool:
        """Return whether `name` is, or is under, a directory this run registered via `new_child`."""
        return (
            f"{self.qualified_path()}/{name.partition('/')[0]}" in _created_in_this_run
        )

    def remove_own(self, name: str) -> None:
        if not self.is_own(name) or ".." in name.split("/"):
            raise PermissionError(f"{self.child(name)} was not made by this run")
        self._files.delete(self._hadoop_path(self.child(name)), True)

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._hadoop_path(self.child(f".{unique_name()}"))
        target_path = self._hadoop_path(self.child(name))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.child(name))

"""File operations that Spark's readers and writers lack, for any Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory whose entries are addressed by relative path. No operation overwrites."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._fs.makeQualified(hadoop_path).toString()

    def path(self, name: str) -> str:
        """Return an entry's fully qualified path. An already qualified path is left unchanged."""
        return name if ":/" in name else f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """List the entries that match a glob pattern."""
        return [self._name_of(status) for status in self._matches(pattern)]

    def changed_at(self, pattern: str) -> int:
        """Return the latest modification time of the entries matching a glob, in milliseconds."""
        return max(
            (status.getModificationTime() for status in self._matches(pattern)),
            default=0,
        )

    def older_than(self, name: str, pattern: str) -> list[str]:
        """List the entries that match a glob pattern and were last modified before ``name``."""
        cutoff_ms = self._fs.getFileStatus(self._entry(name)).getModificationTime()
        older = (
            status
            for status in self._matches(pattern)
            if status.getModificationTime() < cutoff_ms
        )
        return [self._name_of(status) for status in older]

    def make(self, name: str) -> None:
        """Create a directory if it does not exist."""
        self._fs.mkdirs(self._entry(name))

    def make_temporary(self) -> str:
        """Create a randomly named directory, deleted on application exit, and return its path."""
        name = f"temporary-{uuid.uuid4().hex}"
        self.make(name)
        self._fs.deleteOnExit(self._entry(name))
        return self.path(name)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, data: bytes) -> None:
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(bytearray(data))
        finally:
            stream.close()

    def publish(self, staged_name: str, name: str) -> None:
        """Rename a fully written entry to its final name, which must not already exist."""
        target = self._entry(name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.exists(target) and self._fs.rename(
            self._entry(staged_name), target
        ):
            return
        if self._fs.exists(target):
            raise FileExistsError(self.path(name))
        raise OSError(f"could not rename {self.path(staged_name)} to {self.path(name)}")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._entry(pattern)) or ()

    def _name_of(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.root}/")

    def _entry(self, name: str):
        return self._path_type(self.path(name))

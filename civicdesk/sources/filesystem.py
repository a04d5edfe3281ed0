"""Hadoop file system operations that Spark's readers and writers lack. None of them deletes data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(location)
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._system.makeQualified(path).toString()

    def _child(self, name: str):
        return self._path_class(f"{self.location}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether this location, or the given relative path, exists."""
        return self._system.exists(self._child(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or the given subdirectory."""
        entries = (
            self._system.listStatus(self._child(subdir)) if self.exists(subdir) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def n_bytes(self, name: str = "") -> int:
        """Return the total size in bytes of the files in this directory or the given subdirectory."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def modified_at(self) -> datetime:
        """Return the last modification time of this location."""
        return datetime.fromtimestamp(
            self._system.getFileStatus(self._child("")).getModificationTime() / 1000,
            UTC,
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_folder(self, name: str) -> None:
        """Create a subdirectory if it does not already exist."""
        self._system.mkdirs(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within this directory, failing if the target already exists."""
        target = self._child(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"cannot create {target.toString()}")

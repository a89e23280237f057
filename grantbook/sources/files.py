"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

# Spark writes this marker to an output directory once the write completes. Some clusters disable
# it, so writers whose output is checked for the marker enable it with the option below.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


class InputError(ValueError):
    """An input is missing, partially written, malformed or lacks a required column."""


class FileInfo(NamedTuple):
    """A file's path, size in bytes and modification time."""

    path: str
    size: int
    modified: int


class Location:
    """A file or directory, resolved with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(self._settings)

    def address(self) -> str:
        """Return the fully qualified URI, regardless of how the path was specified."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._system.isDirectory(self._path)

    def data_files(self) -> list[FileInfo]:
        """List this file, or the files directly in this directory, skipping those Spark ignores."""
        if not self.exists():
            return []
        return sorted(
            FileInfo(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._system.listStatus(self._path)
            if status.isFile() and not status.getPath().getName().startswith(("_", "."))
        )

    def total_size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file with ``text``."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file with ``content``."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def copy_to(self, target: Location) -> None:
        """Copy this file to ``target``, overwriting it if it exists."""
        delete_source, overwrite = False, True
        self._hadoop.fs.FileUtil.copy(
            self._system,
            self._path,
            target._system,
            target._path,
            delete_source,
            overwrite,
            self._settings,
        )


class TemporaryFolder(Location):
    """A new, randomly named directory under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/grantbook-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` if ``path`` is a directory without a success marker."""
    marker = Location(spark, f"{path}/{SUCCESS_MARKER}")
    if Location(spark, path).is_folder() and not marker.exists():
        raise InputError(
            f"Input {path} is half written: it has no {SUCCESS_MARKER} marker"
        )


def require_columns(
    path: str, available: Sequence[str], required: Sequence[str]
) -> None:
    """Raise ``InputError`` if any of the ``required`` columns is missing."""
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(
            f"Input {path} lacks the required columns {', '.join(missing)}"
        )

"""File metadata operations on any file system Spark is configured for. This module does not handle table data."""

from __future__ import annotations

import json
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException", "FileNotFoundException")
_SEPARATOR = "\n//"


def _java_array_to_strings(spark: SparkSession, java_array: Any) -> list[str]:
    """Convert a Java array to strings in bulk, avoiding one JVM call per element."""
    joined = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(java_array)
        .mkString(_SEPARATOR)
    )
    return joined.split(_SEPARATOR) if joined else []


def list_input_files(df: DataFrame) -> list[str]:
    """Return the URLs of the files that Spark listed for a scan, including empty files."""
    return _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


class HadoopPath:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def usage(self) -> tuple[int, int]:
        """Return the data file count and total bytes under the folder, or zeros if it does not exist."""
        if not self.exists():
            return 0, 0
        summary = self._files.getContentSummary(self._path)
        return (
            summary.getFileCount() - self.child("_SUCCESS").exists(),
            summary.getLength(),
        )

    def absolute_path(self) -> str:
        """Return the absolute path without a scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def names(self) -> list[str]:
        """List the folder's entries sorted by name, excluding the hidden ones that Spark also ignores."""
        if not self.exists():
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        names = (
            path.rpartition("/")[2]
            for path in _java_array_to_strings(self.spark, paths)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def set_modified(self, epoch_millis: int) -> None:
        self._files.setTimes(self._path, epoch_millis, -1)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Parse a small JSON file. Return None if it is missing or partially written."""
        try:
            return json.loads(self.read_text()) if self.exists() else None
        except ValueError:
            return None
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                not in _PARTIAL_WRITE_ERRORS
            ):
                raise
            return None

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file. Not atomic: readers may see a partial write."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file atomically."""
        temp_file = HadoopPath(self.spark, f"{self.path}.draft")
        temp_file.write_text(text)
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)


class DoubleBufferedJsonStore:
    """A store for a small JSON value that a single writer updates repeatedly.

    Writes alternate between two files, so the previous value stays readable if a write is in progress or fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._slots = [HadoopPath(spark, f"{path}/{slot}") for slot in range(2)]

    def read(self) -> Any:
        """Return the last value written, or None."""
        return self._latest()[1]

    def write(self, value: Any) -> None:
        version = self._latest()[0] + 1
        self._slots[version % 2].write_text(json.dumps([version, value]))

    def _latest(self) -> tuple[int, Any]:
        """Return the latest version and value once two reads agree, since a writer switching slots could hide it."""
        previous_entries = None
        while (
            entries := [slot.read_json() for slot in self._slots]
        ) != previous_entries:
            previous_entries = entries
        return max(
            filter(None, entries), key=lambda entry: entry[0], default=(-1, None)
        )


class ManagedFolder(HadoopPath):
    """A folder created by this process and deleted on exit, unless it must survive a crash (``outlives_process``)."""

    def __init__(self, spark: SparkSession, path: str, outlives_process: bool = False):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        if not outlives_process:
            self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

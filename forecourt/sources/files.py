"""Helpers for small text files on any Hadoop-compatible file system, and table size estimates."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system, resolved from its URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_of(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers other than Spark."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self._root, name))

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(
            self._path_of(self._root, name)
        ).getLength()

    def subfolders(self, name: str) -> list[str]:
        entries = self._files.listStatus(self._path_of(self._root, name))
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path_of(self._root, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        final_path = self._path_of(self._root, name)
        temp_path = self._path_of(self._root, f".{uuid.uuid4().hex}.pending")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(final_path.toString())


class ScratchFolder(Folder):
    """A temporary directory under `parent`, uniquely named so that it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def remove(self) -> None:
        self._files.delete(self._root, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._root)


def stored_bytes(df: DataFrame) -> int:
    """Return the size of a scan's input files from plan statistics, without running a job.

    Spark reports a very large value if the source's size is unknown.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())

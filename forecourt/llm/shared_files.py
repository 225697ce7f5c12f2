"""Direct reads and writes to shared storage from Python workers.

This gives tasks access to data that is too large to broadcast, without collecting it. The shared
directory can be a local mount or on any file system that PyArrow supports, such as HDFS or S3.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from forecourt.workspace import materialize

# Well below the Linux limit of 65,530 memory mappings per process.
MAX_MAPPED_FILES = 2**14


def write_file(uri: str, *parts: bytes | np.ndarray) -> None:
    """Write a file atomically. If a task runs twice, the first attempt's file is kept."""
    filesystem, path = _locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.pending"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for part in parts:
            stream.write(part if isinstance(part, bytes) else part.tobytes())
    if filesystem.get_file_info(path).is_file:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, path)


@functools.lru_cache(MAX_MAPPED_FILES)
def mapped_file(uri: str) -> pa.Buffer:
    """Memory-map an immutable file. Workers on the same machine share its pages."""
    with pa.memory_map(_local_path(uri)) as mapping:
        return mapping.read_buffer()


class SideTable:
    """A table of any size that every task can scan in batches."""

    def __init__(self, files: Iterable[str]):
        self._files = sorted(files)

    @classmethod
    def of(cls, df: DataFrame) -> SideTable:
        return cls(map(unquote, materialize(df.hint("rebalance")).inputFiles()))

    def batches(self, batch_size: int) -> Iterator[pa.RecordBatch]:
        """Yield all rows in batches of at most `batch_size`, coalescing small batches."""
        buffer, buffered_rows = [], 0
        for batch in self._stored_batches(batch_size):
            if buffered_rows + len(batch) > batch_size:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
            buffer.append(batch)
            buffered_rows += len(batch)
        if buffered_rows:
            yield pa.concat_batches(buffer)

    def _stored_batches(self, batch_size: int) -> Iterator[pa.RecordBatch]:
        for uri in self._files:
            with pq.ParquetFile(_local_path(uri)) as parquet_file:
                yield from parquet_file.iter_batches(batch_size, use_threads=False)


def _local_path(uri: str) -> str:
    """Return a local path for a shared file.

    A remote file is downloaded once into the executor's SparkFiles directory. That copy is only a
    cache: if the executor is lost, its replacement downloads the file again.
    """
    filesystem, path = _locate(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return path
    cache_path = os.path.join(
        SparkFiles.getRootDirectory(), hashlib.sha256(uri.encode()).hexdigest()
    )
    if not os.path.exists(cache_path):
        with filesystem.open_input_stream(path, compression=None) as stream:
            write_file(cache_path, stream.read())
    return cache_path


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow file system and a path within it."""
    if re.match(r"(?!file:)[\w+.-]+://", uri):
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", uri))

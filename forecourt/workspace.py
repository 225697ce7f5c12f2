"""Utilities for persisting intermediate results across executor loss and improving parallelism."""

from __future__ import annotations

import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import partial
from importlib import resources
from pathlib import Path
from typing import TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from forecourt.session import settings
from forecourt.sources.files import ScratchFolder, stored_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_PARTITION_BYTES = 128 * 2**20
_MAX_OPEN_FILES_PER_TASK = 32
_PACKAGE_ARCHIVE_NAME = f"{__package__}.zip"
_ship_package_lock = threading.Lock()

T = TypeVar("T")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which all executors can access.

    If none is configured, only local sessions fall back to a temporary directory, deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = ScratchFolder(spark, tempfile.gettempdir())
        temp_dir.create()
        temp_dir.remove_on_exit()
        checkpoint_dir = temp_dir.path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Create a shared scratch directory, deleted on application exit, and return its full URI."""
    scratch_dir = ScratchFolder(spark, shared_folder(spark))
    scratch_dir.create()
    scratch_dir.remove_on_exit()
    return scratch_dir.uri


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, preserving the partitioning."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, let each task keep one file open per output partition, up to a limit.

    Spark would otherwise first sort all of a task's rows by partition, possibly spilling to disk.
    """
    return settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES_PER_TASK}
    )


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write `rows` to a Parquet table that is deleted on application exit, and read it back.

    This costs slightly more than a checkpoint but gives Spark accurate size statistics, so the
    table is broadcast in a join only if it is small and estimates do not compound in a loop.
    `split_by` partitions the table by that column, enabling partition pruning.
    """
    spark = rows.sparkSession
    scratch_dir = ScratchFolder(spark, shared_folder(spark))
    with use_concurrent_writers(spark) if split_by else nullcontext():
        rows.write.parquet(scratch_dir.path, partitionBy=split_by)
    scratch_dir.remove_on_exit()
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def temporary_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but read the table back with `spark` and delete it after the block."""
    scratch_dir = ScratchFolder(spark, shared_folder(spark))
    try:
        rows.write.parquet(scratch_dir.path)
        yield spark.read.schema(rows.schema).parquet(scratch_dir.path)
    finally:
        scratch_dir.remove()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it has already been shipped.

    The archive is written under the SparkFiles root, from which Spark serves it to each executor.
    """
    sc = spark.sparkContext
    with _ship_package_lock:
        if not any(path.endswith(f"/{_PACKAGE_ARCHIVE_NAME}") for path in sc.listFiles):
            path = Path(
                SparkFiles.getRootDirectory(), "outgoing", _PACKAGE_ARCHIVE_NAME
            )
            path.parent.mkdir(exist_ok=True)
            _zip_package(path)
            sc.addPyFile(str(path))


def _zip_package(path: Path) -> None:
    pending = [(__package__, resources.files(__package__))]
    with zipfile.ZipFile(path, "w") as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count. Passing it explicitly prevents AQE coalescing."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(
    rows: DataFrame, bytes_per_task: int = 200_000
) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A few highly compressed files would otherwise produce only a few tasks. Streams and inputs with
    at least one full split per core are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    size_bytes = stored_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(size_bytes // bytes_per_task, num_cores)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _MAX_PARTITION_BYTES
        else rows
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent Spark actions on up to `max_workers` threads and return results in order.

    The actions inherit the caller's job group and scheduler pool. If one fails, its error is raised
    after all of them have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

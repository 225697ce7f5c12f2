"""Atomic multi-table commits using versioned snapshots.

Spark writes each table to a new directory under the target. A small manifest, written last, lists
the directories in the new version. Nothing is overwritten or deleted, so the previous version stays
readable if a job fails midway. A target supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from forecourt.operators.joins import broadcast_if_few
from forecourt.sources.files import Folder
from forecourt.workspace import (
    run_concurrently,
    materialize,
    new_scratch_path,
    use_concurrent_writers,
)

# Target hash bucket size for keyed tables. Bucketing lets a small batch read and rewrite only the
# buckets containing its keys. The bucket count is capped because the manifest lists every bucket.
BUCKET_BYTES = 16 * 2**20
MAX_BUCKETS = 2**16
# Compact appended directories once this many of a similar size have accumulated.
FOLDERS_PER_FOLD = 8
# A merge rewrites buckets in groups of about this many delete keys, few enough to broadcast.
KEYS_PER_GROUP = 400_000
# A merge writes inserted rows to separate files, which are compacted at this version interval.
VERSIONS_PER_FOLD = 8

_BUCKET, _GROUP = "_bucket", "_group"


@dataclass(frozen=True)
class StoredTable:
    """Manifest entry for a table, with data paths relative to the target.

    If `key` is set, `paths` has one entry per hash bucket of that column, None for empty buckets.
    """

    file_format: str
    ddl: str
    paths: list[str | None]
    key: str | None = None


@dataclass(frozen=True)
class Snapshot:
    """A committed version. `state` holds what the job needs to resume, such as the next ID."""

    target: Target
    version: int
    tables: dict[str, StoredTable]
    state: dict[str, Any]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        if name not in self:
            raise KeyError(f"no table {name} is published in {self.target.root}")
        return [
            f"{self.target.root}/{path}" for path in self.tables[name].paths if path
        ]

    def read(self, name: str) -> DataFrame:
        paths, table = self.paths(name), self.tables[name]
        return self.target.spark.read.load(
            paths, format=table.file_format, schema=table.ddl
        )

    def read_matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table to `keys_df` on all its columns, pruning buckets where possible."""
        table = self.tables[name]
        bucket_ids = range(len(table.paths))
        if len(bucket_ids) > 1 and table.key in keys_df.columns:
            bucket_ids = dict(
                keys_df.groupBy(_bucket_id(table.key, len(bucket_ids)))
                .count()
                .collect()
            )
            keys_df = broadcast_if_few(keys_df, sum(bucket_ids.values()))
        df = self.read_parts(name, bucket_ids)
        return df.join(keys_df, keys_df.columns, "semi").select(*df.columns)

    def read_parts(self, name: str, path_indices: Collection[int]) -> DataFrame:
        table = self.tables[name]
        pruned_table = replace(
            table, paths=[table.paths[index] for index in path_indices]
        )
        return replace(self, tables={name: pruned_table}).read(name)

    def draft(self) -> SnapshotDraft:
        return SnapshotDraft(self)


class Target:
    """A versioned output directory. Without `root`, it lasts only until the application ends."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")
        self.folder = Folder(spark, self.root)
        self._manifests = Folder(spark, f"{self.root}/_versions")

    def current(self) -> Snapshot:
        """Return the latest snapshot, or an empty one with version 0 if nothing is committed."""
        version, step = 0, 1
        while step:
            if self._manifests.has(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return self.at(version)

    def at(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self._manifests.read_text(_manifest_name(version)))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["state"])

    def draft(self) -> SnapshotDraft:
        return self.current().draft()

    def publish(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> Snapshot:
        """Atomically replace the given tables."""
        draft = self.draft()
        for name, df in tables.items():
            draft.replace(name, df, file_format=file_format)
        return draft.commit()

    def make_current(self, snapshot: Snapshot) -> None:
        """Publish the snapshot's manifest. Fails if another writer has committed this version."""
        tables = {name: asdict(table) for name, table in snapshot.tables.items()}
        manifest = json.dumps({"tables": tables, "state": snapshot.state}, indent=1)
        self._manifests.create_text(_manifest_name(snapshot.version), manifest)


class SnapshotDraft:
    """Staged changes for the next version, at most one per table, written only on `commit`."""

    def __init__(self, base: Snapshot):
        self.base = base
        self.state = dict(base.state)
        self._changes: dict[str, Callable[[], StoredTable]] = {}

    def replace(self, name: str, *dfs: DataFrame, file_format: str = "parquet") -> None:
        """Replace the table's contents with `dfs`, which are computed sequentially."""
        self._plan(name, lambda: self._write(name, dfs, [], file_format))

    def lay_out(
        self, name: str, df: DataFrame, key: str, expected_bytes: int = 0
    ) -> None:
        """Replace the table, hash-bucketing it by `key` for later lookups and merges."""
        empty_paths = [None] * compute_bucket_count(expected_bytes)
        bucketed_df = _repartition_by_bucket(df, key, len(empty_paths))
        self._plan(
            name, lambda: self._write_buckets(name, [bucketed_df], key, empty_paths)
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df`, compacting as needed to keep the directory count low."""
        self._plan(name, lambda: self._append(name, df))

    def merge(self, name: str, remove: DataFrame, add: DataFrame | None = None) -> None:
        """Delete stored rows that match `remove` on all its columns, then insert `add`.

        The table is bucketed by the first column of `remove`. Only affected buckets are rewritten,
        and their retained rows are shuffled only to compact small files.
        """
        if name in self.base or add is None:
            self._plan(name, lambda: self._merge(name, remove, add))
        else:
            self.lay_out(name, add, remove.columns[0])

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert `df`, replacing any stored rows with the same `key`."""
        self.merge(name, remove=df.select(*key), add=df)

    def commit(self, max_concurrency: int | None = None) -> Snapshot:
        """Write changed tables, up to `max_concurrency` at a time, then publish the new version."""
        target = self.base.target
        with use_concurrent_writers(target.spark):
            written_tables = run_concurrently(
                target.spark, self._changes.values(), max_concurrency
            )
        tables = self.base.tables | dict(zip(self._changes, written_tables))
        snapshot = Snapshot(target, self.base.version + 1, tables, self.state)
        target.make_current(snapshot)
        return snapshot

    def _plan(self, name: str, change: Callable[[], StoredTable]) -> None:
        if name in self._changes:
            raise ValueError(f"this draft already changes {name}")
        self._changes[name] = change

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.base.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _write(
        self,
        name: str,
        dfs: Sequence[DataFrame],
        retained_paths: list,
        file_format: str = "parquet",
    ) -> StoredTable:
        output_dir = self._new_folder(name)
        for df in dfs:
            writer = df.write.format(file_format).option("ignoreNullFields", False)
            writer.save(f"{self.base.target.root}/{output_dir}", mode="append")
        return StoredTable(file_format, _ddl(dfs[0]), [*retained_paths, output_dir])

    def _append(self, name: str, df: DataFrame) -> StoredTable:
        """Append `df` with size-tiered compaction.

        A directory is compacted with all later ones once there are enough of them and they total at
        least twice its size. Directory count and write amplification are logarithmic in table size.
        """
        if name not in self.base:
            return self._write(name, [df], [])
        if df.isEmpty():
            return self.base.tables[name]
        paths = self.base.tables[name].paths
        if len(paths) >= FOLDERS_PER_FOLD:
            sizes = [self.base.target.folder.size_of(path) for path in paths]
            for start in range(len(paths) - FOLDERS_PER_FOLD + 1):
                if 2 * sizes[start] <= sum(sizes[start + 1 :]):
                    to_compact_df = self.base.read_parts(name, range(start, len(paths)))
                    return self._write(
                        name, [to_compact_df.unionByName(df)], paths[:start]
                    )
        return self._write(name, [df], paths)

    def _merge(
        self, name: str, remove: DataFrame, add: DataFrame | None
    ) -> StoredTable:
        table = self.base.tables[name]
        key = remove.columns[0]
        buckets = len(table.paths)
        if table.key != key or buckets == 1:
            df = _exclude_keys(self.base.read(name), remove)
            df = df if add is None else df.unionByName(add)
            return self._write_buckets(name, [df], key, [None])

        bucket_col = _bucket_id(key, buckets).alias(_BUCKET)
        changes_df = remove.select(bucket_col, lit(1).alias("lost"))
        changes_df = (
            changes_df
            if add is None
            else changes_df.union(add.select(bucket_col, lit(0)))
        )
        if not (
            delete_counts := dict(changes_df.groupBy(_BUCKET).sum("lost").collect())
        ):
            return table
        dfs = self._remaining(name, remove, delete_counts)
        if add is not None:
            should_compact = (self.base.version + 1) % VERSIONS_PER_FOLD == 0
            first_df = dfs[0].unionByName(
                add if should_compact else _repartition_by_bucket(add, key, buckets)
            )
            # Union with an empty DataFrame so that all groups have the same column types.
            dfs = [
                first_df,
                *(group_df.unionByName(add.limit(0)) for group_df in dfs[1:]),
            ]
            dfs = (
                [_repartition_by_bucket(group_df, key, buckets) for group_df in dfs]
                if should_compact
                else dfs
            )
        retained_paths = [
            None if bucket in delete_counts else path
            for bucket, path in enumerate(table.paths)
        ]
        return self._write_buckets(name, dfs, key, retained_paths)

    def _remaining(
        self, name: str, remove: DataFrame, delete_counts: Mapping[int, int]
    ) -> list[DataFrame]:
        """Return retained rows per bucket group. `delete_counts` counts `remove` rows by bucket."""
        table = self.base.tables[name]
        num_groups = min(
            math.ceil(sum(delete_counts.values()) / KEYS_PER_GROUP) or 1,
            len(table.paths),
        )
        keys_df = remove.withColumn(
            _GROUP, _bucket_id(table.key, len(table.paths)) % num_groups
        )
        if num_groups > 1:
            keys_df = materialize(keys_df.hint("rebalance", _GROUP), split_by=_GROUP)
        bucket_groups = defaultdict(list)
        for bucket in delete_counts:
            bucket_groups[bucket % num_groups].append(bucket)

        def get_retained_rows(group: int) -> DataFrame:
            group_keys_df = keys_df.where(col(_GROUP) == group).drop(_GROUP)
            group_keys_df = broadcast_if_few(
                group_keys_df,
                sum(delete_counts[bucket] for bucket in bucket_groups[group]),
            )
            return _exclude_keys(
                self.base.read_parts(name, bucket_groups[group]), group_keys_df
            )

        return [get_retained_rows(group) for group in bucket_groups]

    def _write_buckets(
        self, name: str, dfs: Sequence[DataFrame], key: str, retained_paths: list
    ) -> StoredTable:
        """Write buckets not in `retained_paths`. Rebucket if they average over 2x the target size."""
        table, bytes_per_bucket = self._fill_buckets(name, dfs, key, retained_paths)
        target_buckets = compute_bucket_count(bytes_per_bucket * len(retained_paths))
        if target_buckets <= 2 * len(retained_paths):
            return table
        # The buckets just written may be larger than the rest, so measure the whole table.
        target_buckets = compute_bucket_count(
            sum(map(self.base.target.folder.size_of, filter(None, table.paths)))
        )
        if target_buckets <= 2 * len(retained_paths):
            return table
        table_df = replace(self.base, tables={name: table}).read(name)
        return self._fill_buckets(
            name,
            [_repartition_by_bucket(table_df, key, target_buckets)],
            key,
            [None] * target_buckets,
        )[0]

    def _fill_buckets(
        self, name: str, dfs: Sequence[DataFrame], key: str, retained_paths: list
    ) -> tuple[StoredTable, float]:
        target = self.base.target
        output_dir = self._new_folder(name)
        paths = list(retained_paths)
        if len(paths) == 1:
            for df in dfs:
                df.write.parquet(f"{target.root}/{output_dir}", mode="append")
            written_paths = {0: output_dir}
        else:
            for df in dfs:
                writer = df.withColumn(_BUCKET, _bucket_id(key, len(paths))).write
                writer.parquet(
                    f"{target.root}/{output_dir}", mode="append", partitionBy=_BUCKET
                )
            bucket_dirs = target.folder.subfolders(output_dir)
            written_paths = {
                int(subdir.partition("=")[2]): f"{output_dir}/{subdir}"
                for subdir in bucket_dirs
            }
        for bucket, path in written_paths.items():
            paths[bucket] = path
        bytes_per_bucket = target.folder.size_of(output_dir) / max(
            len(written_paths), 1
        )
        return StoredTable("parquet", _ddl(dfs[0]), paths, key), bytes_per_bucket


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)


def _exclude_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return df.join(keys_df, keys_df.columns, "anti").select(*df.columns)


def _repartition_by_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Repartition by bucket ID to reduce the number of output files per bucket."""
    if buckets == 1:
        return df
    bucketed_df = df.withColumn(_BUCKET, _bucket_id(key, buckets)).hint(
        "rebalance", _BUCKET
    )
    return bucketed_df.sortWithinPartitions(_BUCKET, key).drop(_BUCKET)


def compute_bucket_count(size: float) -> int:
    return min(max(math.ceil(size / BUCKET_BYTES), 1), MAX_BUCKETS)


def _bucket_id(key: str, buckets: int) -> Column:
    """Compute the bucket ID, hashing the key as a string so integer width does not affect it."""
    return pmod(xxhash64(col(key).cast("string")), lit(buckets))

"""Schema-aware readers for the stored tables and the unvalidated input."""

from __future__ import annotations

import dataclasses
import functools
import threading
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from forecourt.schema import DDL, TABLES, Table
from forecourt.sources.snapshots import SnapshotDraft, Snapshot, Target
from forecourt.workspace import run_concurrently

CATALOG_PREFIX = "catalog:"

# Target state keys: the source of tables not stored in the target, and each table's next free ID.
ORIGIN, NEXT_IDS = "origin", "next_ids"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


class Tables:
    """The dealership's tables, accessible as attributes or by name.

    Each table is loaded lazily, once, so all queries on one `Tables` instance see the same files.
    `origin` is the (source, version) pair, and `state` is the metadata that a job published with
    that version.
    """

    zip_codes: DataFrame
    addresses: DataFrame
    user_info: DataFrame
    stores: DataFrame
    vehicles: DataFrame
    vehicle_features: DataFrame
    vehicle_feat_map: DataFrame
    vehicle_sales: DataFrame
    load_rows: DataFrame
    admin_requests: DataFrame
    registrations: DataFrame
    api_requests: DataFrame

    def __init__(
        self,
        reader: Callable[[str], DataFrame],
        origin: tuple[str, int] | None = None,
        state: Mapping[str, Any] | None = None,
    ):
        self.origin = origin
        self.state = state or {}
        self._read = functools.cache(reader)
        self._opening = threading.Lock()

    @classmethod
    def of(cls, dataframes: Mapping[str, DataFrame]) -> Tables:
        return cls(dataframes.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        with self._opening:
            return self._read(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in DDL:
            raise AttributeError(name)
        return self[name]

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a new `Tables` with the given tables overridden."""
        return Tables(
            lambda name: overrides[name] if name in overrides else self[name],
            self.origin,
            self.state,
        )


def open_tables(spark: SparkSession, source: str, verify: bool = False) -> Tables:
    """Open the tables in `source`: a directory with one `NAME.parquet` per table, a job's target,
    or `catalog:DATABASE` for a database in the Spark catalog. Tables that a job left unchanged are
    read from that job's source, at the version it used.

    Parquet reads a missing column as nulls. If `verify` is set, the eight stored tables are first
    validated against their declared schemas, and a mismatch raises `SchemaMismatch`.
    """
    source_snapshot = _resolve_snapshot(spark, source)

    def read(name: str, declared: bool = True) -> DataFrame:
        location, snapshot = source, source_snapshot
        while (
            snapshot is not None and name not in snapshot and ORIGIN in snapshot.state
        ):
            location = snapshot.state[ORIGIN][0]
            snapshot = _resolve_snapshot(spark, *snapshot.state[ORIGIN])
        if snapshot is None:
            return spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{name}")
        paths = (
            snapshot.paths(name) if name in snapshot else [f"{location}/{name}.parquet"]
        )
        return spark.read.load(paths, "parquet", DDL[name] if declared else None)

    def validate_schema(table: Table) -> None:
        verify_columns(table, read(table.name, declared=False))

    if verify:
        run_concurrently(
            spark,
            [functools.partial(validate_schema, table) for table in TABLES.values()],
        )
    if source_snapshot is None:
        return Tables(read, (source, 0))
    return Tables(
        read,
        (source_snapshot.target.folder.uri, source_snapshot.version),
        source_snapshot.state,
    )


def draft_changes(
    target: Target, tables: Tables, next_ids: Mapping[str, int]
) -> SnapshotDraft:
    """Create a draft snapshot of `target` that inherits unchanged tables from `tables`.

    `next_ids` holds the ID counters that this change advances; the rest are carried over. Tables
    in the target from a different origin are excluded, as they would shadow this origin's tables.
    """
    base_snapshot = target.current()
    origin = list(tables.origin or ())
    if (
        origin
        and origin[0] != target.folder.uri
        and origin != base_snapshot.state.get(ORIGIN)
    ):
        base_snapshot = dataclasses.replace(
            base_snapshot, tables={}, state={ORIGIN: origin}
        )
    draft = base_snapshot.draft()
    inherited_next_ids = tables.state.get(NEXT_IDS, {}) | base_snapshot.state.get(
        NEXT_IDS, {}
    )
    draft.state[NEXT_IDS] = inherited_next_ids | next_ids
    return draft


def _resolve_snapshot(
    spark: SparkSession, source: str, version: int | None = None
) -> Snapshot | None:
    """Return the snapshot of `source` at `version`, defaulting to the latest.

    A plain directory resolves to version 0, and a catalog source to None.
    """
    if source.startswith(CATALOG_PREFIX):
        return None
    return (
        Target(spark, source).current()
        if version is None
        else Target(spark, source).at(version)
    )


def verify_columns(table: Table, df: DataFrame) -> None:
    """Raise `SchemaMismatch` listing any declared columns missing or mistyped in `df`."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in table.column_types.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"table {table.name}: {'; '.join(mismatches)}")

"""Join helpers that tolerate large inputs and skewed keys.

This is the only module that adds broadcast hints to table data, and it always checks the size
first. Above the thresholds, joins shuffle and adaptive query execution (AQE) splits skewed
partitions.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from forecourt.sources.files import stored_bytes

MAX_BROADCAST_SOURCE_BYTES = 2**20
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame) -> DataFrame:
    """Broadcast `df` if `bounded_by`, a stored table with at least as many rows, is small.

    Spark overestimates the size of join results. Without the hint, it would shuffle a large table
    just to join it to a few stores that were already joined to their addresses.
    """
    return (
        broadcast(df) if stored_bytes(bounded_by) <= MAX_BROADCAST_SOURCE_BYTES else df
    )


def broadcast_if_few(df: DataFrame, at_most: int) -> DataFrame:
    """Broadcast a narrow `df` if `at_most`, a guaranteed row count bound, is within the limit."""
    return broadcast(df) if at_most <= MAX_BROADCAST_ROWS else df


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `aggregates` on their grouping `keys`, using null-safe equality.

    This replaces a window partitioned by `keys`, which would send a skewed key to a single task. A
    plain join has the same problem: it reuses the aggregate's partitioning, which AQE cannot split.
    Null-safe equality joins on derived keys, which forces a separate shuffle of `aggregates`.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(aggregates.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

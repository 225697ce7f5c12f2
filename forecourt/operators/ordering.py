"""Row numbers and running aggregates that avoid moving a whole table or group into one task.

Both operators range-partition the rows into evenly sized slices, compute results within each slice
and then adjust them using aggregates of the preceding slices. The slices are checkpointed because
their boundaries are sampled and must not change between the two passes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from forecourt.operators.joins import broadcast_if_few, join_group_aggregates
from forecourt.workspace import checkpoint, get_shuffle_partitions


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str = "list_position",
) -> DataFrame:
    """Sort `df` by `order_by` and add consecutive 1-based row numbers as `output_column`."""
    temp_columns = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    partitioned = checkpoint(df.orderBy(*order_by).withColumns(temp_columns))
    offset = from_json(
        lit(json.dumps(_compute_partition_offsets(partitioned))), "array<bigint>"
    )[col("_slice")]
    return partitioned.withColumn(output_column, col("_row") + offset).drop(
        *temp_columns
    )


def _compute_partition_offsets(partitioned: DataFrame) -> list[int]:
    """Return per-partition offsets that convert consecutive `_row` values to global row numbers."""
    offsets = [1] * max(partitioned.rdd.getNumPartitions(), 1)
    if len(offsets) > 1:
        next_position = 1
        partition_stats = (
            partitioned.groupBy("_slice").agg(F.min("_row"), count("*")).collect()
        )
        for partition_id, first_row, row_count in sorted(partition_stats):
            offsets[partition_id] = next_position - first_row
            next_position += row_count
    return offsets


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` whose partial results can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum of `value` that is 0 when there are no rows."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def with_preceding_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add `aggregates` over the preceding rows in each row's group, sorted by `order_by`.

    `order_by` should be unique within a group, since tied rows cannot be split across partitions.
    """
    range_partitioned = df.repartitionByRange(*group_by, *order_by)
    partitioned = checkpoint(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )

    window = _preceding_rows_frame(
        Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    )
    partial_results = repartition_by_slice(partitioned, "_slice").withColumns(
        {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
    )
    carryover = _compute_slice_carryover(partitioned, group_by, aggregates)
    merged_columns = [
        agg.merge(col(name), col(f"_carried_{name}")).alias(name)
        for name, agg in aggregates.items()
    ]
    with_carryover = join_group_aggregates(
        partial_results, carryover, [*group_by, "_slice"], "left"
    )
    return with_carryover.select(*df.columns, *merged_columns)


def repartition_by_slice(df: DataFrame, slice_column: str) -> DataFrame:
    """Repartition by slice id for a window. Hashing would send several slices to the same task."""
    return df.repartitionById(get_shuffle_partitions(df), slice_column)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _compute_slice_carryover(
    partitioned: DataFrame,
    group_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each group that continues into a slice, aggregate its rows from the preceding slices.

    Only a slice's first group can have started earlier, so there is at most one row per slice.
    """
    window = Window.partitionBy(*group_by).orderBy("_slice")
    carryover_columns = [
        agg.aggregate(name)
        .over(_preceding_rows_frame(window))
        .alias(f"_carried_{name}")
        for name, agg in aggregates.items()
    ]
    carryover = (
        partitioned.groupBy(*group_by, "_slice")
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        .select(
            *group_by,
            "_slice",
            F.row_number().over(window).alias("_piece"),
            *carryover_columns,
        )
        .where(col("_piece") > 1)
    )
    return broadcast_if_few(carryover, at_most=partitioned.rdd.getNumPartitions())


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_column`.

    Spark applies the limit in each task before the shuffle, so skewed groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= limit)

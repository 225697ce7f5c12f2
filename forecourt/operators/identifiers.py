"""Assign sequential ids to new rows, like an auto-increment column."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, zeroifnull

from forecourt.functions.dates import end_of_day
from forecourt.operators.joins import broadcast_if_few, union_all
from forecourt.operators.ordering import with_global_row_number
from forecourt.schema import TABLES
from forecourt.sources.tables import NEXT_IDS, Tables

SEQUENTIAL_ID_TABLES = (
    "addresses",
    "user_info",
    "stores",
    "vehicles",
    "vehicle_features",
    "vehicle_sales",
)


def next_id(tables: Tables, name: str, wanted: int | None = None) -> int:
    """Return the highest id the table is known to have used plus one, or 1 if it has used none.

    If `wanted` is given, return it instead, or raise `ValueError` if it is below that value.
    """
    free_id = _first_free_id(tables, name).first().first_id
    if wanted is not None and wanted < free_id:
        raise ValueError(
            f"the ids of {name} below {free_id} have been used, so {wanted} is not free"
        )
    return free_id if wanted is None else wanted


def with_new_ids(
    requests: DataFrame, is_accepted: Column, name: str, first_id: int
) -> DataFrame:
    """Assign ids to accepted requests in `seq` order, starting at `first_id`; others get null.

    The result is checkpointed, so the ids are stable across downstream uses.
    """
    numbered = with_global_row_number(requests, [~is_accepted, "seq"], name)
    return numbered.withColumn(name, when(is_accepted, col(name) + (first_id - 1)))


def assign_ids(
    staged: DataFrame,
    tables: Tables,
    today: date,
    first_ids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the id and creation timestamp each staged line gets when appended to its table.

    Ids start at `next_id`. If the rows with the highest ids were deleted outside a change job, set
    the table's starting id in `first_ids` to prevent those ids from being reused.
    """
    lines = staged.where(col("table_name").isin(*SEQUENTIAL_ID_TABLES)).select(
        "line_no", "table_name"
    )
    numbered = with_global_row_number(lines, ["table_name", "line_no"], "place")
    offset_inputs = union_all(
        [numbered.select("table_name", "place")]
        + [
            _first_free_id(tables, name, (first_ids or {}).get(name))
            for name in SEQUENTIAL_ID_TABLES
        ]
    )
    offsets = offset_inputs.groupBy("table_name").agg(
        (F.max("first_id") - F.min("place")).alias("shift")
    )
    return numbered.join(
        broadcast_if_few(offsets, len(SEQUENTIAL_ID_TABLES)), "table_name"
    ).select(
        "line_no",
        "table_name",
        (col("place") + col("shift")).alias("new_id"),
        lit(end_of_day(today)).alias("created_stamp"),
    )


def _first_free_id(
    tables: Tables, name: str, override_id: int | None = None
) -> DataFrame:
    (key,) = TABLES[name].key
    recorded_next_id = lit(tables.state.get(NEXT_IDS, {}).get(name))
    free_id = greatest(zeroifnull(F.max(key)) + 1, recorded_next_id)
    first_id = free_id if override_id is None else lit(override_id).cast("bigint")
    return tables[name].agg(lit(name).alias("table_name"), first_id.alias("first_id"))

"""Vehicle delete requests. Only unsold vehicles are deleted, along with their feature links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    when,
    zeroifnull,
)

from forecourt.functions.parsing import leading_integer
from forecourt.operators.joins import join_group_aggregates, union_all
from forecourt.sources.tables import Tables
from forecourt.workspace import materialize

DELETE_ROUTE = "admin_delete"
STOCK_TABLES = ("vehicles", "vehicle_feat_map")


def parse_delete_requests(requests: DataFrame) -> DataFrame:
    """Parse each delete request's `vehicle_id` from the leading integer of its `path_id`.

    `is_valid` is false if the integer is missing or zero. An id that overflows 64 bits is valid but
    null, as it cannot match any vehicle. `requests` may be a streaming DataFrame.
    """
    digits = leading_integer("path_id")
    is_valid = coalesce(digits.rlike("[1-9]"), lit(False))
    return requests.where(col("route") == DELETE_ROUTE).select(
        "seq",
        is_valid.alias("is_valid"),
        when(is_valid, digits.try_cast("bigint")).alias("vehicle_id"),
    )


def get_vehicle_status(vehicle_ids: DataFrame, tables: Tables) -> DataFrame:
    """Return `is_stored`, `is_sold` and the feature link count (`links`) per distinct vehicle id.

    Ids not found in any of the tables are omitted.
    """
    occurrences = union_all(
        tables[name].select("vehicle_id", lit(name).alias("found_in"))
        for name in ("vehicles", "vehicle_sales", "vehicle_feat_map")
    )
    source_table = col("found_in")
    return (
        occurrences.join(vehicle_ids, "vehicle_id", "semi")
        .groupBy("vehicle_id")
        .agg(
            bool_or(source_table == "vehicles").alias("is_stored"),
            bool_or(source_table == "vehicle_sales").alias("is_sold"),
            count_if(source_table == "vehicle_feat_map").alias("links"),
        )
    )


def evaluate_delete_requests(
    requests: DataFrame, tables: Tables, added: DataFrame | None = None
) -> DataFrame:
    """Return the outcome of each delete request, as if processed sequentially in `seq` order.

    Statuses in order of precedence are `invalid_id`, `already_sold`, `not_found` and `deleted`.
    `added` holds the `seq` and `vehicle_id` of vehicles inserted by the same log; each is visible
    only to requests with a later `seq`.
    """
    deletes = parse_delete_requests(requests)
    inserts = (deletes.limit(0) if added is None else added).select(
        "vehicle_id", col("seq").alias("added_seq")
    )
    seq, added_seq = col("seq"), col("added_seq")
    targets = materialize(
        join_group_aggregates(deletes, inserts, ["vehicle_id"], "left")
        .groupBy("vehicle_id", added_seq.isNotNull().alias("is_new"))
        .agg(
            F.min(when(added_seq.isNull() | (added_seq < seq), seq)).alias("first_seq")
        )
    )
    vehicle_status = targets.join(
        get_vehicle_status(targets, tables), "vehicle_id", "left"
    )

    is_first_delete = (col("is_stored") | col("is_new")) & (seq == col("first_seq"))
    status = (
        when(~col("is_valid"), "invalid_id")
        .when(col("is_sold"), "already_sold")
        .when(is_first_delete, "deleted")
        .otherwise("not_found")
    )
    links_removed = when(status == "deleted", zeroifnull("links")).otherwise(0)
    return materialize(
        join_group_aggregates(
            deletes.distinct(), vehicle_status, ["vehicle_id"]
        ).select(
            "seq",
            status.alias("status"),
            "vehicle_id",
            links_removed.alias("links_removed"),
        )
    )


def deleted_ids(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(col("status") == "deleted").select("vehicle_id")


def remove_from_stock(tables: Tables, vehicle_ids: DataFrame) -> dict[str, DataFrame]:
    """Return the vehicle and feature link tables without the rows for `vehicle_ids`."""
    return {
        name: tables[name]
        .join(vehicle_ids, "vehicle_id", "anti")
        .select(*tables[name].columns)
        for name in STOCK_TABLES
    }

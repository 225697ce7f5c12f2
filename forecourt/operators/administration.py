"""Admin request processing over a mixed log: authorize, then add and delete vehicles.

The result matches sequential processing, although requests are handled in bulk. Ids are never
reused, so no add depends on a delete and all adds are evaluated first. A delete then needs only the
`seq` at which its vehicle was added.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from forecourt.operators.access import ADMIN_ROLE, requesting_users, with_access_status
from forecourt.operators.facts import unsold_vehicles
from forecourt.operators.intake import (
    ADD_ROUTE,
    add_vehicles,
    is_inserted,
    new_vehicles,
)
from forecourt.operators.joins import union_all
from forecourt.operators.removal import (
    DELETE_ROUTE,
    deleted_ids,
    evaluate_delete_requests,
)
from forecourt.sources.tables import Tables
from forecourt.workspace import materialize

APPLIED_STATUSES = ("inserted", "deleted")
# The only vehicle columns needed to evaluate a request and record its stock movement.
MOVEMENT_COLUMNS = ("vehicle_id", "store_id", "body_style")


@dataclass(frozen=True)
class StockChanges:
    """The stock changes produced by a request log.

    `outcomes` has the `seq`, `route` and `status` of each request, and the `vehicle_id` it inserted
    or deleted. `added` holds the new vehicles, including those deleted by a later request, and
    `deleted` holds the ids of all deleted vehicles.
    """

    outcomes: DataFrame
    added: DataFrame
    deleted: DataFrame

    @property
    def refused(self) -> DataFrame:
        return self.outcomes.where(~col("status").isin(*APPLIED_STATUSES)).drop(
            "vehicle_id"
        )


def change_requests(requests: DataFrame) -> DataFrame:
    return requests.where(col("route").isin(ADD_ROUTE, DELETE_ROUTE))


def evaluate_changes(
    requests: DataFrame, tables: Tables, first_id: int, today: date
) -> StockChanges:
    """Evaluate add and delete `requests` against `tables`, assigning new ids from `first_id`."""
    changes = change_requests(requests)
    # A few accounts send nearly all changes. Filtering users first avoids shuffling the requests.
    actors = materialize(requesting_users(changes, tables.user_info))
    admins = actors.where(col("user_role") == ADMIN_ROLE)
    allowed = changes.join(admins, col("actor_id") == col("user_id"), "semi")
    denied = with_access_status(changes, actors).where(col("status") != "allowed")

    additions = add_vehicles(allowed, tables.stores, first_id)
    deletions = evaluate_delete_requests(
        allowed, tables, added=additions.where(is_inserted())
    )
    deleted_id = when(col("status") == "deleted", col("vehicle_id")).alias("vehicle_id")
    outcomes = union_all(
        [
            additions.select(
                "seq", lit(ADD_ROUTE).alias("route"), "status", "vehicle_id"
            ),
            deletions.select(
                "seq", lit(DELETE_ROUTE).alias("route"), "status", deleted_id
            ),
            denied.select("seq", "route", "status").distinct(),
        ]
    )
    return StockChanges(
        outcomes, new_vehicles(additions, today), deleted_ids(deletions)
    )


def stock_movements(changes: StockChanges, tables: Tables) -> DataFrame:
    """Return the applied requests, each with the store and body style of its vehicle."""
    deleted = tables.vehicles.join(changes.deleted, "vehicle_id", "semi")
    affected = union_all(
        df.select(*MOVEMENT_COLUMNS) for df in (deleted, changes.added)
    )
    return changes.outcomes.join(affected, "vehicle_id").select(
        "seq", "status", *MOVEMENT_COLUMNS
    )


def reconcile_stock(before: Tables, after: Tables, movements: DataFrame) -> DataFrame:
    """Count opening stock, inserts, deletes and closing stock per store and body style."""
    group_cols = ["store_id", "body_style"]
    status = col("status")
    entries = union_all(
        [
            unsold_vehicles(before).select(*group_cols, lit("before").alias("status")),
            movements.select(*group_cols, "status"),
            unsold_vehicles(after).select(*group_cols, lit("after").alias("status")),
        ]
    )
    return entries.groupBy(*group_cols).agg(
        count_if(status == "before").alias("available_before"),
        count_if(status == "inserted").alias("vehicles_inserted"),
        count_if(status == "deleted").alias("vehicles_deleted"),
        count_if(status == "after").alias("available_after"),
    )

"""Jobs that apply a batch of changes. They write new tables and never modify their source.

A job writes only the tables it changes. Its target also records the source and the next available
ids, so it can be the source of any later job and deleted ids are never reused.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from forecourt.functions.dates import start_of_day
from forecourt.operators import administration, intake, registration, removal
from forecourt.operators.accounts import with_managed_store
from forecourt.operators.catalogue import ADMIN_COLUMNS, VEHICLE_COLUMNS
from forecourt.operators.facts import unsold_vehicles
from forecourt.operators.identifiers import next_id
from forecourt.operators.joins import union_all
from forecourt.operators.stores import broadcast_per_store_if_small, store_names
from forecourt.plans import defaults
from forecourt.schema import USER_INFO
from forecourt.sources.snapshots import Snapshot, Target
from forecourt.sources.tables import Tables, draft_changes, open_tables

# State key for the vehicle id range assigned by each change run in a target's lineage.
# Each range is stored as [start, stop], with `stop` exclusive.
_RUNS = "vehicle_ids_by_run"


def ingest_vehicles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = defaults.TODAY,
    first_id: int | None = None,
) -> DataFrame:
    """Validate add-vehicle requests, append valid vehicles with new ids and return each outcome."""
    tables = open_tables(spark, source)
    first_id = next_id(tables, "vehicles", first_id)
    outcomes = intake.add_vehicles(tables.admin_requests, tables.stores, first_id)
    new_vehicles = intake.new_vehicles(outcomes, today)
    changed_tables = {
        "vehicles": tables.vehicles.unionByName(new_vehicles),
        "quarantine": intake.rejected_additions(outcomes),
    }
    _publish(
        tables,
        Target(spark, target),
        changed_tables,
        vehicles=_assigned_id_range(first_id, new_vehicles),
    )
    return outcomes.select("seq", "status", *VEHICLE_COLUMNS, "store_id")


def register_buyers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = defaults.TODAY,
    first_id: int | None = None,
) -> DataFrame:
    """Add a buyer for each sign-up with an unused email and valid password; return each outcome."""
    tables = open_tables(spark, source)
    first_id = next_id(tables, "user_info", first_id)
    outcomes = registration.register_buyers(
        tables.registrations, tables.user_info, first_id
    )
    is_accepted = col("user_id").isNotNull()
    buyers = registration.build_buyer_rows(outcomes.where(is_accepted), today)
    changed_tables = {
        "user_info": tables.user_info.unionByName(
            buyers.select(*USER_INFO.column_types)
        )
    }
    _publish(
        tables,
        Target(spark, target),
        changed_tables,
        user_info=_assigned_id_range(first_id, buyers),
    )
    rejected = outcomes.where(~is_accepted).select("seq", "status")
    output_columns = (
        "user_id",
        *registration.SIGN_UP_COLUMNS,
        "phone",
        "address_id",
        "user_role",
    )
    return union_all([buyers.select("seq", "status", *output_columns), rejected])


def delete_unsold_vehicles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply delete requests to unsold vehicles and their feature links; return each outcome."""
    tables = open_tables(spark, source)
    outcomes = removal.evaluate_delete_requests(tables.admin_requests, tables)
    _publish_deletions(tables, Target(spark, target), removal.deleted_ids(outcomes))
    return outcomes


def withdraw_vehicles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    vehicle_ids: Sequence[int] = (),
) -> DataFrame:
    """Delete the unsold vehicles in `vehicle_ids` and their feature links; return deleted ids."""
    tables = open_tables(spark, source)
    is_requested = col("vehicle_id").isin(
        [int(vehicle_id) for vehicle_id in vehicle_ids]
    )
    withdrawn = unsold_vehicles(tables).where(is_requested).select("vehicle_id")
    _publish_deletions(tables, Target(spark, target), withdrawn)
    return withdrawn


def apply_admin_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = defaults.TODAY,
    first_id: int | None = None,
    received_from: date | None = None,
    received_before: date | None = None,
) -> DataFrame:
    """Check permissions, add and delete vehicles in request order, and return each outcome.

    `received_from` (inclusive) and `received_before` (exclusive) filter requests by the UTC date
    on which they were received.
    """
    tables = open_tables(spark, source)
    requests = tables.admin_requests
    if received_from:
        requests = requests.where(col("received_at") >= start_of_day(received_from))
    if received_before:
        requests = requests.where(col("received_at") < start_of_day(received_before))
    first_id = next_id(tables, "vehicles", first_id)
    changes = administration.evaluate_changes(requests, tables, first_id, today)
    with_inserts = tables.replacing(vehicles=tables.vehicles.unionByName(changes.added))
    changed_tables = {
        **removal.remove_from_stock(with_inserts, changes.deleted),
        "quarantine": changes.refused,
    }
    _publish(
        tables,
        Target(spark, target),
        changed_tables,
        vehicles=_assigned_id_range(first_id, changes.added),
    )
    return changes.outcomes


def backfill_manager_stores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Set each manager's store to the one they manage; return every user's old and new store id."""
    tables = open_tables(spark, source)
    users = with_managed_store(tables.user_info, tables.stores)
    updated_users = _publish(tables, Target(spark, target), {"user_info": users}).read(
        "user_info"
    )
    original_users = tables.user_info.select(
        "user_id", col("store_id").alias("old_store_id")
    )
    is_changed = ~col("store_id").eqNullSafe(col("old_store_id"))
    return original_users.join(
        updated_users.select("user_id", "store_id"), "user_id"
    ).withColumn("changed", is_changed)


def stock_by_run(spark: SparkSession, source: str) -> DataFrame:
    """List a target's unsold vehicles, each with the number of the change run that added it."""
    tables = open_tables(spark, source)
    run_cases = [
        when(col("vehicle_id").between(start_id, stop_id - 1), run_number)
        for run_number, (start_id, stop_id) in enumerate(
            tables.state.get(_RUNS, []), start=1
        )
    ]
    stock = unsold_vehicles(tables).join(
        broadcast_per_store_if_small(store_names(tables), tables), "store_id"
    )
    added_in_run = coalesce(*run_cases, lit(None).cast("int")).alias("added_in_run")
    return stock.select(*ADMIN_COLUMNS, added_in_run)


def stock_after_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = defaults.TODAY,
    second_period: date = defaults.SECOND_CHANGE_PERIOD,
) -> DataFrame:
    """Chain three change runs and return the resulting stock.

    The runs apply the requests received before `second_period`, withdraw the newest vehicle, and
    apply the later requests. Each reads the previous run's output and publishes to its own
    subfolder of the target: `run-1` and so on.
    """
    root = Target(spark, target).root
    first_path, second_path, third_path = (
        f"{root}/run-{run_number}" for run_number in (1, 2, 3)
    )
    apply_admin_changes(spark, source, first_path, today, received_before=second_period)
    max_vehicle_id = (
        open_tables(spark, first_path).vehicles.agg(F.max("vehicle_id")).first()[0]
    )
    withdraw_vehicles(
        spark,
        first_path,
        second_path,
        [] if max_vehicle_id is None else [max_vehicle_id],
    )
    apply_admin_changes(
        spark, second_path, third_path, today, received_from=second_period
    )
    return stock_by_run(spark, third_path)


def _assigned_id_range(first_id: int, added: DataFrame) -> range:
    return range(first_id, first_id + added.count())


def _publish_deletions(tables: Tables, target: Target, vehicle_ids: DataFrame) -> None:
    next_free_id = next_id(tables, "vehicles")
    _publish(
        tables,
        target,
        removal.remove_from_stock(tables, vehicle_ids),
        vehicles=range(next_free_id, next_free_id),
    )


def _publish(
    tables: Tables,
    target: Target,
    changed_tables: Mapping[str, DataFrame],
    **assigned_ids: range,
) -> Snapshot:
    draft = draft_changes(
        target, tables, {name: ids.stop for name, ids in assigned_ids.items()}
    )
    vehicle_ids = assigned_ids.get("vehicles", range(0))
    draft.state[_RUNS] = [
        *tables.state.get(_RUNS, []),
        [vehicle_ids.start, vehicle_ids.stop],
    ]
    for name, df in changed_tables.items():
        draft.replace(name, df)
    return draft.commit()

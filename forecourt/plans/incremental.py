"""Incremental jobs that update a target batch by batch and can resume after any interruption.

Each batch is committed together with a log of the records it processed. On restart, an interrupted
batch is therefore reapplied in full and a completed one is skipped.
"""

from __future__ import annotations

import dataclasses
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, when

from forecourt.functions.dates import month_start, start_of_day, utc_date
from forecourt.operators import administration, removal, sales
from forecourt.operators.access import requesting_users
from forecourt.operators.identifiers import next_id
from forecourt.plans import defaults
from forecourt.sources.files import stored_bytes
from forecourt.sources.snapshots import Snapshot, Target
from forecourt.sources.tables import NEXT_IDS, Tables, draft_changes, open_tables
from forecourt.workspace import checkpoint, materialize, materialize_all


def open_or_init_stock(target: Target, tables: Tables) -> Snapshot:
    """Return the stock in `target`. On first use, copy it from `tables`, bucketed by vehicle id."""
    if "requests" in (stock := target.current()):
        return stock
    draft = draft_changes(target, tables, {"vehicles": next_id(tables, "vehicles")})
    for name in removal.STOCK_TABLES:
        draft.lay_out(name, tables[name], "vehicle_id", stored_bytes(tables[name]))
    draft.replace("requests", tables.admin_requests.limit(0))
    return draft.commit()


def merge_admin_batch(
    target: Target, tables: Tables, batch: DataFrame, today: date
) -> Snapshot:
    """Apply the unprocessed requests in `batch` to the stock in `target`.

    These are appended to the `requests` table. Applied requests are also recorded in `movements`
    and rejected ones in `quarantine`. Only the affected stock buckets are rewritten.

    If a request arrives out of order, the stock is rolled back to the last version before it and
    all subsequent requests are replayed, so the result always matches a single pass in `seq` order.
    Vehicles added after that version may be assigned different ids.
    """
    return _merge_admin_requests(target, tables, batch, today, batches=1)


def _merge_admin_requests(
    target: Target, tables: Tables, requests: DataFrame, today: date, batches: int
) -> Snapshot:
    stock = open_or_init_stock(target, tables)
    pending = _filter_unprocessed(
        administration.change_requests(requests), stock, "requests", "seq"
    )
    first_seq = pending.agg(F.min("seq")).first()[0]
    if first_seq is None and "movements" in stock:
        return stock
    if first_seq is not None and first_seq < stock.state.get("last_seq", first_seq):
        # Replay in a single batch so that an interruption cannot lose the rolled-back requests.
        stock, replay_requests = _roll_back_before_seq(stock, first_seq)
        pending = pending.unionByName(replay_requests)
        batches = 1

    # Prune the static tables once to the rows that these requests reference.
    requested_ids = removal.parse_delete_requests(pending).select("vehicle_id")
    actors, sold_ids = materialize_all(
        requesting_users(pending, tables.user_info),
        tables.vehicle_sales.select("vehicle_id").join(
            requested_ids, "vehicle_id", "semi"
        ),
    )
    static_tables = tables.replacing(user_info=actors, vehicle_sales=sold_ids)
    for batch in split_by_seq_range(pending, batches):
        stock = _apply_admin_batch(stock, static_tables, batch, today)
    return stock


def _roll_back_before_seq(stock: Snapshot, seq: int) -> tuple[Snapshot, DataFrame]:
    """Return the last snapshot with no requests at or after `seq`, and the requests to replay.

    The snapshot takes the version number of `stock`, so its next commit follows `stock`.
    """
    snapshot = stock
    replay_requests = stock.read("requests")
    while "last_seq" in snapshot.state and snapshot.state["last_seq"] >= seq:
        snapshot = stock.target.at(snapshot.state["previous_version"])
    if "last_seq" in snapshot.state:
        replay_requests = replay_requests.where(col("seq") > snapshot.state["last_seq"])
    state = snapshot.state | {"restored_version": snapshot.version}
    return (
        dataclasses.replace(snapshot, version=stock.version, state=state),
        replay_requests,
    )


def _apply_admin_batch(
    stock: Snapshot, static_tables: Tables, batch: DataFrame, today: date
) -> Snapshot:
    last_seq = batch.agg(F.max("seq")).first()[0]
    if last_seq is None and "movements" in stock:
        return stock
    requested_ids = removal.parse_delete_requests(batch).select("vehicle_id")
    vehicles = stock.read_matching("vehicles", requested_ids)
    vehicles = materialize(vehicles.select(*administration.MOVEMENT_COLUMNS))
    feature_links = stock.read_matching("vehicle_feat_map", requested_ids)
    batch_tables = static_tables.replacing(
        vehicles=vehicles, vehicle_feat_map=feature_links
    )
    first_id = stock.state[NEXT_IDS]["vehicles"]
    changes = administration.evaluate_changes(batch, batch_tables, first_id, today)
    deleted_ids = changes.deleted

    draft = stock.draft()
    draft.merge(
        "vehicles",
        remove=deleted_ids,
        add=changes.added.join(deleted_ids, "vehicle_id", "anti"),
    )
    draft.merge("vehicle_feat_map", remove=deleted_ids)
    draft.append("requests", batch)
    draft.append("movements", administration.stock_movements(changes, batch_tables))
    draft.append("quarantine", changes.refused)
    draft.state[NEXT_IDS] = stock.state[NEXT_IDS] | {
        "vehicles": first_id + changes.added.count()
    }
    draft.state["previous_version"] = draft.state.pop("restored_version", stock.version)
    if last_seq is not None:
        draft.state["last_seq"] = last_seq
    return draft.commit()


def _filter_unprocessed(
    df: DataFrame, snapshot: Snapshot, log_table: str, key: str
) -> DataFrame:
    """Materialize the rows of `df` whose `key` is not in `log_table`, or all if it does not exist.

    Only the part of `log_table` within the key range of `df` is read.
    """
    if log_table in snapshot:
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        processed_keys = (
            snapshot.read(log_table)
            .select(key)
            .where(col(key).between(min_key, max_key))
        )
        df = df.join(processed_keys, key, "anti")
    return materialize(df)


def split_by_seq_range(requests: DataFrame, batches: int) -> list[DataFrame]:
    """Split `requests` into at most `batches` consecutive `seq` ranges of roughly equal size."""
    probabilities = [i / batches for i in range(1, batches)]
    quantiles = (
        probabilities
        and requests.agg(percentile_approx("seq", probabilities)).first()[0]
    )
    splits, remaining = [], requests
    for boundary in sorted(set(quantiles or [])):
        splits.append(remaining.where(col("seq") <= boundary))
        remaining = requests.where(col("seq") > boundary)
    return [*splits, remaining]


def resume_admin_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = defaults.TODAY,
    batches: int = 3,
) -> DataFrame:
    """Merge pending admin requests into the stock and reconcile the result against the source."""
    tables = open_tables(spark, source)
    stock_target = Target(spark, target)
    snapshot = _merge_admin_requests(
        stock_target, tables, tables.admin_requests, today, batches
    )
    updated_tables = tables.replacing(vehicles=snapshot.read("vehicles"))
    return administration.reconcile_stock(
        tables, updated_tables, snapshot.read("movements")
    )


def merge_sales_batch(target: Target, tables: Tables, batch: DataFrame) -> Snapshot:
    """Merge the unprocessed sales in `batch` into `sales_summary`, regardless of `created_stamp`.

    The first merge initializes the summary. The ids of all merged sales are committed with it in
    `counted_sales`. A late-arriving sale updates the month in which it was made.
    """
    snapshot = target.current()
    return _add_sales(
        snapshot,
        tables,
        _filter_unprocessed(batch, snapshot, "counted_sales", "trans_id"),
    )


def _add_sales(snapshot: Snapshot, tables: Tables, new_sales: DataFrame) -> Snapshot:
    draft = snapshot.draft()
    batch_summary = sales.monthly_summary(tables.replacing(vehicle_sales=new_sales))
    if "counted_sales" not in snapshot:
        initial_summary = batch_summary.withColumn("merge_result", lit("unchanged"))
        draft.lay_out("sales_summary", initial_summary, sales.SUMMARY_KEY[0])
    elif new_sales.isEmpty():
        return snapshot
    else:
        updates = checkpoint(
            sales.merge_into_summary(snapshot.read("sales_summary"), batch_summary)
        )
        draft.upsert("sales_summary", updates, sales.SUMMARY_KEY)
    draft.append("counted_sales", new_sales.select("trans_id"))
    return draft.commit()


def split_by_entry_month(df: DataFrame, since: date) -> list[DataFrame]:
    """Split `df` into an initial batch, then one batch per `created_stamp` month from `since` on.

    The initial batch holds the rows whose timestamp is null or earlier than `since`.
    """
    created_at = col("created_stamp")
    month = when(created_at >= start_of_day(since), month_start(utc_date(created_at)))
    months = df.where(month.isNotNull()).select(month).distinct().collect()
    return [
        df.where(month.eqNullSafe(start_date))
        for (start_date,) in ((None,), *sorted(months))
    ]


def refresh_sales_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: date = defaults.SUMMARY_FOUNDED,
) -> DataFrame:
    """Merge all unprocessed sales into the stored monthly summary, one entry month at a time."""
    tables = open_tables(spark, source)
    snapshot = Target(spark, target).current()
    pending = _filter_unprocessed(
        tables.vehicle_sales, snapshot, "counted_sales", "trans_id"
    )
    vehicles = tables.vehicles.select("vehicle_id", "store_id", "body_style")
    tables = tables.replacing(
        vehicles=materialize(vehicles.join(pending, "vehicle_id", "semi"))
    )
    for batch in split_by_entry_month(pending, since):
        snapshot = _add_sales(snapshot, tables, batch)
    return snapshot.read("sales_summary")

"""Streaming sales reports. `tables.vehicle_sales` is a stream and the other tables are static."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from forecourt.operators import reports, sales, transactions
from forecourt.operators.joins import union_all
from forecourt.operators.stores import store_profiles
from forecourt.sources.lookups import LookupCache
from forecourt.sources.snapshots import SnapshotDraft, Target
from forecourt.sources.tables import Tables
from forecourt.streaming.runtime import add_to_totals, publish_batches
from forecourt.workspace import materialize


def monthly_sales(tables: Tables, target: Target) -> DataStreamWriter:
    """Maintain `monthly_sales`: cars sold and revenue per store, month and body style.

    The output table holds the state, so a late-arriving sale updates its month regardless of age.
    """
    lookup_cache = LookupCache(
        vehicles=tables.vehicles.select("vehicle_id", "store_id", "body_style")
    )

    def process_batch(batch_df: DataFrame, draft: SnapshotDraft) -> None:
        batch_totals_df = sales.monthly_summary(
            _batch_tables(tables, batch_df, lookup_cache)
        )
        add_to_totals(draft, "monthly_sales", batch_totals_df, sales.SUMMARY_KEY)

    return publish_batches(tables.vehicle_sales, target, process_batch)


def high_performing_stores(tables: Tables, target: Target) -> DataStreamWriter:
    """Upsert store-months that exceed the sales threshold into `high_performing_stores`.

    Running counts for all store-months are stored in `store_months`.
    """
    key_columns = ("store_id", "sale_year", "sale_month")
    lookup_cache = LookupCache(
        vehicles=tables.vehicles.select("vehicle_id", "store_id")
    )
    profiles_df = materialize(store_profiles(tables))

    def process_batch(batch_df: DataFrame, draft: SnapshotDraft) -> None:
        batch_totals_df = reports.sales_per_store_month(
            _batch_tables(tables, batch_df, lookup_cache)
        )
        updated_df = add_to_totals(draft, "store_months", batch_totals_df, key_columns)
        qualifying_df = updated_df.where(
            col("total_cars_sold") > reports.HIGH_PERFORMANCE_SALES
        )
        draft.upsert(
            "high_performing_stores",
            profiles_df.join(qualifying_df, "store_id"),
            key_columns,
        )

    return publish_batches(tables.vehicle_sales, target, process_batch)


def recent_transactions(
    tables: Tables, target: Target, size: int = transactions.PANEL_SIZE
) -> DataStreamWriter:
    """Maintain `recent_transactions`, the panel of the latest sales.

    The output table is the only state needed, as an evicted sale can never re-enter it. Buyers and
    vehicles are looked up only for a batch's latest sales, provided those fill the panel.
    """
    lookup_cache = LookupCache(
        vehicles=tables.vehicles.select(*transactions.VEHICLE_DETAILS),
        users=tables.user_info.select("user_id", "first_name", "last_name", "email"),
    )

    def look_up_dimensions(latest_sales_df: DataFrame) -> Tables:
        latest_sales_df = materialize(latest_sales_df)
        buyers_df = lookup_cache.matching("users", latest_sales_df, "buyer_id")
        return _batch_tables(tables, latest_sales_df, lookup_cache).replacing(
            user_info=buyers_df
        )

    def process_batch(batch_df: DataFrame, draft: SnapshotDraft) -> None:
        batch_tables = tables.replacing(vehicle_sales=batch_df)
        candidate_dfs = [
            transactions.recent_transactions(batch_tables, size, look_up_dimensions)
        ]
        if "recent_transactions" in draft.base:
            candidate_dfs.append(draft.base.read("recent_transactions"))
        draft.replace(
            "recent_transactions",
            transactions.build_latest_sales_panel(union_all(candidate_dfs), size),
        )

    return publish_batches(tables.vehicle_sales, target, process_batch)


def _batch_tables(
    tables: Tables, batch_df: DataFrame, lookup_cache: LookupCache
) -> Tables:
    """Return `tables` restricted to the sales in `batch_df` and their vehicles."""
    vehicles_df = lookup_cache.matching("vehicles", batch_df, "vehicle_id")
    return tables.replacing(vehicle_sales=batch_df, vehicles=vehicles_df)

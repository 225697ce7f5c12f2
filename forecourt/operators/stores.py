"""Store addresses and managers, plus the store and store ZIP code listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.functions.formats import address_line, full_name
from forecourt.functions.text import alphabetical
from forecourt.operators.joins import broadcast_if_small
from forecourt.operators.ordering import with_global_row_number
from forecourt.sources.tables import Tables

PROFILE_COLUMNS = ("store_id", "store_name", "store_address", "manager_name")


def broadcast_per_store_if_small(df: DataFrame, tables: Tables) -> DataFrame:
    """Broadcast `df` if the stores table is small. `df` must have at most one row per store."""
    return broadcast_if_small(df, bounded_by=tables.stores)


def store_names(tables: Tables) -> DataFrame:
    return tables.stores.select("store_id", "store_name")


def stores_with_address(tables: Tables) -> DataFrame:
    """Join stores to their address and ZIP code, dropping stores that lack either."""
    stores, addresses, zip_codes = (
        tables[name].drop("created_stamp")
        for name in ("stores", "addresses", "zip_codes")
    )
    return stores.join(addresses, "address_id").join(zip_codes, "zip_code")


def store_profiles(tables: Tables) -> DataFrame:
    """Return the name, address and manager of each store with a known address and manager.

    Reports render an empty apartment number as a bare `#`, whereas the catalogue omits it.
    """
    managers = tables.user_info.select(
        col("user_id").alias("manager_id"), full_name().alias("manager_name")
    )
    stores = stores_with_address(tables).select(
        "store_id",
        "store_name",
        "manager_id",
        address_line(col("apartment_no")).alias("store_address"),
    )
    return managers.join(
        broadcast_per_store_if_small(stores, tables), "manager_id"
    ).select(*PROFILE_COLUMNS)


def with_store_profile(metrics: DataFrame, tables: Tables) -> DataFrame:
    """Prepend the store profile columns to `metrics`, dropping rows with no matching profile."""
    return broadcast_per_store_if_small(store_profiles(tables), tables).join(
        metrics, "store_id"
    )


def store_list(tables: Tables) -> DataFrame:
    """Return all stores, numbered in name order."""
    return with_global_row_number(
        store_names(tables), [alphabetical("store_name"), "store_id"]
    )


def store_zips(tables: Tables) -> DataFrame:
    """Return the distinct ZIP codes that have a store, numbered in ZIP code order."""
    locations = (
        stores_with_address(tables).select("zip_code", "city", "state_code").distinct()
    )
    return with_global_row_number(locations, ["zip_code"])

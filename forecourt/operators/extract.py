"""Extraction of a referentially complete database subset for selected stores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.operators.graphs import reachable_nodes
from forecourt.operators.joins import union_all
from forecourt.schema import TABLES
from forecourt.sources.tables import Tables
from forecourt.workspace import materialize, materialize_all

# Rows of these tables are extracted only if they belong to one of the selected stores.
OWNED_TABLES = ("vehicles", "vehicle_sales", "vehicle_feat_map")


def store_ids_in_zip(tables: Tables, zip_code: str) -> DataFrame:
    """Return the ids of the stores whose address has exactly this ZIP code."""
    addresses = tables.addresses.where(col("zip_code") == zip_code)
    return tables.stores.join(addresses, "address_id").select("store_id")


def extract(tables: Tables, store_ids: DataFrame) -> dict[str, DataFrame]:
    """Extract the given stores, their vehicles, sales and feature links, and all referenced rows.

    Foreign keys are followed transitively: from a buyer to their store, to its manager, possibly to
    another store, and so on. Vehicles of stores included only by reference are not extracted.
    """
    vehicles = materialize(tables.vehicles.join(store_ids, "store_id", "semi"))
    sales, links = materialize_all(
        tables.vehicle_sales.join(vehicles, "vehicle_id", "semi"),
        tables.vehicle_feat_map.join(vehicles, "vehicle_id", "semi"),
    )
    subset = {"vehicles": vehicles, "vehicle_sales": sales, "vehicle_feat_map": links}

    buyer_stores = (
        _referenced_rows(tables, "user_info", subset).select("store_id").dropna()
    )
    reachable = reachable_nodes(
        _manager_links(tables), store_ids.union(buyer_stores).toDF("node")
    )
    subset["stores"] = tables.stores.join(
        reachable.toDF("store_id"), "store_id", "semi"
    )
    for name in ("user_info", "addresses"):
        subset[name] = materialize(_referenced_rows(tables, name, subset))
    for name in ("zip_codes", "vehicle_features"):
        subset[name] = _referenced_rows(tables, name, subset)
    return {
        name: subset[name].select(*table.column_types) for name, table in TABLES.items()
    }


def _manager_links(tables: Tables) -> DataFrame:
    """Return an edge from each store to the store referenced by its manager's user row."""
    stores = tables.stores.select(col("store_id").alias("src"), "manager_id")
    users = tables.user_info.select(col("user_id").alias("manager_id"), "store_id")
    return stores.join(users, "manager_id").select("src", col("store_id").alias("dst"))


def _referenced_rows(
    tables: Tables, parent: str, subset: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rows of `parent` referenced by a foreign key in the `subset` tables."""
    (key,) = TABLES[parent].key
    referenced_keys = union_all(
        df.select(col(field.name).alias(key))
        for name, df in subset.items()
        for field in TABLES[name].pointers
        if field.foreign_key.parent == parent
    )
    return tables[parent].join(referenced_keys.distinct(), key, "semi")

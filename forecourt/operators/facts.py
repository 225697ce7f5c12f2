"""Joins between vehicles and sales that most reports build on.

A vehicle has no status column: it is available if and only if no sale references it, regardless of
the sale date. A sale has no store column: it is attributed to the store of its vehicle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from forecourt.functions.text import trim_and_lower
from forecourt.schema import MONEY_TOTAL
from forecourt.sources.tables import Tables


def unsold_vehicles(tables: Tables) -> DataFrame:
    return tables.vehicles.join(tables.vehicle_sales, "vehicle_id", "anti")


def sales_with_vehicles(tables: Tables) -> DataFrame:
    """Inner join sales to their vehicles. `created_stamp` comes from the vehicle."""
    return tables.vehicle_sales.drop("created_stamp").join(
        tables.vehicles, "vehicle_id"
    )


def vehicles_with_outcome(tables: Tables) -> DataFrame:
    """Return one row per vehicle with `sold_on` and `proceeds`, both null if it is unsold."""
    outcomes = tables.vehicle_sales.groupBy("vehicle_id").agg(
        F.min("purchase_date").alias("sold_on"), F.sum("sale_price").alias("proceeds")
    )
    return tables.vehicles.join(outcomes, "vehicle_id", "left")


def with_normalized_names(vehicles: DataFrame) -> DataFrame:
    """Trim and lowercase `brand` and `model`, so that variants of one model group together."""
    return vehicles.withColumns(
        {name: trim_and_lower(name) for name in ("brand", "model")}
    )


def money_total(amount: Column | str) -> Column:
    """Return the exact sum of `amount`, or 0 if there are no non-null values."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TOTAL)

"""Streaming inventory views. `tables.vehicles` and `tables.vehicle_sales` are both streams.

A sale may arrive before its vehicle or years after it, so the stream-stream joins retain a few
columns of every row in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.dates import utc_date
from forecourt.operators.facts import money_total
from forecourt.sources.snapshots import SnapshotDraft, Target
from forecourt.sources.tables import Tables
from forecourt.streaming.runtime import publish_batches

QUICK_SALE_DAYS = 14


def available_inventory(tables: Tables, target: Target) -> DataStreamWriter:
    """Maintain `available_inventory`: count and value of unsold vehicles per store and body style.

    A vehicle is added to the totals on arrival and subtracted once it is joined to a sale.
    """
    group_columns = ("store_id", "body_style")
    listed_df = tables.vehicles.select("vehicle_id", *group_columns, "price")
    sold_df = listed_df.join(
        tables.vehicle_sales.select("vehicle_id").distinct(), "vehicle_id"
    )

    def to_deltas(vehicles_df: DataFrame, sign: int) -> DataFrame:
        value_delta = (col("price") * sign).alias("stock_value")
        return vehicles_df.select(
            *group_columns, lit(sign).alias("available_vehicles"), value_delta
        )

    def process_batch(batch_df: DataFrame, draft: SnapshotDraft) -> None:
        if "available_inventory" in draft.base:
            batch_df = draft.base.read("available_inventory").unionByName(batch_df)
        totals_df = batch_df.groupBy(*group_columns).agg(
            F.sum("available_vehicles").alias("available_vehicles"),
            money_total("stock_value").alias("stock_value"),
        )
        draft.replace(
            "available_inventory", totals_df.where(col("available_vehicles") > 0)
        )

    return publish_batches(
        to_deltas(listed_df, 1).union(to_deltas(sold_df, -1)), target, process_batch
    )


def quick_sales(
    tables: Tables, target: Target, days: int = QUICK_SALE_DAYS
) -> DataStreamWriter:
    """Append to `quick_sales` each sale made within `days` days of its vehicle's listing."""
    listed_df = tables.vehicles.select(
        "vehicle_id", "store_id", "price", utc_date("created_stamp").alias("listed_on")
    )
    sales_df = tables.vehicle_sales.select(
        "trans_id", "vehicle_id", "sale_price", "purchase_date"
    )
    joined_df = listed_df.join(sales_df, "vehicle_id").select(
        "trans_id",
        "vehicle_id",
        "store_id",
        datediff("purchase_date", "listed_on").alias("days_to_sell"),
        (col("price") - col("sale_price")).alias("discount"),
    )
    quick_sales_df = joined_df.where(col("days_to_sell").between(0, days))
    return publish_batches(
        quick_sales_df,
        target,
        lambda batch_df, draft: draft.append("quick_sales", batch_df),
    )

"""Sales enriched with buyer, vehicle and store details: recent transactions and buyer receipts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, datediff, desc, lit

from forecourt.functions.formats import full_name
from forecourt.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_few
from forecourt.operators.ordering import (
    running_max,
    total,
    with_global_row_number,
    with_preceding_aggregates,
)
from forecourt.operators.stores import store_names
from forecourt.schema import MONEY_TOTAL
from forecourt.sources.tables import Tables

PANEL_SIZE = 75
PANEL_COLUMNS = (
    "trans_id",
    "sale_price",
    "purchase_date",
    "buyer_name",
    "buyer_email",
    "vehicle_id",
    "brand",
    "model",
    "model_year",
    "body_style",
    "store_name",
)
VEHICLE_DETAILS = (
    "vehicle_id",
    "brand",
    "model",
    "model_year",
    "body_style",
    "store_id",
)

# Initial number of candidate sales per panel row, tried before joining the full sales table.
_SHORTLIST_FACTOR = 4
# Multiplier applied to the candidate limit each time the candidates do not fill the panel.
_SHORTLIST_GROWTH = 32


def latest_first() -> list[Column]:
    return [desc("purchase_date"), desc("trans_id")]


def sale_details(
    sales: DataFrame, tables: Tables, max_rows: int | None = None
) -> DataFrame:
    """Enrich `sales` with buyer, vehicle and store details, dropping unmatched sales.

    `max_rows` is an upper bound on the row count of `sales`. If it is small enough, `sales` is
    broadcast to avoid shuffling the large tables.
    """
    vehicles = tables.vehicles.select(*VEHICLE_DETAILS)
    buyers = tables.user_info.select(
        col("user_id").alias("buyer_id"),
        full_name().alias("buyer_name"),
        col("email").alias("buyer_email"),
    )
    stores = store_names(tables)
    for dimension, join_key in (
        (vehicles, "vehicle_id"),
        (buyers, "buyer_id"),
        (stores, "store_id"),
    ):
        sales = (sales if max_rows is None else broadcast_if_few(sales, max_rows)).join(
            dimension, join_key
        )
    return sales


def build_latest_sales_panel(enriched_sales: DataFrame, size: int) -> DataFrame:
    """Return the latest `size` rows of `enriched_sales`, numbered newest first."""
    panel = enriched_sales.select(*PANEL_COLUMNS).orderBy(*latest_first()).limit(size)
    return with_global_row_number(panel, latest_first())


def recent_transactions(
    tables: Tables,
    size: int = PANEL_SIZE,
    prune_tables: Callable[[DataFrame], Tables] | None = None,
) -> DataFrame:
    """Return the latest `size` sales that have a matching buyer, vehicle and store.

    A small candidate set of recent sales nearly always yields enough matches. The full sales table
    is joined only if larger candidate sets also fall short. The optional `prune_tables` callback
    restricts `tables` to the given sales and the rows they reference.
    """

    def build_panel(sales: DataFrame, max_rows: int | None = None) -> DataFrame:
        candidate_tables = (
            prune_tables(sales)
            if prune_tables
            else tables.replacing(vehicle_sales=sales)
        )
        return build_latest_sales_panel(
            sale_details(candidate_tables.vehicle_sales, candidate_tables, max_rows),
            size,
        )

    candidate_limit = size * _SHORTLIST_FACTOR
    while True:
        panel = build_panel(
            tables.vehicle_sales.orderBy(*latest_first()).limit(candidate_limit),
            candidate_limit,
        )
        if panel.count() == size or tables.vehicle_sales.count() <= candidate_limit:
            return panel
        candidate_limit *= _SHORTLIST_GROWTH
        if candidate_limit > MAX_BROADCAST_ROWS:
            return build_panel(tables.vehicle_sales)


def buyer_receipts(tables: Tables) -> DataFrame:
    """Number each buyer's purchases, adding a running total and the days since the previous one."""
    receipts = sale_details(tables.vehicle_sales, tables).select(
        "trans_id",
        "buyer_id",
        "buyer_name",
        "purchase_date",
        concat_ws(" ", "brand", "model", "model_year").alias("vehicle_text"),
        "store_name",
        "sale_price",
    )
    aggregates = {
        "bought_before": total(lit(1)),
        "spent_before": total("sale_price"),
        "previous_date": running_max("purchase_date"),
    }
    return with_preceding_aggregates(
        receipts, ["buyer_id"], ["purchase_date", "trans_id"], aggregates
    ).select(
        "trans_id",
        "buyer_id",
        (col("bought_before") + 1).alias("receipt_no"),
        "buyer_name",
        "purchase_date",
        "vehicle_text",
        "store_name",
        "sale_price",
        (col("spent_before") + col("sale_price"))
        .cast(MONEY_TOTAL)
        .alias("total_so_far"),
        datediff("purchase_date", "previous_date").alias("days_since_previous"),
    )

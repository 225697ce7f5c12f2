"""JSON exports for downstream systems and display-ready reports for printing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get_json_object, lit

from forecourt.operators import display, reports
from forecourt.operators.catalogue import catalogue, catalogue_order, deletable_vehicles
from forecourt.operators.facts import money_total, unsold_vehicles
from forecourt.operators.joins import union_all
from forecourt.operators.stores import store_zips
from forecourt.operators.transactions import recent_transactions
from forecourt.plans import defaults
from forecourt.schema import MONEY_TOTAL
from forecourt.sources.json_export import export_for_front_end
from forecourt.sources.snapshots import Snapshot, Target
from forecourt.sources.tables import open_tables
from forecourt.workspace import run_concurrently

STOCK_FEED_COLUMNS = (
    "vehicle_id",
    "brand",
    "model",
    "model_year",
    "exterior_color",
    "price",
    "mpg",
    "range_miles",
)

# The JSON field summed for each panel's control total.
_CONTROL_MEMBERS = {
    "store_zips": None,
    "vehicles": "Price",
    "inventory": "AvailableVehicles",
    "monthly_sales": "CarsSoldThisMonth",
    "high_performing_stores": "TotalCarsSold",
    "transactions": "SalePrice",
}


def export_json(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the unsold vehicles as JSON Lines and return the lines as they were written."""
    feed = unsold_vehicles(open_tables(spark, source)).select(*STOCK_FEED_COLUMNS)
    export = export_for_front_end(Target(spark, target), {"stock_feed": feed})
    return spark.read.text(export.paths("stock_feed")).select(
        get_json_object("value", "$.VehicleID").cast("bigint").alias("vehicle_id"),
        col("value").alias("json_line"),
    )


def dashboard_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Export the six dashboard panels together and return control totals read from the export."""
    tables = open_tables(spark, source)
    builders = {
        "store_zips": lambda: store_zips(tables),
        "vehicles": lambda: catalogue(tables).orderBy(*catalogue_order()),
        "inventory": lambda: reports.inventory_by_body_type(tables),
        "monthly_sales": lambda: reports.monthly_sales_by_body_type(tables, today),
        "high_performing_stores": lambda: reports.high_performing_stores(tables),
        "transactions": lambda: recent_transactions(tables),
    }
    panels = dict(zip(builders, run_concurrently(spark, builders.values())))
    export = export_for_front_end(Target(spark, target), panels)
    return union_all(_compute_control_totals(export, panel) for panel in panels)


def vehicle_listing_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the whole catalogue as display-ready text, in catalogue order, and return it."""
    vehicles = catalogue(open_tables(spark, source)).orderBy(*catalogue_order())
    report = {"vehicle_listing": display.render_catalogue(vehicles)}
    return Target(spark, target).publish(report, "json").read("vehicle_listing")


def admin_listing_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the administrator's list as display-ready text, in catalogue order, and return it."""
    vehicles = deletable_vehicles(open_tables(spark, source)).orderBy(
        *catalogue_order()
    )
    report = {"admin_listing": display.render_admin_list(vehicles)}
    return Target(spark, target).publish(report, "json").read("admin_listing")


def transaction_report(spark: SparkSession, source: str) -> DataFrame:
    """Render the latest sales as display-ready text."""
    return display.render_transactions(recent_transactions(open_tables(spark, source)))


def performance_report(spark: SparkSession, source: str) -> DataFrame:
    """Render the high-performing store-months as display-ready text."""
    return display.render_performance(
        reports.high_performing_stores(open_tables(spark, source))
    )


def store_zip_labels(spark: SparkSession, source: str) -> DataFrame:
    """Build the labels for the store ZIP selector."""
    return display.render_zip_labels(store_zips(open_tables(spark, source)))


def _compute_control_totals(export: Snapshot, panel: str) -> DataFrame:
    amount_field = _CONTROL_MEMBERS[panel]
    amount = col(amount_field) if amount_field else lit(0)
    return export.read(panel).agg(
        lit(panel).alias("panel"),
        count("*").alias("row_count"),
        money_total(amount.cast(MONEY_TOTAL)).alias("amount_total"),
    )

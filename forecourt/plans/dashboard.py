"""Read-only dashboard jobs: reports, catalogue, search and latest sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import catalogue, reports, transactions
from forecourt.operators import stores as store_lists
from forecourt.operators.catalogue import VehicleSearch, catalogue_order
from forecourt.operators.ordering import with_global_row_number
from forecourt.plans import defaults
from forecourt.sources.tables import open_tables

_STORE_OVERVIEW = """
SELECT store_id, store_name,
       sum(available) AS available_vehicles,
       sum(sold) AS cars_sold_this_month,
       sum(good_months) AS high_performing_months
FROM (
    SELECT store_id, store_name, available_vehicles AS available, 0 AS sold, 0 AS good_months
    FROM inventory_by_body_type
    UNION ALL
    SELECT store_id, store_name, 0, cars_sold_this_month, 0 FROM monthly_sales_by_body_type
    UNION ALL
    SELECT store_id, store_name, 0, 0, 1 FROM high_performing_stores
)
GROUP BY store_id, store_name
"""


def inventory_by_body_type(spark: SparkSession, source: str) -> DataFrame:
    """Count unsold vehicles per store and body style, with the store's address and manager."""
    return reports.inventory_by_body_type(open_tables(spark, source))


def monthly_sales_by_body_type(
    spark: SparkSession, source: str, today: date = defaults.TODAY
) -> DataFrame:
    """Count this month's sales per store and body style, with the store's address and manager."""
    return reports.monthly_sales_by_body_type(open_tables(spark, source), today)


def high_performing_stores(
    spark: SparkSession, source: str, threshold: int = reports.HIGH_PERFORMANCE_SALES
) -> DataFrame:
    """List every store-month in the sales history with more than `threshold` cars sold."""
    return reports.high_performing_stores(open_tables(spark, source), threshold)


def register_views(
    spark: SparkSession, source: str, today: date = defaults.TODAY
) -> DataFrame:
    """Register the three reports as SQL views and return their totals per store."""
    reports.register_views(open_tables(spark, source), today)
    return spark.sql(_STORE_OVERVIEW)


def search_vehicles(
    spark: SparkSession, source: str, search: VehicleSearch = defaults.SEARCH
) -> DataFrame:
    """List the unsold vehicles that match the search filters, in catalogue order."""
    matches = catalogue.catalogue(open_tables(spark, source), search)
    return with_global_row_number(matches, catalogue_order())


def available_vehicles(spark: SparkSession, source: str) -> DataFrame:
    """List all unsold vehicles with their store and its address, in catalogue order."""
    return search_vehicles(spark, source, VehicleSearch())


def available_vehicles_by_zip(
    spark: SparkSession, source: str, zip_code: str = defaults.ZIP_CODE
) -> DataFrame:
    """List the unsold vehicles at stores in `zip_code`, which is trimmed before matching."""
    return search_vehicles(spark, source, VehicleSearch(zip_code=zip_code))


def admin_vehicles(spark: SparkSession, source: str) -> DataFrame:
    """List the unsold vehicles that an administrator may delete, in catalogue order."""
    deletable = catalogue.deletable_vehicles(open_tables(spark, source))
    return with_global_row_number(deletable, catalogue_order())


def recent_transactions(
    spark: SparkSession, source: str, size: int = transactions.PANEL_SIZE
) -> DataFrame:
    """List the latest sales with buyer, vehicle and store details."""
    return transactions.recent_transactions(open_tables(spark, source), size)


def store_zips(spark: SparkSession, source: str) -> DataFrame:
    """List the ZIP codes that have a store."""
    return store_lists.store_zips(open_tables(spark, source))


def stores(spark: SparkSession, source: str) -> DataFrame:
    """List all stores by name."""
    return store_lists.store_list(open_tables(spark, source))

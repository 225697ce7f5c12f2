"""Management reports: inventory, current-month sales and high-performing stores.

Each report aggregates on narrow keys before joining store names and addresses. This avoids
shuffling vehicle rows by store, where one large store would cause partition skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, month, year

from forecourt.functions.dates import in_month_of
from forecourt.operators.facts import sales_with_vehicles, unsold_vehicles
from forecourt.operators.stores import with_store_profile
from forecourt.sources.tables import Tables

# A store is high-performing in any month in which it sells more cars than this.
HIGH_PERFORMANCE_SALES = 30


def inventory_by_body_type(tables: Tables) -> DataFrame:
    """Count unsold vehicles per store and body style. Empty groups are omitted."""
    counts = (
        unsold_vehicles(tables)
        .groupBy("store_id", "body_style")
        .agg(count("*").alias("available_vehicles"))
    )
    return with_store_profile(counts, tables)


def monthly_sales_by_body_type(tables: Tables, today: date) -> DataFrame:
    """Count sales per store and body style in the month of `today`, including later days."""
    counts = (
        sales_with_vehicles(tables)
        .where(in_month_of(col("purchase_date"), today))
        .groupBy("store_id", "body_style")
        .agg(count("*").alias("cars_sold_this_month"))
    )
    return with_store_profile(counts, tables)


def sales_per_store_month(tables: Tables) -> DataFrame:
    """Count sales per store and month. Months without sales are omitted."""
    return (
        sales_with_vehicles(tables)
        .groupBy(
            "store_id",
            year("purchase_date").alias("sale_year"),
            month("purchase_date").alias("sale_month"),
        )
        .agg(count("*").alias("total_cars_sold"))
    )


def high_performing_stores(
    tables: Tables, threshold: int = HIGH_PERFORMANCE_SALES
) -> DataFrame:
    """Return every store and month with more than `threshold` sales, across all history."""
    qualifying_months = sales_per_store_month(tables).where(
        col("total_cars_sold") > threshold
    )
    return with_store_profile(qualifying_months, tables)


def register_views(tables: Tables, today: date) -> None:
    """Create or replace a temporary view for each report, named after the report."""
    views = {
        "inventory_by_body_type": inventory_by_body_type(tables),
        "monthly_sales_by_body_type": monthly_sales_by_body_type(tables, today),
        "high_performing_stores": high_performing_stores(tables),
    }
    for name, report in views.items():
        report.createOrReplaceTempView(name)

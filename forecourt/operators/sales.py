"""Store sales analytics: scorecards, rollups, trends, streaks and best-selling models.

Window functions here run over aggregates with one row per store and month, never over raw sales.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lag,
    lit,
    make_date,
    rank,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from forecourt.functions.dates import explode_months, month_start, month_start_after
from forecourt.operators.facts import (
    money_total,
    sales_with_vehicles,
    vehicles_with_outcome,
    with_normalized_names,
)
from forecourt.operators.ordering import top_per_group
from forecourt.operators.reports import HIGH_PERFORMANCE_SALES, sales_per_store_month
from forecourt.operators.stores import (
    stores_with_address,
    broadcast_per_store_if_small,
    store_names,
)
from forecourt.schema import MONEY_TOTAL
from forecourt.sources.tables import Tables

SUMMARY_KEY = ("store_id", "month_start", "body_style")
TOP_MODELS = 5
TREND_MONTHS = 24


def store_scorecard(tables: Tables) -> DataFrame:
    """Compute all-time stock, sales, revenue, discount and buyer metrics for every store."""
    is_available = col("trans_id").isNull()
    listed_counts = tables.vehicles.groupBy("store_id").agg(
        count("*").alias("vehicles_listed")
    )
    metrics = (
        tables.vehicles.join(
            tables.vehicle_sales.drop("created_stamp"), "vehicle_id", "left"
        )
        .groupBy("store_id")
        .agg(
            count_if(is_available).alias("vehicles_available"),
            money_total(when(is_available, col("price"))).alias("stock_value"),
            money_total("sale_price").alias("revenue"),
            money_total(col("price") - col("sale_price")).alias("discount_total"),
            count_distinct("buyer_id").alias("distinct_buyers"),
        )
    )
    vehicles_sold = col("vehicles_listed") - col("vehicles_available")
    return (
        store_names(tables)
        .join(listed_counts.join(metrics, "store_id"), "store_id", "left")
        .fillna(0)
        .select(
            "store_id",
            "store_name",
            "vehicles_listed",
            vehicles_sold.alias("vehicles_sold"),
            *metrics.drop("store_id").columns,
            try_divide(vehicles_sold, "vehicles_listed").alias("sell_through"),
        )
    )


def sales_rollup(tables: Tables) -> DataFrame:
    """Roll up yearly sales, revenue and distinct buyers by store, city, state and whole chain."""
    rollup_keys = ["sale_year", "state_code", "city", "store_id"]
    store_locations = broadcast_per_store_if_small(
        stores_with_address(tables).select("store_id", "state_code", "city"), tables
    )
    level = (
        when(grouping("store_id") == 0, "store")
        .when(grouping("city") == 0, "city")
        .when(grouping("state_code") == 0, "state")
        .otherwise("chain")
    )
    return (
        sales_with_vehicles(tables)
        .join(store_locations, "store_id")
        .withColumn("sale_year", year("purchase_date"))
        .groupingSets(
            [rollup_keys[:depth] for depth in range(1, len(rollup_keys) + 1)],
            *rollup_keys,
        )
        .agg(
            level.alias("area_level"),
            count("*").alias("cars_sold"),
            money_total("sale_price").alias("revenue"),
            count_distinct("buyer_id").alias("distinct_buyers"),
        )
        .select("area_level", *rollup_keys, "cars_sold", "revenue", "distinct_buyers")
    )


def sales_calendar(tables: Tables, start_month: date, months: int) -> DataFrame:
    """Return zero-filled monthly `cars_sold` per store for `months` months from `start_month`."""
    day = col("purchase_date")
    counts = (
        sales_with_vehicles(tables)
        .where(
            (day >= month_start_after(start_month, 0))
            & (day < month_start_after(start_month, months))
        )
        .groupBy("store_id", month_start(day).alias("month_start"))
        .agg(count("*").alias("cars_sold"))
    )
    month_spine = tables.stores.select(
        "store_id", explode_months(start_month, months).alias("month_start")
    )
    return month_spine.join(counts, ["store_id", "month_start"], "left").fillna(0)


def store_sales_trend(
    tables: Tables, today: date, months: int = TREND_MONTHS
) -> DataFrame:
    """Return each store's sales, MoM and YoY change, and rank for the last `months` months."""
    cars_sold = col("cars_sold")
    store_window = Window.partitionBy("store_id").orderBy("month_start")
    rank_window = Window.partitionBy("month_start").orderBy(cars_sold.desc())
    return sales_calendar(
        tables, month_start_after(today, 1 - months), months
    ).withColumns(
        {
            "change_on_month": cars_sold - lag(cars_sold, 1).over(store_window),
            "change_on_year": cars_sold - lag(cars_sold, 12).over(store_window),
            "month_rank": rank().over(rank_window),
        }
    )


def high_performing_streaks(
    tables: Tables, threshold: int = HIGH_PERFORMANCE_SALES
) -> DataFrame:
    """Find streaks of consecutive months in which a store sold more than `threshold` cars.

    Uses the gaps-and-islands technique: the month number minus its row number among the store's
    qualifying months is constant within a streak, so it identifies the streak.
    """
    month_number = col("sale_year") * 12 + col("sale_month")
    row_number = F.row_number().over(
        Window.partitionBy("store_id").orderBy(month_number)
    )
    first_day = make_date("sale_year", "sale_month", lit(1))
    return (
        sales_per_store_month(tables)
        .where(col("total_cars_sold") > threshold)
        .join(tables.stores.select("store_id"), "store_id")
        .withColumn("run", month_number - row_number)
        .groupBy("store_id", "run")
        .agg(
            F.min(first_day).alias("first_month"),
            F.max(first_day).alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("total_cars_sold").alias("cars_sold"),
        )
        .drop("run")
    )


def top_models_per_store(tables: Tables, top_n: int = TOP_MODELS) -> DataFrame:
    """Return each store's `top_n` best-selling models with their remaining stock."""
    models = (
        with_normalized_names(vehicles_with_outcome(tables))
        .groupBy("store_id", "brand", "model")
        .agg(
            count("sold_on").alias("cars_sold"),
            money_total("proceeds").alias("revenue"),
            count_if(col("sold_on").isNull()).alias("in_stock"),
        )
        .where(col("cars_sold") > 0)
        .join(tables.stores.select("store_id"), "store_id")
    )
    sort_order = [desc("cars_sold"), desc("revenue"), "brand", "model"]
    return top_per_group(models, ["store_id"], sort_order, top_n, "model_rank").select(
        "store_id", "model_rank", "brand", "model", "cars_sold", "revenue", "in_stock"
    )


def monthly_summary(tables: Tables) -> DataFrame:
    """Aggregate cars sold and revenue per store, month and body style. Supports streaming sales."""
    return (
        sales_with_vehicles(tables)
        .withColumn("month_start", month_start("purchase_date"))
        .groupBy(*SUMMARY_KEY)
        .agg(count("*").alias("cars_sold"), money_total("sale_price").alias("revenue"))
    )


def merge_into_summary(summary: DataFrame, increments: DataFrame) -> DataFrame:
    """Add the sales totals in `increments` to the stored `summary` and return the rows to upsert.

    `merge_result` is `updated` for groups present in the initial summary and `inserted` for groups
    added by any later merge.
    """
    existing = summary.select(*SUMMARY_KEY, struct("*").alias("earlier"))
    in_initial_summary = col("earlier.merge_result").isin("unchanged", "updated")
    return increments.join(existing, list(SUMMARY_KEY), "left").select(
        *SUMMARY_KEY,
        (col("cars_sold") + zeroifnull("earlier.cars_sold")).alias("cars_sold"),
        (col("revenue") + zeroifnull("earlier.revenue"))
        .cast(MONEY_TOTAL)
        .alias("revenue"),
        when(in_initial_summary, "updated").otherwise("inserted").alias("merge_result"),
    )

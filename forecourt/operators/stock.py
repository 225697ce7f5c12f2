"""Inventory analytics: aging, history, time to sell, duplicate listings and price outliers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    product,
    sequence,
    stack,
    when,
)

from forecourt.functions.dates import explode_days, utc_date
from forecourt.functions.text import folded, trimmed
from forecourt.operators.facts import (
    money_total,
    unsold_vehicles,
    vehicles_with_outcome,
    with_normalized_names,
)
from forecourt.operators.joins import join_group_aggregates
from forecourt.operators.ordering import total, with_preceding_aggregates
from forecourt.schema import MONEY_TOTAL
from forecourt.sources.tables import Tables
from forecourt.workspace import checkpoint

# Given enough peers, a price is an outlier if it differs from their median by over this factor.
OUTLIER_FACTOR = 2
MIN_PEERS = 5


def inventory_aging(tables: Tables, today: date) -> DataFrame:
    """Aggregate unsold vehicles by store, body style and age band (days since listing)."""
    days_listed = datediff(lit(today), utc_date("created_stamp"))
    age = col("age")
    age_band = (
        when(age.isNull(), "unknown")
        .when(age <= 30, "0-30")
        .when(age <= 90, "31-90")
        .when(age <= 365, "91-365")
        .otherwise("366+")
    )
    return (
        unsold_vehicles(tables)
        .withColumn("age", when(days_listed < 0, 0).otherwise(days_listed))
        .groupBy("store_id", "body_style", age_band.alias("age_band"))
        .agg(
            count("*").alias("vehicle_count"),
            money_total("price").alias("stock_value"),
            F.max(age).alias("oldest_days"),
        )
    )


def inventory_history(tables: Tables, start_date: date, end_date: date) -> DataFrame:
    """Return each store's daily arrivals, departures and closing stock for an inclusive date range.

    Earlier movements, and arrivals with no `created_stamp`, are assigned to the day before
    `start_date` as opening stock. A departure is clamped so that it never precedes the arrival.
    """
    opening_date = start_date - timedelta(days=1)
    arrival_date = greatest(utc_date("created_stamp"), lit(opening_date))
    departure_date = when(col("sold_on").isNotNull(), greatest("sold_on", arrival_date))
    change = col("change")
    daily_movements = (
        vehicles_with_outcome(tables)
        .select(
            "store_id",
            "price",
            stack(lit(2), arrival_date, lit(1), departure_date, lit(-1)).alias(
                "stock_date", "change"
            ),
        )
        .where(col("stock_date") <= end_date)
        .groupBy("store_id", "stock_date")
        .agg(
            count_if(change > 0).alias("arrivals"),
            count_if(change < 0).alias("departures"),
            money_total(change * col("price")).alias("value_change"),
        )
    )
    cumulative_window = Window.partitionBy("store_id").orderBy("stock_date")
    return (
        tables.stores.select(
            "store_id", explode_days(opening_date, end_date).alias("stock_date")
        )
        .join(daily_movements, ["store_id", "stock_date"], "left")
        .fillna(0)
        .withColumns(
            {
                "on_hand": F.sum(col("arrivals") - col("departures")).over(
                    cumulative_window
                ),
                "stock_value": F.sum("value_change")
                .over(cumulative_window)
                .cast(MONEY_TOTAL),
            }
        )
        .where(col("stock_date") >= start_date)
        .drop("value_change")
    )


def time_to_sell(tables: Tables, today: date) -> DataFrame:
    """Estimate the share of vehicles still unsold, per body style and week since listing.

    Averaging only sold vehicles would underestimate time to sell, so this Kaplan-Meier estimate
    includes vehicles still unsold as of `today` as right-censored observations. Every week up to
    the longest listing duration has a row, including weeks with no events.
    """
    is_sold = coalesce(col("sold_on") <= today, lit(False))
    days_listed = greatest(datediff(least("sold_on", lit(today)), "listed_on"), lit(0))
    week = col("week_no")
    style_window = Window.partitionBy("body_style")
    gap_start = lag(week, 1, 0).over(style_window.orderBy(week)) + 1
    survival_rate = 1 - col("cars_sold") / col("on_offer")
    return (
        vehicles_with_outcome(tables)
        .withColumn("listed_on", utc_date("created_stamp"))
        .where(col("listed_on") <= today)
        .groupBy(
            "body_style", (floor(days_listed / 7) + 1).cast("int").alias("week_no")
        )
        .agg(count("*").alias("last_seen"), count_if(is_sold).alias("cars_sold"))
        .withColumn(
            "on_offer", F.sum("last_seen").over(style_window.orderBy(week.desc()))
        )
        .withColumns({"event_week": week, "weeks": sequence(gap_start, week)})
        .withColumn("week_no", explode("weeks"))
        .withColumn(
            "cars_sold", col("cars_sold") * (week == col("event_week")).cast("int")
        )
        .withColumn(
            "share_unsold", product(survival_rate).over(style_window.orderBy(week))
        )
        .select("body_style", "week_no", "on_offer", "cars_sold", "share_unsold")
    )


def duplicate_listings(tables: Tables) -> DataFrame:
    """Find listings that duplicate an earlier one, and flag whether each can be deleted.

    Listings are duplicates if store, year, mileage and price are equal, and brand, model and colour
    match ignoring case, accents and surrounding whitespace.
    """
    text_columns = ("brand", "model", "exterior_color")
    dedup_keys = ["store_id", "model_year", "mileage", "price", *text_columns]
    listings = tables.vehicles.withColumns(
        {name: trimmed(name) for name in text_columns}
    )
    listings = listings.withColumns({name: folded(name) for name in text_columns})
    duplicate_groups = (
        listings.groupBy(*dedup_keys)
        .agg(
            F.min("vehicle_id").alias("first_vehicle_id"),
            count("*").alias("group_size"),
        )
        .where(col("group_size") > 1)
    )
    duplicates = join_group_aggregates(listings, duplicate_groups, dedup_keys)
    duplicates = duplicates.where(col("vehicle_id") > col("first_vehicle_id"))
    return vehicles_with_outcome(tables.replacing(vehicles=duplicates)).select(
        "vehicle_id",
        "first_vehicle_id",
        "group_size",
        col("sold_on").isNull().alias("deletable"),
    )


def price_outliers(tables: Tables) -> DataFrame:
    """Find unsold vehicles priced far from the median of all cars of the same model and year."""
    peer_keys = ["brand", "model", "model_year"]
    medians = median_prices(with_normalized_names(tables.vehicles), peer_keys)
    price = col("price")
    median = col("median_price")
    outlier_type = when(price > median * OUTLIER_FACTOR, "high")
    outlier_type = outlier_type.when(price * OUTLIER_FACTOR < median, "low")
    return (
        join_group_aggregates(
            with_normalized_names(unsold_vehicles(tables)), medians, peer_keys
        )
        .where((col("peer_count") >= MIN_PEERS) & outlier_type.isNotNull())
        .select(
            "vehicle_id",
            "price",
            "median_price",
            "peer_count",
            outlier_type.alias("verdict"),
        )
    )


def median_prices(vehicles: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute the exact lower `median_price` and the `peer_count`, grouped by `group_keys`.

    The median is derived from a cumulative histogram, so no task holds all prices of a group.
    """
    histogram = checkpoint(
        vehicles.groupBy(*group_keys, "price").agg(count("*").alias("cars"))
    )
    group_sizes = histogram.groupBy(*group_keys).agg(F.sum("cars").alias("peer_count"))
    cumulative = with_preceding_aggregates(
        histogram, group_keys, ["price"], {"cheaper": total("cars")}
    )
    median_rank = expr("(peer_count + 1) DIV 2")
    preceding_count = col("cheaper")
    return (
        join_group_aggregates(cumulative, group_sizes, group_keys)
        .where(
            (preceding_count < median_rank)
            & (median_rank <= preceding_count + col("cars"))
        )
        .select(*group_keys, col("price").alias("median_price"), "peer_count")
    )

"""Logged vehicle searches and search-to-sale attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_date

from forecourt.functions.dates import utc_date
from forecourt.functions.text import non_empty
from forecourt.operators.facts import sales_with_vehicles
from forecourt.operators.joins import join_group_aggregates, union_all
from forecourt.sources.tables import Tables

SEARCH_ROUTE = "vehicles"
ATTRIBUTION_DAYS = 30


def logged_searches(requests: DataFrame) -> DataFrame:
    return requests.where(col("route") == SEARCH_ROUTE)


def searches_before_sales(tables: Tables, days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Return the buyer's search count and latest search within each sale's attribution window.

    The window covers the sale date and the preceding `days` days. Searches are pre-aggregated per
    user and day, so the window stays small however often a user searches or buys.
    """
    searches = logged_searches(tables.api_requests).select(
        col("actor_id").alias("buyer_id"),
        unix_date(utc_date("received_at")).alias("day"),
        struct("received_at", "seq", col("criteria.body_style")).alias("search"),
    )
    sales = sales_with_vehicles(tables).withColumn("day", unix_date("purchase_date"))
    sale_days = tables.vehicle_sales.select(
        "buyer_id", unix_date("purchase_date").alias("day")
    )
    attribution_window = (
        Window.partitionBy("buyer_id").orderBy("day").rangeBetween(-days, 0)
    )
    search_activity = (
        union_all([searches.dropna(subset="buyer_id").distinct(), sale_days])
        .groupBy("buyer_id", "day")
        .agg(count("search").alias("searches"), F.max("search").alias("latest"))
        .select(
            "buyer_id",
            "day",
            F.sum("searches").over(attribution_window).alias("search_count"),
            F.max("latest").over(attribution_window).alias("latest"),
        )
        .where(col("search_count") > 0)
    )
    return join_group_aggregates(sales, search_activity, ["buyer_id", "day"]).select(
        "trans_id",
        "buyer_id",
        "search_count",
        col("latest.seq").alias("last_search_seq"),
        (non_empty("latest.body_style") == col("body_style")).alias(
            "body_style_matched"
        ),
    )

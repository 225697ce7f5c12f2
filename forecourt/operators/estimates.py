"""Approximate counts and quantiles from mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    col,
    count,
    date_add,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    quarter,
    sequence,
    trunc,
    when,
    year,
)

from forecourt.functions.dates import utc_date
from forecourt.functions.text import trim_and_lower
from forecourt.operators.facts import sales_with_vehicles, unsold_vehicles
from forecourt.operators.searches import logged_searches
from forecourt.schema import MONEY
from forecourt.sources.tables import Tables

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
ACTIVITY_WINDOW_DAYS = (1, 7, 30)
# Tracking this many terms keeps the count error below 0.03% of all searches.
TRACKED_TERMS = 10_000
FREQUENT_TERM_SHARE = 0.0045


def distinct_buyers(tables: Tables) -> DataFrame:
    """Count sales and estimate distinct buyers per store, by quarter and overall (`all`)."""
    quarterly = (
        sales_with_vehicles(tables)
        .groupBy("store_id", trunc("purchase_date", "quarter").alias("quarter"))
        .agg(
            count("*").alias("cars"),
            hll_sketch_agg("buyer_id", HLL_BITS).alias("buyers"),
        )
    )
    label = format_string("%d-Q%d", year("quarter"), quarter("quarter"))
    return (
        quarterly.withColumn("period_label", explode(array(label, lit("all"))))
        .groupBy("store_id", "period_label")
        .agg(
            F.sum("cars").alias("cars_sold"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def price_quantiles(tables: Tables) -> DataFrame:
    """Estimate asking price quantiles of unsold vehicles per body style and fuel type.

    Each quantile is an observed price, not an interpolated one.
    """
    cents = (col("price") * 100).cast("bigint")
    quantiles = percentile_approx(
        cents, list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    dollar_quantiles = {
        name: (col("cents")[index].cast("decimal(12,0)") / 100).cast(MONEY)
        for index, name in enumerate(PRICE_QUANTILES)
    }
    return (
        unsold_vehicles(tables)
        .groupBy("body_style", "fuel_type")
        .agg(count("*").alias("vehicle_count"), quantiles.alias("cents"))
        .withColumns(dollar_quantiles)
        .drop("cents")
    )


def active_users(requests: DataFrame) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day active users for each day with activity.

    The log is scanned once to build daily sketches, which are then merged over each window.
    """
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < window_days, col("users")))).alias(
            f"users_{window_days}d"
        )
        for window_days in ACTIVITY_WINDOW_DAYS
    ]
    return (
        requests.dropna(subset="actor_id")
        .groupBy(utc_date("received_at").alias("day"))
        .agg(hll_sketch_agg("actor_id", HLL_BITS).alias("users"))
        .withColumn(
            "age", explode(sequence(lit(0), lit(max(ACTIVITY_WINDOW_DAYS) - 1)))
        )
        .groupBy(date_add("day", age).alias("activity_date"))
        .agg(bool_or(age == 0).alias("was_active"), *estimates)
        .where("was_active")
        .drop("was_active")
    )


def top_search_terms(
    requests: DataFrame, min_share: float = FREQUENT_TERM_SHARE
) -> DataFrame:
    """Return the terms whose estimated share of all text searches is at least `min_share`."""
    max_terms = math.ceil(1 / min_share) + 1
    sketch = call_function(
        "approx_top_k", col("term"), lit(max_terms), lit(TRACKED_TERMS)
    )
    return (
        logged_searches(requests)
        .select("seq", trim_and_lower("criteria.search_text").alias("term"))
        .where(col("term") != "")
        .distinct()
        .agg(sketch.alias("frequent"), count("*").alias("total_searches"))
        .select(inline("frequent").alias("term", "count_estimate"), "total_searches")
        .where(col("count_estimate") >= col("total_searches") * min_share)
    )

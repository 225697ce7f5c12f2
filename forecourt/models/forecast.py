"""Monthly sales forecasts per store.

A single store has too few sales to fit its own trend, so chain-wide daily sales are extrapolated
linearly and allocated to stores by sales share. The trend and the shares both use all prior months,
with exponentially decaying weights. Outliers, such as a fleet deal, are capped first so that they
skew neither estimate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    greatest,
    last_day,
    least,
    lit,
    median,
    months_between,
    try_divide,
    when,
    zeroifnull,
)

from forecourt.functions.dates import explode_months, month_start, month_start_after
from forecourt.operators.facts import sales_with_vehicles
from forecourt.operators.reports import HIGH_PERFORMANCE_SALES
from forecourt.sources.tables import Tables
from forecourt.workspace import checkpoint

FORECAST_MONTHS = 3
# Half-lives, in months, of the decay weights for the trend and for the store shares.
TREND_HALF_LIFE = 6
SHARE_HALF_LIFE = 3
# Monthly sales are capped at the store's median * PEAK_FACTOR + PEAK_ALLOWANCE.
PEAK_FACTOR = 1.5
PEAK_ALLOWANCE = 5


def forecast_sales(
    tables: Tables, first_month: date, num_months: int = FORECAST_MONTHS
) -> DataFrame:
    """Return forecast and actual sales per store for `num_months` months from `first_month`.

    The forecast uses all sales before `first_month` and none from that month onward.
    """
    first_month = month_start_after(first_month, 0)
    month_offset = months_between("month_start", lit(first_month))
    monthly_sales = checkpoint(
        sales_with_vehicles(tables)
        .where(col("purchase_date") < month_start_after(first_month, num_months))
        .groupBy("store_id", month_start("purchase_date").alias("month_start"))
        .agg(count("*").alias("cars_sold"))
    )

    median_sales = median("cars_sold").over(Window.partitionBy("store_id"))
    capped_sales = least("cars_sold", median_sales * PEAK_FACTOR + PEAK_ALLOWANCE)
    history = monthly_sales.where(month_offset < 0).withColumns(
        {"step": month_offset, "per_day": capped_sales / _days_in_month()}
    )
    weighted_sales = F.sum(col("per_day") * _decay_weight(SHARE_HALF_LIFE))
    chain_sales = history.groupBy("step").agg(F.sum("per_day").alias("per_day"))
    level, slope, weighted_total = chain_sales.agg(
        *_weighted_linear_fit(), zeroifnull(weighted_sales)
    ).first()

    shares = history.groupBy("store_id").agg(
        try_divide(weighted_sales, lit(weighted_total)).alias("share")
    )
    chain_per_day = greatest(level + slope * month_offset, lit(0.0))
    forecast = chain_per_day * _days_in_month() * zeroifnull("share")
    return (
        tables.stores.select(
            "store_id", explode_months(first_month, num_months).alias("month_start")
        )
        .join(monthly_sales, ["store_id", "month_start"], "left")
        .join(shares, "store_id", "left")
        .select(
            "store_id",
            "month_start",
            zeroifnull("cars_sold").alias("actual_sales"),
            forecast.alias("forecast_sales"),
            (forecast > HIGH_PERFORMANCE_SALES).alias("expected_high_performing"),
        )
    )


def _decay_weight(half_life: int) -> Column:
    return F.pow(2.0, col("step") / half_life)


def _weighted_linear_fit() -> tuple[Column, Column]:
    """Return aggregates for the weighted least squares intercept and slope of `per_day` on `step`."""
    x = col("step")
    y = col("per_day")
    weight = _decay_weight(TREND_HALF_LIFE)

    def mean(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    slope = try_divide(mean(x * y) - mean(x) * mean(y), mean(x * x) - mean(x) * mean(x))
    slope = zeroifnull(when(count(x) > 1, slope))
    return zeroifnull(mean(y) - slope * mean(x)), slope


def _days_in_month() -> Column:
    return dayofmonth(last_day("month_start"))

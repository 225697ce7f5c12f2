"""Analytics jobs for sales, stores and buyers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import estimates, sales, transactions
from forecourt.plans import defaults
from forecourt.sources.tables import open_tables


def store_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate inventory, sales, revenue, discounts and buyer counts per store."""
    return sales.store_scorecard(open_tables(spark, source))


def sales_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up yearly sales at the store, city, state and chain levels."""
    return sales.sales_rollup(open_tables(spark, source))


def store_sales_trend(
    spark: SparkSession, source: str, today: date = defaults.TODAY
) -> DataFrame:
    """Report two years of monthly sales per store, with period-over-period changes and rank."""
    return sales.store_sales_trend(open_tables(spark, source), today)


def high_performing_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Find each store's streaks of consecutive high-performing months."""
    return sales.high_performing_streaks(open_tables(spark, source))


def top_models_per_store(spark: SparkSession, source: str) -> DataFrame:
    """Return each store's five best-selling models with their remaining inventory."""
    return sales.top_models_per_store(open_tables(spark, source))


def buyer_receipts(spark: SparkSession, source: str) -> DataFrame:
    """List every buyer's purchases with running totals."""
    return transactions.buyer_receipts(open_tables(spark, source))


def approx_distinct_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each store's distinct buyer count, per quarter and overall."""
    return estimates.distinct_buyers(open_tables(spark, source))

"""Inventory analytics and catalogue search jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import catalogue, estimates, features, neighbours, stock
from forecourt.operators.catalogue import VehicleSearch
from forecourt.operators.facts import unsold_vehicles
from forecourt.plans import defaults
from forecourt.sources.tables import open_tables


def inventory_aging(
    spark: SparkSession, source: str, today: date = defaults.TODAY
) -> DataFrame:
    """Summarize unsold inventory by store, body style and age band."""
    return stock.inventory_aging(open_tables(spark, source), today)


def inventory_history(
    spark: SparkSession,
    source: str,
    since: date = defaults.HISTORY_START,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Reconstruct each store's daily inventory from listing and sale dates."""
    return stock.inventory_history(open_tables(spark, source), since, today)


def time_to_sell(
    spark: SparkSession, source: str, today: date = defaults.TODAY
) -> DataFrame:
    """Estimate the share of vehicles still unsold each week after listing, per body style."""
    return stock.time_to_sell(open_tables(spark, source), today)


def duplicate_listings(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate vehicle listings and flag those that can be deleted."""
    return stock.duplicate_listings(open_tables(spark, source))


def price_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Flag unsold vehicles whose price is an outlier among comparable vehicles."""
    return stock.price_outliers(open_tables(spark, source))


def approx_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate price quantiles of unsold inventory to guide the price filter."""
    return estimates.price_quantiles(open_tables(spark, source))


def search_facets(
    spark: SparkSession, source: str, search: VehicleSearch = defaults.FACETED_SEARCH
) -> DataFrame:
    """Compute a search's facet counts for ZIP code, body style, year and price."""
    return catalogue.search_facets(open_tables(spark, source), search)


def similar_vehicles(spark: SparkSession, source: str) -> DataFrame:
    """Find the five most similar vehicles in stock for each unsold vehicle."""
    return neighbours.similar_vehicles(unsold_vehicles(open_tables(spark, source)))


def vehicle_feature_lists(spark: SparkSession, source: str) -> DataFrame:
    """Build the catalogue feature list for each unsold vehicle."""
    return features.feature_lists(open_tables(spark, source))


def search_by_features(
    spark: SparkSession, source: str, wanted: Sequence[str] = defaults.WANTED_FEATURES
) -> DataFrame:
    """Find the unsold vehicles that have all the requested features."""
    return features.vehicles_with_features(open_tables(spark, source), wanted)


def feature_bundles(spark: SparkSession, source: str) -> DataFrame:
    """Find frequent itemsets of vehicle features."""
    return features.feature_bundles(open_tables(spark, source))

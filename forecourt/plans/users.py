"""Audit and analytics jobs for user accounts and request logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import (
    access,
    accounts,
    estimates,
    history,
    search_replay,
    searches,
)
from forecourt.operators.catalogue import catalogue
from forecourt.plans import defaults
from forecourt.sources.tables import open_tables


def resolve_users(spark: SparkSession, source: str) -> DataFrame:
    """Enrich login attempts with the ID, name and role of the user matching the login email."""
    tables = open_tables(spark, source)
    return access.resolve_users(tables.api_requests, tables.user_info)


def audit_access(spark: SparkSession, source: str) -> DataFrame:
    """Label every logged request as allowed, unauthenticated or forbidden under the role rules."""
    tables = open_tables(spark, source)
    return access.audit_access(tables.api_requests, tables.user_info)


def audit_session_expiry(spark: SparkSession, source: str) -> DataFrame:
    """Determine the user's session state at the time of each logged request."""
    return access.session_states(open_tables(spark, source).api_requests)


def replay_request_history(
    spark: SparkSession, source: str, today: date = defaults.TODAY
) -> DataFrame:
    """Replay all logs together, evaluating each request against point-in-time table state."""
    return history.replay_history(open_tables(spark, source), today)


def replay_searches(spark: SparkSession, source: str) -> DataFrame:
    """Replay each logged search against current inventory and count its matches."""
    tables = open_tables(spark, source)
    return search_replay.replay_searches(tables.api_requests, catalogue(tables))


def search_to_purchase(spark: SparkSession, source: str) -> DataFrame:
    """Join each sale to its buyer's searches in the preceding 30 days."""
    return searches.searches_before_sales(open_tables(spark, source))


def approx_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users from the access log."""
    return estimates.active_users(open_tables(spark, source).api_requests)


def approx_top_search_terms(spark: SparkSession, source: str) -> DataFrame:
    """Find the most frequent vehicle search terms, with approximate counts."""
    return estimates.top_search_terms(open_tables(spark, source).api_requests)


def user_households(spark: SparkSession, source: str) -> DataFrame:
    """Group user accounts into households through shared addresses and phone numbers."""
    return accounts.assign_households(open_tables(spark, source).user_info)


def match_duplicate_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts that belong to the same person but have different emails."""
    tables = open_tables(spark, source)
    return accounts.find_duplicate_accounts(tables.user_info, tables.addresses)


def duplicate_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate addresses and count the users that merging them would reassign."""
    tables = open_tables(spark, source)
    return accounts.find_duplicate_addresses(tables.addresses, tables.user_info)

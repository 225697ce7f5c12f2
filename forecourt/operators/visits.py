"""Sessionize each user's requests into visits, which end after more than an hour of inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, unix_micros, unix_seconds

from forecourt.operators.searches import SEARCH_ROUTE

VISIT_TIMEOUT_SECONDS = 3600


def aggregate_partial_visits(requests: DataFrame) -> DataFrame:
    """Pre-aggregate deduplicated `requests` by actor and time bucket.

    A bucket is as long as the visit timeout, so an actor's requests in it belong to one visit.
    Even a very active actor has at most one row per bucket, which bounds the window in
    `merge_visits`.
    """
    time_bucket = floor(unix_seconds("received_at") / VISIT_TIMEOUT_SECONDS).alias(
        "period"
    )
    return (
        requests.groupBy("actor_id", time_bucket)
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("request_count"),
            count_if(col("route") == SEARCH_ROUTE).alias("search_count"),
        )
        .drop("period")
    )


def merge_visits(partial_visits: DataFrame) -> DataFrame:
    """Merge each actor's partial or existing visits that overlap or fall within the timeout."""
    actor_window = Window.partitionBy("actor_id").orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        actor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_at") - unix_micros(previous_end)
    return (
        partial_visits.withColumn(
            "starts_visit", gap_micros > VISIT_TIMEOUT_SECONDS * 10**6
        )
        .withColumn("visit", count_if("starts_visit").over(actor_window))
        .groupBy("actor_id", "visit")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("request_count").alias("request_count"),
            F.sum("search_count").alias("search_count"),
        )
        .drop("visit")
    )

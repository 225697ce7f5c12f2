"""Run streaming jobs over files in a landing directory."""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import SparkSession

from forecourt.plans import defaults
from forecourt.sources.snapshots import Target
from forecourt.sources.tables import open_tables
from forecourt.streaming import activity, changes, runtime, sales, stock

StreamName = Literal[
    "monthly_sales",
    "high_performing_stores",
    "recent_transactions",
    "available_inventory",
    "quick_sales",
    "access_denials",
    "user_visits",
    "vehicle_intake",
    "register_buyers",
    "vehicle_deletes",
]


def stream(
    spark: SparkSession,
    name: StreamName,
    source: str,
    landing: str,
    target: str,
    today: date = defaults.TODAY,
    files_per_batch: int | None = None,
    every: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run a streaming job over incoming Parquet files, resuming from its last checkpoint.

    Streaming tables are read from `landing/TABLE` and static tables from `source`. If `every` is
    a trigger interval such as `1 minute`, the job keeps running; otherwise it stops after
    processing all available files.
    """
    job, *streaming_tables = {
        "monthly_sales": (sales.monthly_sales, "vehicle_sales"),
        "high_performing_stores": (sales.high_performing_stores, "vehicle_sales"),
        "recent_transactions": (sales.recent_transactions, "vehicle_sales"),
        "available_inventory": (stock.available_inventory, "vehicles", "vehicle_sales"),
        "quick_sales": (stock.quick_sales, "vehicles", "vehicle_sales"),
        "access_denials": (activity.access_denials, "api_requests"),
        "user_visits": (activity.user_visits, "api_requests"),
        "vehicle_intake": (
            partial(changes.vehicle_intake, today=today),
            "admin_requests",
        ),
        "register_buyers": (
            partial(changes.register_buyers, today=today),
            "registrations",
        ),
        "vehicle_deletes": (changes.vehicle_deletes, "admin_requests"),
    }[name]
    streams = {
        table: runtime.read_stream(spark, table, f"{landing}/{table}", files_per_batch)
        for table in streaming_tables
    }
    writer = job(open_tables(spark, source).replacing(**streams), Target(spark, target))
    runtime.start(spark, writer, every, state_partitions).awaitTermination()

"""A catalog database bucketed for repeated reporting queries.

Nearly every report joins vehicles to sales, which is the only shuffle that grows with the data.
Bucketing both tables and the feature links by `vehicle_id` incurs that shuffle once, at write time.
"""

from __future__ import annotations

import functools

from forecourt.schema import TABLES
from forecourt.sources.tables import CATALOG_PREFIX, Tables, open_tables
from forecourt.workspace import run_concurrently

BUCKET_KEY = "vehicle_id"
# Choose enough buckets for each to hold about 1 GB of vehicle data.
BUCKETS = 256


def create_database(
    tables: Tables, name: str, location: str, buckets: int = BUCKETS
) -> Tables:
    """Save the stored tables under `location` as the database `name`, which must not exist yet.

    Jobs read it as the source `catalog:NAME`.
    """
    spark = tables.vehicles.sparkSession

    def save_table(table: str) -> None:
        df = tables[table]
        writer = df.write
        if BUCKET_KEY in df.columns:
            file_per_bucket_writer = df.repartition(buckets, BUCKET_KEY).write
            writer = file_per_bucket_writer.bucketBy(buckets, BUCKET_KEY).sortBy(
                BUCKET_KEY
            )
        writer.saveAsTable(f"{name}.{table}", format="parquet")

    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :path",
        {"name": name, "path": location},
    )
    run_concurrently(spark, [functools.partial(save_table, table) for table in TABLES])
    return open_tables(spark, CATALOG_PREFIX + name)

"""Ingestion jobs: full reloads, change files, database copies and extracts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.operators import (
    extract,
    identifiers,
    inspection,
    loading,
    quality,
    staging,
)
from forecourt.operators.accounts import with_managed_store
from forecourt.operators.joins import union_all
from forecourt.operators.reports import register_views
from forecourt.plans import defaults
from forecourt.schema import TABLES, VEHICLE_SALES
from forecourt.sources import changes, jdbc, sql_dump, warehouse
from forecourt.sources.snapshots import Snapshot, Target
from forecourt.sources.tables import Tables, open_tables
from forecourt.workspace import materialize

_ALL_REPORTS = """
SELECT 'inventory' AS view_name, store_id, body_style AS group_label, available_vehicles AS cars
FROM inventory_by_body_type
UNION ALL
SELECT 'monthly_sales', store_id, body_style, cars_sold_this_month
FROM monthly_sales_by_body_type
UNION ALL
SELECT 'high_performing', store_id, printf('%04d-%02d', sale_year, sale_month), total_cars_sold
FROM high_performing_stores
"""


class LoadRefused(Exception):
    """A full reload failed validation. `violations` holds the row count per table and rule."""

    def __init__(self, violations: Mapping[tuple[str, str], int]):
        self.violations = dict(violations)
        details = (
            f"{table}.{rule}: {count}"
            for (table, rule), count in sorted(violations.items())
        )
        super().__init__(
            f"nothing was loaded; lines that break a rule: {', '.join(details)}"
        )


def load_tables(spark: SparkSession, source: str) -> DataFrame:
    """Validate the eight stored tables against their declared schemas and profile every column."""
    return inspection.column_profile(open_tables(spark, source, verify=True))


def load_jdbc(
    spark: SparkSession, database: jdbc.Database, target: str | None = None
) -> DataFrame:
    """Copy the eight tables from a relational database over JDBC and profile them."""
    snapshot = jdbc.copy_database(database, Target(spark, target))
    return inspection.column_profile(Tables(snapshot.read))


def load_dump(dump_path: str, target: Target) -> Snapshot:
    """Replace the eight tables from the SQL dump at `dump_path`, or raise `DumpRefused`."""
    return target.publish(sql_dump.read_dump(target.spark, dump_path))


def load_sql_dump(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the eight tables from a SQL dump of the application's database, and profile them.

    `source` is a dump file or a directory of dump files. Passwords are excluded. If any statement
    cannot be parsed or applied, nothing is loaded.
    """
    return inspection.column_profile(
        Tables(load_dump(source, Target(spark, target)).read)
    )


def build_warehouse(
    spark: SparkSession,
    source: str,
    name: str,
    target: str,
    buckets: int = warehouse.BUCKETS,
) -> DataFrame:
    """Copy the stored tables to a new catalog database, bucketed for shuffle-free vehicle joins."""
    tables = open_tables(spark, source, verify=True)
    return inspection.column_profile(
        warehouse.create_database(tables, name, target, buckets)
    )


def load_staged_sales(
    spark: SparkSession, source: str, today: date = defaults.TODAY
) -> DataFrame:
    """Parse the staged sales into typed columns, resolving relative dates against `today`."""
    return staging.typed_rows(
        open_tables(spark, source).load_rows, VEHICLE_SALES, today
    )


def assign_ids(
    spark: SparkSession,
    source: str,
    today: date = defaults.TODAY,
    first_ids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Assign consecutive IDs to staged rows in line order, starting after each table's max ID."""
    tables = open_tables(spark, source)
    return identifiers.assign_ids(tables.load_rows, tables, today, first_ids)


def load_all_or_nothing(parsed_df: DataFrame, target: Target, today: date) -> Snapshot:
    """Replace the eight tables with `loading.parse` output, or raise `LoadRefused`."""
    violation_counts = (
        quality.find_all_violations(parsed_df)
        .groupBy("table_name", "rule_name")
        .count()
        .collect()
    )
    if violation_counts:
        raise LoadRefused(
            {(table, rule): count for table, rule, count in violation_counts}
        )
    return target.publish(loading.build_typed_tables(parsed_df, today))


def bulk_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Reload all eight tables if every staged row passes validation, and profile the result."""
    parsed_df = loading.parse(open_tables(spark, source).load_rows, today)
    snapshot = load_all_or_nothing(parsed_df, Target(spark, target), today)
    return inspection.column_profile(Tables(snapshot.read))


def bulk_load_quarantine(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Load the valid staged rows, quarantine the rest and report each line's outcome."""
    staged_df = open_tables(spark, source).load_rows
    load_result = loading.split_valid_and_rejected(staged_df, today)
    snapshot = Target(spark, target).publish(
        {**load_result.tables, "quarantine": load_result.quarantine}
    )
    rejected_df = snapshot.read("quarantine").select("line_no", "outcome")
    lines_df = staged_df.select("line_no", "table_name")
    return lines_df.join(rejected_df, "line_no", "left").fillna({"outcome": "loaded"})


def rebuild_database(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Load the staged rows, link managers to stores, then register and query the report views."""
    load_result = loading.split_valid_and_rejected(
        open_tables(spark, source).load_rows, today
    )
    users_df = with_managed_store(
        load_result.tables["user_info"], load_result.tables["stores"]
    )
    output_tables = {
        **load_result.tables,
        "user_info": users_df,
        "quarantine": load_result.quarantine,
    }
    register_views(Tables(Target(spark, target).publish(output_tables).read), today)
    return spark.sql(_ALL_REPORTS)


def read_change_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    kind: changes.ChangeKind = "admin_add",
) -> DataFrame:
    """Read a directory of JSON Lines change requests and quarantine the corrupt records."""
    requests_df = changes.read_changes(spark, source, kind)
    Target(spark, target).publish(
        {"corrupt_requests": changes.corrupt_requests(requests_df, kind)}
    )
    return changes.build_change_batch(requests_df, kind)


def store_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    zip_code: str = defaults.ZIP_CODE,
) -> DataFrame:
    """Write a referentially complete extract for the stores in one ZIP code and list its rows.

    `in_start` is true for rows that belong to those stores and false for rows that are included
    only because a foreign key references them.
    """
    tables = open_tables(spark, source)
    store_ids_df = materialize(extract.store_ids_in_zip(tables, zip_code))
    snapshot = Target(spark, target).publish(extract.extract(tables, store_ids_df))

    def list_extracted_rows(name: str) -> DataFrame:
        df = snapshot.read(name)
        in_start = lit(name in extract.OWNED_TABLES)
        if name == "stores":
            df = df.join(
                store_ids_df.withColumn("is_own", lit(True)), "store_id", "left"
            )
            in_start = col("is_own").isNotNull()
        key = inspection.row_key(TABLES[name])
        return df.select(lit(name).alias("table_name"), key, in_start.alias("in_start"))

    return union_all(map(list_extracted_rows, TABLES))

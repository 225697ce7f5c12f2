"""Data-quality jobs for staged loads, registrations and the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import inspection, quality
from forecourt.operators.registration import find_password_violations
from forecourt.operators.staging import parse_rows
from forecourt.plans import defaults
from forecourt.sources.snapshots import Target
from forecourt.sources.tables import open_tables
from forecourt.workspace import checkpoint


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Find nulls in the required columns and keys of the staged rows."""
    return quality.find_null_violations(open_tables(spark, source).load_rows)


def check_type_bounds(
    spark: SparkSession, source: str, today: date = defaults.TODAY
) -> DataFrame:
    """Find staged values that are too long, cannot be parsed or overflow their column type."""
    return quality.find_type_violations(open_tables(spark, source).load_rows, today)


def check_ranges(
    spark: SparkSession, source: str, today: date = defaults.TODAY
) -> DataFrame:
    """Find staged years, mileages, prices and seat counts outside their allowed ranges."""
    return quality.find_range_violations(open_tables(spark, source).load_rows, today)


def check_enums(
    spark: SparkSession, source: str, today: date = defaults.TODAY
) -> DataFrame:
    """Validate enum columns and report the canonical value where only the case differs."""
    return quality.find_enum_violations(open_tables(spark, source).load_rows, today)


def check_unique(
    spark: SparkSession, source: str, today: date = defaults.TODAY
) -> DataFrame:
    """Find duplicate keys, emails and feature names, and vehicles sold twice, in staged rows."""
    parsed_df = parse_rows(open_tables(spark, source).load_rows, today)
    return quality.find_unique_violations(
        checkpoint(parsed_df.select("line_no", "table_name", "values"))
    )


def check_foreign_keys(
    spark: SparkSession, source: str, today: date = defaults.TODAY
) -> DataFrame:
    """Find staged rows whose foreign key has no matching parent in the staged data."""
    parsed_df = parse_rows(open_tables(spark, source).load_rows, today)
    return quality.find_foreign_key_violations(checkpoint(parsed_df.drop("faults")))


def quality_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Write all violations in a staged load and count them per table and rule."""
    parsed_df = checkpoint(
        parse_rows(open_tables(spark, source).load_rows, today).drop("cells")
    )
    snapshot = Target(spark, target).publish(
        {"violations": quality.find_all_violations(parsed_df)}
    )
    return quality.count_violations(parsed_df, snapshot.read("violations"))


def check_password_policy(spark: SparkSession, source: str) -> DataFrame:
    """Report password policy violations for each registration without exposing passwords."""
    return find_password_violations(open_tables(spark, source).registrations)


def check_stored_references(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the orphaned rows found in the stored tables and count them per foreign key."""
    tables = open_tables(spark, source)
    snapshot = Target(spark, target).publish(
        {"orphans": inspection.orphan_rows(tables)}
    )
    return inspection.orphan_counts(tables, snapshot.read("orphans"))


def check_conventions(
    spark: SparkSession, source: str, today: date = defaults.TODAY
) -> DataFrame:
    """Find anomalies in stored rows that no constraint covers, such as a sale before listing."""
    return inspection.convention_breaches(open_tables(spark, source), today)

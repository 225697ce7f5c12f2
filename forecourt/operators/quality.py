"""Data quality checks that validate staged rows against the schema rules.

Each rule is evaluated independently on the well-formed rows, so violations do not cascade. A null
violates only not-null rules, and an unparseable cell only its type rule.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    when,
)

from forecourt.functions.text import folded
from forecourt.operators.joins import join_group_aggregates, union_all
from forecourt.operators.staging import (
    get_field_element,
    lookup_by_table,
    explode_fields,
    has_expected_cell_count,
    read_cells,
)
from forecourt.schema import TABLES, Field, Table

VIOLATION_COLUMNS = ("table_name", "rule_name", "line_no")


def find_null_violations(staged: DataFrame) -> DataFrame:
    """Find nulls in required fields."""
    required = explode_fields(
        staged.where(has_expected_cell_count()),
        lambda table: [field for field in table.fields if field.required],
    )
    nulls = required.where(get_field_element("cells").isNull())
    return _select_violations(
        nulls.withColumn("fault", concat(lit("not_null_"), "spec.name"))
    )


def find_type_violations(staged: DataFrame, today: date) -> DataFrame:
    """Find cells that exceed their field's maximum length or cannot be parsed as its type."""
    cells = read_cells(staged, today, lambda field: not field.choices)
    invalid_cells = cells.where(col("fault").rlike("^(length|type)_"))
    return _select_violations(invalid_cells, char_length("cell").alias("cell_length"))


def find_range_violations(staged: DataFrame, today: date) -> DataFrame:
    """Find numeric values that are outside their field's bounds after rounding."""
    cells = read_cells(staged, today, lambda field: field.bounds)
    out_of_range = cells.where(col("fault") == col("spec.bounds_rule"))
    return _select_violations(
        out_of_range, col("value").cast("decimal(12,2)").alias("cell_value")
    )


def find_enum_violations(staged: DataFrame, today: date) -> DataFrame:
    """Find enum cells with no exact match. Case-only mismatches have `is_violation` false."""
    cell, value = col("cell"), col("value")
    return (
        read_cells(staged, today, lambda field: field.choices)
        .where(~cell.eqNullSafe(value))
        .select(
            "table_name",
            concat(lit("enum_"), "spec.name").alias("rule_name"),
            "line_no",
            cell.alias("cell_text"),
            value.alias("listed_value"),
            value.isNull().alias("is_violation"),
        )
    )


def find_unique_violations(rows: DataFrame) -> DataFrame:
    """Find rows from `staging.parse_rows` that duplicate an earlier primary key or unique value."""
    group_keys = ["table_name", "rule_name", "value"]
    unique_keys = _extract_unique_keys(rows)
    duplicate_keys = (
        unique_keys.groupBy(*group_keys)
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    return (
        join_group_aggregates(unique_keys, duplicate_keys, group_keys)
        .where(col("line_no") > col("first_line_no"))
        .select(*VIOLATION_COLUMNS, "first_line_no")
    )


def pointers(rows: DataFrame) -> DataFrame:
    """Return each non-null foreign key `value` and its `parent` table from `staging.parse_rows`."""
    foreign_key_columns = {
        "rule_name": col("spec.foreign_key_rule"),
        "parent": col("spec.parent"),
        "value": get_field_element("values"),
    }
    fields = explode_fields(rows, lambda table: table.pointers)
    return fields.withColumns(foreign_key_columns).dropna(subset="value")


def parent_keys(rows: DataFrame) -> DataFrame:
    """Return the `parent` table, key `value` and `parent_line` of rows in referenced tables."""
    parents = {
        field.foreign_key.parent
        for table in TABLES.values()
        for field in table.pointers
    }
    return rows.where(col("table_name").isin(sorted(parents))).select(
        col("table_name").alias("parent"),
        get("values", 0).alias("value"),
        col("line_no").alias("parent_line"),
    )


def find_foreign_key_violations(rows: DataFrame) -> DataFrame:
    """Find foreign keys in the output of `staging.parse_rows` that match no staged parent row."""
    foreign_keys = pointers(rows).withColumn("cell_text", get_field_element("cells"))
    return _find_orphans(foreign_keys, rows).select(*VIOLATION_COLUMNS, "cell_text")


def find_all_violations(rows: DataFrame) -> DataFrame:
    """Return the table, rule and line of every violation in the output of `staging.parse_rows`."""
    malformed = rows.where(~col("well_shaped")).withColumns(
        {"table_name": lit("load_rows"), "rule_name": lit("misshapen")}
    )
    row_violations = rows.withColumn("rule_name", explode("faults"))
    violation_dfs = (
        malformed,
        row_violations,
        find_unique_violations(rows),
        _find_orphans(pointers(rows), rows),
    )
    return union_all(df.select(*VIOLATION_COLUMNS) for df in violation_dfs)


def count_violations(rows: DataFrame, violations: DataFrame) -> DataFrame:
    """Return the violation count, first failing line and rows checked for each violated rule."""
    checked_tables = array(
        lit("load_rows"), when(col("well_shaped"), col("table_name"))
    )
    checked_counts = (
        rows.select(explode(checked_tables).alias("table_name"))
        .groupBy("table_name")
        .agg(count("*").alias("rows_checked"))
    )
    return (
        violations.groupBy("table_name", "rule_name")
        .agg(count("*").alias("violations"), F.min("line_no").alias("first_line_no"))
        .join(checked_counts, "table_name")
    )


def _select_violations(cells: DataFrame, *extra_columns: Column) -> DataFrame:
    return cells.select(
        "table_name", col("fault").alias("rule_name"), "line_no", *extra_columns
    )


def _find_orphans(foreign_keys: DataFrame, rows: DataFrame) -> DataFrame:
    join_keys = ["parent", "value"]
    return join_group_aggregates(
        foreign_keys, parent_keys(rows).select(*join_keys).distinct(), join_keys, "anti"
    )


def _extract_unique_keys(rows: DataFrame) -> DataFrame:
    """Return each row's non-null primary key and unique field values, with their `rule_name`."""

    def get_key_and_unique_fields(table: Table) -> list[Field]:
        return [table.fields[0], *(field for field in table.fields if field.unique)]

    is_key = ~col("spec.unique")
    first = get("values", 0)
    second = get("values", 1)
    is_composite_key = lookup_by_table(lambda table: len(table.key)) == 2
    key = when(is_composite_key, concat(first, lit(":"), second)).otherwise(first)
    rule = when(is_key, "primary_key").otherwise(concat(lit("unique_"), "spec.name"))
    value = when(is_key, key).otherwise(folded(get_field_element("values")))
    return (
        explode_fields(rows, get_key_and_unique_fields)
        .select("table_name", "line_no", rule.alias("rule_name"), value.alias("value"))
        .dropna(subset="value")
    )

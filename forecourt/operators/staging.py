"""Parsing of staged rows for a full reload, which arrive as `(line_no, table_name, cells)` text.

A row is well-formed if it names a known table and has one cell for each of that table's fields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from forecourt.functions.cells import (
    cell_violation,
    cell_violations,
    parse_cell,
    parse_cells,
    field_specs,
    typed_columns,
)
from forecourt.functions.dates import end_of_day
from forecourt.functions.passwords import broken_password_rules
from forecourt.schema import TABLES, Field, Table
from forecourt.workspace import repartition_small_input


def lookup_by_table(get_value: Callable[[Table], int]) -> Column:
    """A number that depends on the row's table; null for an unknown table."""
    cases = (f"WHEN '{name}' THEN {get_value(table)}" for name, table in TABLES.items())
    return expr(f"CASE table_name {' '.join(cases)} END")


def has_expected_cell_count() -> Column:
    return array_size("cells") == lookup_by_table(lambda table: len(table.fields))


def parse_rows(staged: DataFrame, today: date) -> DataFrame:
    """Parse each staged row into `values` and list its row-level violations in `faults`.

    Passwords are validated and removed from `cells` in the task that reads them, so they never
    propagate downstream. A malformed row has all its cells dropped, since any could be a password.
    """
    table_name = col("table_name")
    cells = col("cells")
    stored_field_count = lookup_by_table(lambda table: len(table.stored_fields))
    passwords = F.slice(cells, stored_field_count + 1, 1)
    password_specs = field_specs(
        table_name, lambda table: table.fields[len(table.stored_fields) :]
    )
    password_violations = concat(
        cell_violations(passwords, passwords, password_specs),
        broken_password_rules(get(passwords, 0)),
    )
    redacted = staged.withColumn(
        "cells", when(has_expected_cell_count(), cells)
    ).select(
        "line_no",
        "table_name",
        cells.isNotNull().alias("well_shaped"),
        F.slice(cells, 1, stored_field_count).alias("cells"),
        password_violations.alias("faults"),
    )
    specs = field_specs(table_name, lambda table: table.stored_fields)
    return (
        repartition_small_input(redacted)
        .withColumn("values", parse_cells(cells, specs, today))
        .withColumn(
            "faults", concat(cell_violations(cells, col("values"), specs), "faults")
        )
    )


def read_cells(
    staged: DataFrame, today: date, field_filter: Callable[[Field], object]
) -> DataFrame:
    """Explode well-formed rows into one row per selected cell, with `spec`, `value` and `fault`."""

    def parse_field(spec: Column) -> Column:
        cell = get("cells", spec["position"])
        value = parse_cell(cell, spec, today)
        return struct(spec.alias("spec"), cell.alias("cell"), value.alias("value"))

    table_name = col("table_name")
    matching_tables = [
        name for name, table in TABLES.items() if any(map(field_filter, table.fields))
    ]
    specs = field_specs(table_name, lambda table: filter(field_filter, table.fields))
    return (
        staged.where(table_name.isin(matching_tables) & has_expected_cell_count())
        .select("line_no", "table_name", inline(transform(specs, parse_field)))
        .withColumn("fault", cell_violation(col("cell"), col("value"), col("spec")))
    )


def explode_fields(
    rows: DataFrame, get_fields: Callable[[Table], Iterable[Field]]
) -> DataFrame:
    """Explode each row into one row per selected field of its table, with that field's `spec`."""
    return rows.withColumn("spec", explode(field_specs(col("table_name"), get_fields)))


def get_field_element(array_column: str) -> Column:
    """Return the current field's element of `cells` or `values` in a row from `explode_fields`."""
    return get(array_column, col("spec.position"))


def stored_columns(table: Table, today: date) -> list[Column]:
    """Return the columns that project `parse_rows` output onto the stored schema of `table`."""
    created_stamp = lit(end_of_day(today)).alias("created_stamp")
    return [*typed_columns("values", table.stored_fields), created_stamp]


def typed_rows(staged: DataFrame, table: Table, today: date) -> DataFrame:
    """Return the well-formed rows of `table` as typed values, with a count of unparseable cells."""
    unparseable_count = size(array_compact("cells")) - size(array_compact("values"))
    rows = parse_rows(
        staged.where((col("table_name") == table.name) & has_expected_cell_count()),
        today,
    )
    return rows.select(
        "line_no",
        *stored_columns(table, today),
        unparseable_count.alias("unreadable_cells"),
    )

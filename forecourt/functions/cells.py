"""Parse and validate string cells against the declared schema.

Each field's rules are encoded as data in a spec struct. A single expression therefore handles
every field of every table, and rows from different tables are validated in the same pass.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    char_length,
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    lower,
    transform,
    try_element_at,
    when,
    zip_with,
)

from forecourt.functions.parsing import parse_date, parse_number
from forecourt.schema import MONEY, TABLES, Field, Table

_SPECS_TYPE = """map<string, array<struct<
    name: string, position: int, kind: string, required: boolean, max_length: int,
    spellings: map<string, string>, bounds_rule: string, low: double, high: double,
    unique: boolean, foreign_key_rule: string, parent: string
>>>"""

# Fast path: most numbers are already in canonical form and fit every numeric column type.
_PLAIN_NUMBER = r"^[1-9][0-9]{0,7}\z"


def field_specs(
    table_name: Column, select_fields: Callable[[Table], Iterable[Field]]
) -> Column:
    """Return an array of specs for the table's selected fields, or null for an unknown table."""
    specs = {
        name: [
            _field_spec(field, table.position(field.name))
            for field in select_fields(table)
        ]
        for name, table in TABLES.items()
    }
    return try_element_at(from_json(lit(json.dumps(specs)), _SPECS_TYPE), table_name)


def parse_cell(cell: Column, spec: Column, today: date | None = None) -> Column:
    """Return the canonical string value of `cell`, or null if it is null or cannot be parsed.

    Numbers are rounded, dates resolved and enums mapped to their declared spelling. Equal IDs give
    equal strings, and a cast gives the typed value. `today` is required only for date fields.
    """
    data_type = spec["kind"]
    value = (
        when(
            spec["spellings"].isNotNull(),
            try_element_at(spec["spellings"], lower(cell)),
        )
        .when(data_type == "string", cell)
        .when(
            data_type == "date",
            parse_date(cell, today).cast("string") if today else None,
        )
        .when(cell.rlike(_PLAIN_NUMBER), cell)
    )
    for num_type in ("int", "bigint", MONEY):
        value = value.when(
            data_type == num_type, parse_number(cell, num_type).cast("string")
        )
    return value


def cell_violation(cell: Column, value: Column, spec: Column) -> Column:
    """Return the name of the row-level rule violated by `cell` (parsed as `value`), or null."""
    number = value.try_cast("double")
    out_of_bounds = (number < spec["low"]) | (number > spec["high"])
    rule_prefix = (
        when(cell.isNull(), when(spec["required"], "not_null_"))
        .when(
            value.isNull(), when(spec["spellings"].isNull(), "type_").otherwise("enum_")
        )
        .when(char_length(cell) > spec["max_length"], "length_")
    )
    return coalesce(
        concat(rule_prefix, spec["name"]),
        when(spec["bounds_rule"].isNotNull() & out_of_bounds, spec["bounds_rule"]),
    )


def parse_cells(cells: Column, specs: Column, today: date | None = None) -> Column:
    """Apply `parse_cell` to each element of an array of cells."""
    return zip_with(cells, specs, lambda cell, spec: parse_cell(cell, spec, today))


def cell_violations(cells: Column, values: Column, specs: Column) -> Column:
    """Return the names of the row-level rules violated by an array of cells."""
    zipped = arrays_zip(cells.alias("cell"), values.alias("value"), specs.alias("spec"))
    violations = transform(
        zipped, lambda x: cell_violation(x["cell"], x["value"], x["spec"])
    )
    return array_compact(violations)


def typed_columns(values_col: str, fields: Iterable[Field]) -> list[Column]:
    """Expand `values_col`, an array from `parse_cells`, into one typed column per field."""
    return [
        expr(f"CAST(get({values_col}, {position}) AS {field.kind}) AS {field.name}")
        for position, field in enumerate(fields)
    ]


def _field_spec(field: Field, position: int) -> dict:
    spec = {
        "name": field.name,
        "position": position,
        "kind": field.kind,
        "required": field.required,
        "max_length": field.max_length,
        "spellings": {choice.lower(): choice for choice in field.choices} or None,
        "unique": field.unique,
    }
    if field.bounds:
        spec.update(
            bounds_rule=field.bounds.rule, low=field.bounds.low, high=field.bounds.high
        )
    if field.foreign_key:
        spec.update(
            foreign_key_rule=field.foreign_key.rule, parent=field.foreign_key.parent
        )
    return spec

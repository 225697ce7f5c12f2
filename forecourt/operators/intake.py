"""Validate and process requests to add a vehicle."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    exists,
    expr,
    get,
    lit,
    size,
    when,
    zip_with,
)

from forecourt.functions.cells import (
    cell_violations,
    parse_cells,
    field_specs,
    typed_columns,
)
from forecourt.functions.dates import end_of_day
from forecourt.functions.text import trimmed
from forecourt.operators.identifiers import with_new_ids
from forecourt.operators.payloads import VEHICLE_PAYLOAD_FIELDS, parse_payload
from forecourt.schema import VEHICLES
from forecourt.workspace import repartition_small_input

ADD_ROUTE = "admin_add"
FORM_FIELDS = VEHICLES.non_key_fields
FORM_COLUMNS = tuple(field.name for field in FORM_FIELDS)

_TRIMMED_FIELDS = ("brand", "model", "exterior_color")


def is_inserted() -> Column:
    return col("status") == "inserted"


def validate_add_requests(requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the `status` of each add request, with the values to store if it is accepted.

    The status is `missing_field` if a required field is missing or empty, `constraint_violation`
    if the values violate a vehicles table constraint or reference an unknown store, and `inserted`
    otherwise. `reasons` lists the violated constraints. Redelivered requests are not deduplicated.
    `requests` may be a streaming DataFrame.
    """
    specs = field_specs(lit(VEHICLES.name), lambda table: table.non_key_fields)
    cells = col("cells")
    form_values = expr(f"array({', '.join(FORM_COLUMNS)})")
    add_requests = requests.where(col("route") == ADD_ROUTE)
    parsed = (
        parse_payload(repartition_small_input(add_requests), VEHICLE_PAYLOAD_FIELDS)
        .withColumns({name: trimmed(name) for name in _TRIMMED_FIELDS})
        .select(
            "seq", zip_with(form_values, specs, _normalize_form_field).alias("cells")
        )
        .withColumn("values", parse_cells(cells, specs))
        .select(
            "seq",
            "values",
            cell_violations(cells, col("values"), specs).alias("faults"),
        )
    )

    store_id = get("values", FORM_COLUMNS.index("store_id")).cast("bigint")
    fk_violation = when(
        store_id.isNotNull() & col("known").isNull(), "fk_vehicle_store"
    )
    status = (
        when(
            exists("reasons", lambda rule: rule.startswith("not_null_")),
            "missing_field",
        )
        .when(size("reasons") > 0, "constraint_violation")
        .otherwise("inserted")
    )
    known_stores = stores.select(col("store_id").alias("known"))
    return (
        parsed.join(known_stores, store_id == col("known"), "left")
        .withColumn("reasons", array_compact(array_append("faults", fk_violation)))
        .withColumn("status", status)
        .withColumn("values", when(is_inserted(), col("values")))
        .select("seq", "status", "reasons", *typed_columns("values", FORM_FIELDS))
    )


def add_vehicles(requests: DataFrame, stores: DataFrame, first_id: int) -> DataFrame:
    """Return each add request's outcome; accepted ones get ids from `first_id` in `seq` order."""
    validated = validate_add_requests(requests, stores).distinct()
    return with_new_ids(validated, is_inserted(), "vehicle_id", first_id)


def new_vehicles(outcomes: DataFrame, today: date, *extra_columns: str) -> DataFrame:
    """Build vehicles table rows from the accepted requests, including any `extra_columns`."""
    created_stamp = lit(end_of_day(today)).alias("created_stamp")
    return outcomes.where(is_inserted()).select(
        "vehicle_id", *FORM_COLUMNS, created_stamp, *extra_columns
    )


def rejected_additions(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(~is_inserted()).select("seq", "status", "reasons")


def _normalize_form_field(member: Column, spec: Column) -> Column:
    """Normalize a form field value for cell parsing.

    An empty string becomes null, except for mileage, where it becomes 0. A whitespace-only numeric
    field also becomes 0.
    """
    return (
        when((member == "") & (spec["name"] != "mileage"), None)
        .when((spec["kind"] != "string") & (trimmed(member) == ""), "0")
        .otherwise(member)
    )

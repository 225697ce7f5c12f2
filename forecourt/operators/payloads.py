"""Parse the JSON payloads of change requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    when,
    xxhash64,
)

from forecourt.schema import VEHICLES, application_name

# Mappings from JSON field names to column names for the two web forms.
VEHICLE_PAYLOAD_FIELDS = {
    application_name(field.name): field.name for field in VEHICLES.non_key_fields
}
SIGN_UP_PAYLOAD_FIELDS = {
    "firstName": "first_name",
    "lastName": "last_name",
    "email": "email",
    "password": "password",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload(requests: DataFrame, field_mapping: Mapping[str, str]) -> DataFrame:
    """Parse `payload`, adding `is_corrupt` and a string column for each field in `field_mapping`.

    A payload is corrupt unless it is exactly one JSON object. Corrupt payloads yield null fields.

    Spark's parser ignores anything after the first value. To detect trailing content, the payload
    is wrapped in an array that ends with the payload's checksum. The parser reads the checksum as
    the second element only if the payload is a single complete value.
    """
    checksum = xxhash64("payload").cast("string")
    wrapped = concat(lit("["), "payload", lit(',{"_end":'), checksum, lit("}]"))
    fields_ddl = ", ".join(f"{field}: string" for field in (*field_mapping, "_end"))
    parsed = from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON)

    body = get("_parsed", 0)
    sentinel = get("_parsed", 1)["_end"]
    # The explode blocks predicate pushdown, so downstream filters do not re-parse the JSON.
    return (
        requests.withColumn("_parsed", explode(array(parsed)))
        .withColumn("_body", when(sentinel == checksum, body))
        .selectExpr(
            *requests.columns,
            "_body IS NULL AS is_corrupt",
            *(f"_body.{field} AS {column}" for field, column in field_mapping.items()),
        )
    )

"""Read batches of change requests from JSON Lines files.

Each line holds one request in the request log format, for example
`{"seq": 7, "route": "admin_delete", "path_id": "12"}`. The body of an add or sign-up request is a
JSON string in the `payload` field, so `seq` remains readable even if the body is malformed.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from forecourt.operators.payloads import (
    SIGN_UP_PAYLOAD_FIELDS,
    VEHICLE_PAYLOAD_FIELDS,
    parse_payload,
)

ChangeKind = Literal["admin_add", "admin_delete", "register"]

_LINE_DDL = (
    "seq string, received_at string, actor_id string, route string, path_id string, "
    "payload string, raw_line string"
)
_TYPED_FIELDS = {"seq": "bigint", "received_at": "timestamp", "actor_id": "bigint"}
_PAYLOAD_FIELDS_BY_KIND = {
    "admin_add": VEHICLE_PAYLOAD_FIELDS,
    "admin_delete": None,
    "register": SIGN_UP_PAYLOAD_FIELDS,
}
# Match a prefix or suffix of "password", or a Unicode-escaped letter that could obscure the word.
_POSSIBLE_PASSWORD_PATTERN = r"(?i)passw|word\\*[\"']|\\u00[4-7]"


def read_changes(spark: SparkSession, path: str, kind: ChangeKind) -> DataFrame:
    """Read requests of the given `kind`, adding `is_corrupt` and the payload fields as strings.

    A missing route defaults to `kind`. Unparseable lines are also flagged as corrupt, with a null
    `seq` and their original text in `raw_line`. All other rows can be passed directly to the
    change operators.
    """
    payload_fields = _PAYLOAD_FIELDS_BY_KIND[kind]
    raw_requests = spark.read.json(
        path, _LINE_DDL, columnNameOfCorruptRecord="raw_line"
    )
    casts = {
        name: col(name).try_cast(sql_type) for name, sql_type in _TYPED_FIELDS.items()
    }
    requests = (
        raw_requests.withColumns(casts)
        .fillna({"route": kind})
        .where(col("route") == kind)
    )
    is_corrupt = col("seq").isNull()
    if payload_fields:
        requests = parse_payload(requests, payload_fields)
        is_corrupt = is_corrupt | col("is_corrupt")
    return requests.withColumn("is_corrupt", is_corrupt)


def build_change_batch(requests: DataFrame, kind: ChangeKind) -> DataFrame:
    """Build a deduplicated change batch from `read_changes` output, excluding passwords."""
    payload_fields = _PAYLOAD_FIELDS_BY_KIND[kind]
    columns = (
        [name for name in payload_fields.values() if name != "password"]
        if payload_fields
        else ["path_id"]
    )
    return (
        requests.where(col("seq").isNotNull())
        .select("seq", "is_corrupt", *columns)
        .distinct()
    )


def corrupt_requests(requests: DataFrame, kind: ChangeKind) -> DataFrame:
    """Return the corrupt requests from `read_changes` with their `raw_text`.

    Sign-up text is redacted because it may contain a password. Any other text that may mention a
    password is also redacted, since the kind of a malformed line cannot be determined.
    """
    raw_text = coalesce("raw_line", "payload", "path_id")
    is_safe_to_expose = lit(kind != "register") & ~raw_text.rlike(
        _POSSIBLE_PASSWORD_PATTERN
    )
    corrupt_rows = requests.where("is_corrupt")
    return corrupt_rows.select(
        "seq", when(is_safe_to_expose, raw_text).alias("raw_text")
    ).distinct()

"""Buyer registration. Passwords are validated and dropped in the task that reads them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    char_length,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from forecourt.functions.dates import end_of_day
from forecourt.functions.passwords import broken_password_rules
from forecourt.functions.text import folded, trimmed
from forecourt.operators.identifiers import with_new_ids
from forecourt.operators.joins import join_group_aggregates, union_all
from forecourt.operators.payloads import SIGN_UP_PAYLOAD_FIELDS, parse_payload
from forecourt.schema import USER_INFO
from forecourt.workspace import materialize

# Defaults for the user fields that the sign-up form does not collect.
PLACEHOLDER_PHONE = "000-000-0000"
PLACEHOLDER_ADDRESS_ID = 1
BUYER_ROLE = "Buyer"

SIGN_UP_COLUMNS = ("first_name", "last_name", "email")


def parse_sign_ups(registrations: DataFrame) -> DataFrame:
    """Parse each sign-up into trimmed fields, an `email_key` and a validation error (`flaw`).

    The error is `missing_field`, `constraint_violation`, `weak_password` or null. `registrations`
    may be a streaming DataFrame.
    """
    fields = [
        field
        for field in USER_INFO.fields
        if field.name in SIGN_UP_PAYLOAD_FIELDS.values()
    ]
    shortest_length = least(*[zeroifnull(char_length(field.name)) for field in fields])
    excess_length = greatest(
        *[char_length(field.name) - field.max_length for field in fields]
    )
    error = (
        when(shortest_length == 0, "missing_field")
        .when(excess_length > 0, "constraint_violation")
        .when(size(broken_password_rules(col("password"))) > 0, "weak_password")
    )
    return (
        parse_payload(registrations, SIGN_UP_PAYLOAD_FIELDS)
        .withColumns({name: trimmed(name) for name in SIGN_UP_COLUMNS})
        .select(
            "seq",
            *SIGN_UP_COLUMNS,
            folded("email").alias("email_key"),
            error.alias("flaw"),
        )
    )


def email_keys(users: DataFrame) -> DataFrame:
    return users.select(folded("email").alias("email_key"))


def register_buyers(
    registrations: DataFrame, users: DataFrame, first_id: int
) -> DataFrame:
    """Return each sign-up's `status` and new `user_id`, as if processed sequentially.

    An email is assigned to its first valid sign-up unless an existing user has it. Later attempts
    with no missing fields are `email_taken`, regardless of other validation errors. A rejected
    sign-up does not reserve its email.
    """
    sign_ups = materialize(parse_sign_ups(registrations).distinct())
    error, seq = col("flaw"), col("seq")
    existing_emails = email_keys(users).join(
        sign_ups.select("email_key").distinct(), "email_key", "semi"
    )
    candidates = union_all(
        [
            sign_ups.where(error.isNull()).select("email_key", "seq"),
            existing_emails.withColumn("is_stored", lit(True)),
        ]
    )
    email_owners = candidates.groupBy("email_key").agg(
        F.min("seq").alias("winning_seq"), bool_or("is_stored").alias("is_stored")
    )
    status = (
        when(error == "missing_field", error)
        .when(col("is_stored") | (seq > col("winning_seq")), "email_taken")
        .otherwise(coalesce(error, lit("inserted")))
    )
    outcomes = join_group_aggregates(sign_ups, email_owners, ["email_key"], "left")
    outcomes = outcomes.select("seq", status.alias("status"), *SIGN_UP_COLUMNS)
    return with_new_ids(outcomes, col("status") == "inserted", "user_id", first_id)


def build_buyer_rows(accepted: DataFrame, today: date) -> DataFrame:
    """Add the remaining user columns to accepted sign-ups, which already have a `user_id`."""
    return accepted.withColumns(
        {
            "phone": lit(PLACEHOLDER_PHONE),
            "address_id": lit(PLACEHOLDER_ADDRESS_ID).cast("bigint"),
            "user_role": lit(BUYER_ROLE),
            "store_id": lit(None).cast("bigint"),
            "created_stamp": lit(end_of_day(today)),
        }
    )


def find_password_violations(registrations: DataFrame) -> DataFrame:
    """Find each sign-up's password violations, as enforced and as advertised (`strict_case`)."""
    policy_results = [
        struct(
            lit(strict_case).alias("strict_case"),
            broken_password_rules(col("password"), strict_case).alias("broken"),
        )
        for strict_case in (False, True)
    ]
    return (
        parse_payload(registrations, {"password": "password"})
        .select("seq", inline(array(*policy_results)))
        .select("seq", "strict_case", explode("broken").alias("rule_name"))
        .distinct()
    )

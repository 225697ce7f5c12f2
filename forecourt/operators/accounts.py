"""User accounts: manager store assignment, household grouping and duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    char_length,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.functions.text import folded, trimmed
from forecourt.operators.graphs import group_by_shared_tokens
from forecourt.operators.joins import join_group_aggregates
from forecourt.operators.registration import PLACEHOLDER_ADDRESS_ID
from forecourt.workspace import checkpoint, materialize

MIN_PHONE_DIGITS = 7
# In a shorter surname, a one-letter difference is more likely a different name than a typo.
MIN_FUZZY_MATCH_LETTERS = 5


def with_managed_store(users: DataFrame, stores: DataFrame) -> DataFrame:
    """Set each manager's `store_id` to the lowest id among the stores they manage."""
    managed_stores = stores.groupBy(col("manager_id").alias("user_id")).agg(
        F.min("store_id").alias("managed_store")
    )
    return (
        users.join(managed_stores, "user_id", "left")
        .withColumn("store_id", coalesce("managed_store", "store_id"))
        .select(*users.columns)
    )


def assign_households(users: DataFrame) -> DataFrame:
    """Group users into households: connected components over shared addresses and phone numbers.

    The household id is its lowest user id. Placeholder values are ignored.
    """
    contact = _explode_contacts(_real_address_id().cast("string"))
    groups = group_by_shared_tokens(
        users.select(col("user_id").alias("node"), contact.alias("token"))
    )
    return users.join(groups, col("user_id") == col("node"), "left").select(
        "user_id",
        coalesce("group_id", "user_id").alias("household_id"),
        coalesce("group_size", lit(1)).alias("household_size"),
    )


def find_duplicate_accounts(users: DataFrame, addresses: DataFrame) -> DataFrame:
    """Find accounts that belong to the same person, using their lowest id as `person_id`.

    Two accounts match if they share a phone number or a street address, their surnames differ by
    at most one typo, and their first names agree, all ignoring case and accents. An initial matches
    a first name unless it is ambiguous. Relatives with different first names are not merged.

    Matching uses blocking keys instead of pairwise comparison, so it stays cheap for an address
    shared by many accounts.
    """
    candidates = _candidate_accounts(users, addresses)
    variants = candidates.withColumn(
        "spelling", explode(_deletion_variants(col("surname")))
    )

    block_keys = ["contact", "initial", "spelling"]
    name_hash = xxhash64("given_name")
    non_initial_hash = when(char_length("given_name") > 1, name_hash)
    unique_hash = when(
        F.min(non_initial_hash) == F.max(non_initial_hash), F.min(non_initial_hash)
    )
    shared_blocks = (
        variants.groupBy(*block_keys)
        .agg(unique_hash.alias("only_name"), count("*").alias("accounts"))
        .where(col("accounts") > 1)
    )
    token = struct(*block_keys, coalesce("only_name", name_hash).alias("name")).alias(
        "token"
    )
    node_tokens = join_group_aggregates(
        variants, materialize(shared_blocks), block_keys
    ).select("node", token)

    duplicates = group_by_shared_tokens(checkpoint(node_tokens)).toDF(
        "user_id", "person_id", "account_count"
    )
    return duplicates.join(
        users.select("user_id", "first_name", "last_name", "email"), "user_id"
    )


def find_duplicate_addresses(addresses: DataFrame, users: DataFrame) -> DataFrame:
    """Return each duplicate address with its user count and the lowest matching address id."""
    address_keys = _with_address_key(addresses)
    canonical_ids = address_keys.groupBy("place").agg(
        F.min("address_id").alias("first_address_id")
    )
    user_counts = users.groupBy("address_id").agg(count("*").alias("users"))
    return (
        join_group_aggregates(address_keys, canonical_ids, ["place"])
        .where(col("address_id") > col("first_address_id"))
        .join(user_counts, "address_id", "left")
        .select(
            "address_id", "first_address_id", zeroifnull("users").alias("users_to_move")
        )
    )


def _with_address_key(addresses: DataFrame) -> DataFrame:
    """Return each address id with its normalized match key, `place`.

    The key ignores case, accents and padding, and treats null and empty apartments as equal.
    """
    key_cols = ("zip_code", "street_no", "street_name", "apartment_no")
    address_key = concat_ws(
        "\n", *[coalesce(trimmed(name), lit("")) for name in key_cols]
    )
    return addresses.select("address_id", folded(address_key).alias("place"))


def _candidate_accounts(users: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per account and contact shared with another account with the same initial."""
    contacts = checkpoint(
        users.withColumn("address_id", _real_address_id())
        .join(_with_address_key(addresses), "address_id", "left")
        .select(
            col("user_id").alias("node"),
            _normalize_name("first_name").alias("given_name"),
            _normalize_name("last_name").alias("surname"),
            _explode_contacts(col("place")).alias("contact"),
        )
        .where((col("given_name") != "") & (col("surname") != ""))
        .withColumn("initial", substring("given_name", 1, 1))
    )
    shared_keys = contacts.groupBy("contact", "initial").count().where(col("count") > 1)
    return checkpoint(
        join_group_aggregates(contacts, shared_keys, ["contact", "initial"], "semi")
    )


def _real_address_id() -> Column:
    return nullif("address_id", lit(PLACEHOLDER_ADDRESS_ID))


def _explode_contacts(address: Column) -> Column:
    """Explode a user's `address` and phone number, where known, prefixed to avoid collisions."""
    digits = regexp_replace("phone", "[^0-9]", "")
    phone = when(
        (char_length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits
    )
    contacts = array(concat(lit("home "), address), concat(lit("phone "), phone))
    return explode(array_compact(contacts))


def _normalize_name(name_col: str) -> Column:
    return regexp_replace(folded(name_col), r"[^\p{L}\p{N}]", "")


def _deletion_variants(name: Column) -> Column:
    """Return `name` and, if it is long enough, its single-character deletions.

    Such names share a variant when they are one typo apart.
    """
    length = char_length(name)
    positions = sequence(lit(1), length)
    deletions = transform(
        positions, lambda position: overlay(name, lit(""), position, 1)
    )
    variants = array_union(array(name), deletions)
    return when(length >= MIN_FUZZY_MATCH_LETTERS, variants).otherwise(array(name))

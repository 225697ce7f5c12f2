"""Apply change requests as they arrive. The request log in `tables` is a streaming DataFrame."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from forecourt.operators import intake, registration, removal
from forecourt.operators.access import ADMIN_ROLE
from forecourt.operators.identifiers import next_id, with_new_ids
from forecourt.operators.joins import broadcast_if_few
from forecourt.schema import USER_INFO
from forecourt.sources.files import stored_bytes
from forecourt.sources.lookups import LookupCache
from forecourt.sources.snapshots import SnapshotDraft, Target
from forecourt.sources.tables import Tables
from forecourt.streaming.runtime import publish_batches
from forecourt.workspace import materialize


def vehicle_intake(tables: Tables, target: Target, today: date) -> DataStreamWriter:
    """Append deduplicated add requests to `new_vehicles` if accepted, or else to `quarantine`.

    IDs are assigned in arrival order. The next available ID is committed with each batch.
    """

    def append_vehicles(batch_df: DataFrame, draft: SnapshotDraft) -> None:
        first_id = draft.state.get("next_id") or next_id(tables, "vehicles")
        outcomes_df = with_new_ids(
            batch_df, intake.is_inserted(), "vehicle_id", first_id
        )
        accepted_df = intake.new_vehicles(outcomes_df, today, "seq")
        draft.append("new_vehicles", accepted_df)
        draft.append("quarantine", intake.rejected_additions(outcomes_df))
        draft.state["next_id"] = first_id + accepted_df.count()

    add_requests_df = tables.admin_requests.where(
        col("route") == intake.ADD_ROUTE
    ).dropDuplicates(["seq"])
    return publish_batches(
        intake.validate_add_requests(add_requests_df, tables.stores),
        target,
        append_vehicles,
    )


def register_buyers(tables: Tables, target: Target, today: date) -> DataStreamWriter:
    """Maintain `new_users`: one buyer per new email, from its valid sign-up with the lowest `seq`.

    If that sign-up arrives late, it overwrites the buyer's details but preserves the ID.
    """
    lookups = LookupCache(emails=materialize(registration.email_keys(tables.user_info)))

    def upsert_buyers(batch_df: DataFrame, draft: SnapshotDraft) -> None:
        first_id = draft.state.get("next_id") or next_id(tables, "user_info")
        eligible_df = batch_df.join(
            lookups.matching("emails", batch_df, "email_key"), "email_key", "anti"
        )
        if "new_users" in draft.base:
            existing_df = draft.base.read_matching(
                "new_users", batch_df.select("email_key")
            )
            existing_ids_df = existing_df.select(
                "email_key", col("user_id").alias("given")
            )
            eligible_df = eligible_df.join(existing_ids_df, "email_key", "left")
        else:
            eligible_df = eligible_df.withColumn("given", lit(None).cast("bigint"))

        is_new = col("given").isNull()
        with_ids_df = with_new_ids(eligible_df, is_new, "user_id", first_id)
        buyers_df = with_ids_df.withColumn("user_id", coalesce("given", "user_id"))
        upserts_df = registration.build_buyer_rows(buyers_df, today)
        upserts_df = upserts_df.select(*USER_INFO.column_types, "seq", "email_key")
        draft.merge(
            "new_users",
            remove=with_ids_df.where(~is_new).select("email_key"),
            add=upserts_df,
        )
        draft.state["next_id"] = first_id + with_ids_df.where(is_new).count()

    valid_df = registration.parse_sign_ups(tables.registrations).where(
        col("flaw").isNull()
    )
    first_sign_up = F.min(struct("seq", *registration.SIGN_UP_COLUMNS)).alias("first")
    deduplicated_df = (
        valid_df.groupBy("email_key").agg(first_sign_up).select("email_key", "first.*")
    )
    return publish_batches(deduplicated_df, target, upsert_buyers, "update")


def vehicle_deletes(tables: Tables, target: Target) -> DataStreamWriter:
    """Apply admin deletes of unsold vehicles to `vehicles` and `vehicle_feat_map`.

    `removed_vehicles` records each vehicle's first request, request count and removed feature links.
    """
    lookup_tables = (*removal.STOCK_TABLES, "vehicle_sales")
    lookups = LookupCache(
        **{name: tables[name].select("vehicle_id") for name in lookup_tables}
    )

    def apply_deletes(batch_df: DataFrame, draft: SnapshotDraft) -> None:
        matched_tables = Tables(
            lambda name: lookups.matching(name, batch_df, "vehicle_id")
        )
        status_df = batch_df.join(
            removal.get_vehicle_status(batch_df, matched_tables), "vehicle_id"
        )
        removed_df = materialize(
            status_df.where(col("is_stored") & ~col("is_sold")).select(
                *batch_df.columns, col("links").alias("links_removed")
            )
        )
        removed_ids_df = broadcast_if_few(
            removed_df.select("vehicle_id"), removed_df.count()
        )
        draft.merge("removed_vehicles", remove=removed_ids_df, add=removed_df)
        for name, remaining_df in removal.remove_from_stock(
            tables, removed_ids_df
        ).items():
            if name in draft.base:
                draft.merge(name, remove=removed_ids_df)
            else:
                draft.lay_out(
                    name, remaining_df, "vehicle_id", stored_bytes(tables[name])
                )

    admins_df = tables.user_info.where(col("user_role") == ADMIN_ROLE)
    admin_ids_df = materialize(admins_df.select(col("user_id").alias("actor_id")))
    authorized_df = tables.admin_requests.join(admin_ids_df, "actor_id", "semi")
    deletes_by_vehicle_df = (
        removal.parse_delete_requests(authorized_df)
        .dropna(subset="vehicle_id")
        .dropDuplicates(["seq"])
        .groupBy("vehicle_id")
        .agg(F.min("seq").alias("first_seq"), count("*").alias("request_count"))
    )
    return publish_batches(deletes_by_vehicle_df, target, apply_deletes, "update")

"""Streaming aggregations of the access log. `tables.api_requests` is a streaming DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, make_dt_interval
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.dates import utc_hour
from forecourt.operators.access import DENIED_STATUSES, with_access_status
from forecourt.operators.visits import (
    VISIT_TIMEOUT_SECONDS,
    merge_visits,
    aggregate_partial_visits,
)
from forecourt.sources.lookups import LookupCache
from forecourt.sources.snapshots import SnapshotDraft, Target
from forecourt.sources.tables import Tables
from forecourt.streaming.runtime import add_to_totals, publish_batches


def access_denials(tables: Tables, target: Target) -> DataStreamWriter:
    """Maintain `hourly_requests` by route and UTC hour, and `access_denials` for rows with denials.

    Batches are pre-aggregated by actor before the user join, reducing a hot key to a few rows.
    """
    key = ["hour_start", "route"]
    status = col("status")
    requests = col("requests")
    lookups = LookupCache(roles=tables.user_info.select("user_id", "user_role"))

    def update_counts(batch_df: DataFrame, draft: SnapshotDraft) -> None:
        actor_counts_df = batch_df.groupBy(*key, "actor_id").agg(
            count("*").alias("requests")
        )
        status_df = with_access_status(
            actor_counts_df, lookups.matching("roles", batch_df, "actor_id")
        )
        denial_aggs = [
            F.sum(requests * (status == name).cast("int")).alias(name)
            for name in DENIED_STATUSES
        ]
        counts_df = status_df.groupBy(*key).agg(
            F.sum(requests).alias("request_count"), *denial_aggs
        )
        totals_df = add_to_totals(draft, "hourly_requests", counts_df, key)
        draft.upsert(
            "access_denials", totals_df.where(greatest(*DENIED_STATUSES) > 0), key
        )

    hour = utc_hour("received_at").alias("hour_start")
    deduplicated_df = tables.api_requests.select(
        "seq", "actor_id", "route", hour
    ).dropDuplicates(["seq"])
    return publish_batches(deduplicated_df, target, update_counts)


def user_visits(tables: Tables, target: Target) -> DataStreamWriter:
    """Sessionize requests into `user_visits`, including visits that are still open.

    A late request can merge two stored visits. Each batch reads only its actors' buckets and
    recomputes the visits close in time to its requests.
    """

    def update_visits(batch_df: DataFrame, draft: SnapshotDraft) -> None:
        partial_visits_df = aggregate_partial_visits(batch_df)
        if "user_visits" not in draft.base:
            draft.lay_out("user_visits", merge_visits(partial_visits_df), "actor_id")
            return
        existing_df = draft.base.read_matching(
            "user_visits", batch_df.select("actor_id").distinct()
        )
        mergeable_df = _find_mergeable_visits(existing_df, partial_visits_df)
        merged_df = merge_visits(mergeable_df.unionByName(partial_visits_df))
        draft.merge(
            "user_visits",
            remove=mergeable_df.select("actor_id", "first_at"),
            add=merged_df,
        )

    requests_df = tables.api_requests.select("seq", "actor_id", "route", "received_at")
    signed_in_df = requests_df.dropna(subset="actor_id").dropDuplicates(["seq"])
    return publish_batches(signed_in_df, target, update_visits)


def _find_mergeable_visits(
    visits_df: DataFrame, partial_visits_df: DataFrame
) -> DataFrame:
    """Return visits within the inactivity timeout of the span of their actor's partial visits."""
    timeout = make_dt_interval(secs=lit(VISIT_TIMEOUT_SECONDS))
    spans_df = partial_visits_df.groupBy("actor_id").agg(
        (F.min("first_at") - timeout).alias("span_from"),
        (F.max("last_at") + timeout).alias("span_to"),
    )
    return (
        visits_df.join(spans_df, "actor_id")
        .where(
            (col("last_at") >= col("span_from")) & (col("first_at") <= col("span_to"))
        )
        .select(*visits_df.columns)
    )

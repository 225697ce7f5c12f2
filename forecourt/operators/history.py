"""Replay the three request logs together to compute a point-in-time response for each request.

Each log is applied in `seq` order. A request takes effect once it and all earlier requests in its
log have been received. That timestamp, `applied_at`, orders events across the logs.

No sequential processing is needed: the batch operators determine the outcomes of sign-ups and stock
changes. A user is visible to a request if the user's `moment` (the event ordering key) precedes the
request's. A list's size is its initial size plus a running total of deltas. Rows in the initial
snapshot have a null `moment`.
"""

from __future__ import annotations

import functools
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    greatest,
    lit,
    struct,
    when,
)

from forecourt.functions.dates import month_start, utc_date
from forecourt.functions.text import non_empty, trimmed
from forecourt.operators import list_sizes
from forecourt.operators.access import access_status, with_email_owner
from forecourt.operators.administration import evaluate_changes, stock_movements
from forecourt.operators.identifiers import next_id
from forecourt.operators.intake import is_inserted
from forecourt.operators.joins import union_all
from forecourt.operators.ordering import running_max, total, with_preceding_aggregates
from forecourt.operators.registration import BUYER_ROLE, register_buyers
from forecourt.operators.searches import SEARCH_ROUTE
from forecourt.sources.tables import Tables
from forecourt.workspace import run_concurrently, materialize, materialize_all

# The order of this tuple breaks ties between requests that take effect at the same time.
LOGS = ("registrations", "admin_requests", "api_requests")

_REQUEST_KEY = ["log_name", "seq"]


def replay_history(tables: Tables, today: date) -> DataFrame:
    """Replay the logs on top of `tables` and return one row per request with its response.

    - `status` is the denial status if the role rules reject the request. Otherwise it is the
      outcome for a change; `signed_in`, `unknown_email` or `missing_field` for a login; and
      `allowed` for anything else.
    - `subject_id` is the user or vehicle that was inserted, deleted or signed in.
    - `reply_rows` is the row count of the response to an allowed list or report request. Vehicle
      lists are filtered by ZIP code only, since the front end applies the other search criteria.

    The logs contain no sales, so all sales are visible to every request. The monthly report covers
    the month in which it was requested.
    """
    first_id = functools.partial(next_id, tables)
    timeline, sign_ups, changes = run_concurrently(
        tables.vehicles.sparkSession,
        [
            lambda: materialize(_timeline(tables)),
            lambda: register_buyers(
                tables.registrations, tables.user_info, first_id("user_info")
            ),
            lambda: evaluate_changes(
                tables.admin_requests, tables, first_id("vehicles"), today
            ),
        ],
    )
    new_users = _with_event_order(
        sign_ups.where(is_inserted()), timeline, "registrations"
    ).select(
        "user_id",
        "email",
        lit(BUYER_ROLE).alias("user_role"),
        col("moment").alias("since"),
    )
    all_users = union_all(
        [tables.user_info.select("user_id", "email", "user_role"), new_users]
    )
    stock_events = _with_event_order(
        stock_movements(changes, tables), timeline, "admin_requests"
    )
    users, movements = materialize_all(all_users, stock_events)

    requests = _with_access(timeline, users)
    responses = union_all(
        [
            _to_responses("registrations", sign_ups, "user_id"),
            _to_responses("admin_requests", changes.outcomes, "vehicle_id"),
            _login_responses(timeline, users),
            _list_responses(
                requests, list_sizes.compute_size_deltas(tables, movements, users)
            ),
        ]
    )
    status = when(col("access") == "allowed", col("status"))
    return requests.join(responses, _REQUEST_KEY, "left").select(
        *_REQUEST_KEY,
        col("moment.applied_at"),
        "actor_id",
        "route",
        coalesce(status, "access").alias("status"),
        "subject_id",
        "reply_rows",
    )


def _timeline(tables: Tables) -> DataFrame:
    """Union and deduplicate the logs, adding a `moment` key that orders requests across them."""
    columns_by_log = {
        "registrations": [lit("register").alias("route")],
        "admin_requests": ["route", "actor_id"],
        "api_requests": ["route", "actor_id", "login_email", col("criteria.zip_code")],
    }
    requests = union_all(
        tables[log].select(
            lit(log).alias("log_name"), "seq", "received_at", *columns_by_log[log]
        )
        for log in LOGS
    ).distinct()
    with_prior_max = with_preceding_aggregates(
        requests, ["log_name"], ["seq"], {"earlier": running_max("received_at")}
    )
    moment = struct(
        greatest("received_at", "earlier").alias("applied_at"),
        array_position(lit(list(LOGS)), col("log_name")).alias("log_rank"),
        "seq",
    )
    return with_prior_max.withColumn("moment", moment).drop("received_at", "earlier")


def _with_event_order(df: DataFrame, timeline: DataFrame, log: str) -> DataFrame:
    return df.join(
        timeline.where(col("log_name") == log).select("seq", "moment"), "seq"
    )


def _user_exists(since: Column) -> Column:
    """Check whether a user exists as of the row's `moment`. Initial users have a null `since`."""
    return since.isNull() | (since < col("moment"))


def _with_access(timeline: DataFrame, users: DataFrame) -> DataFrame:
    role = when(_user_exists(col("since")), col("user_role"))
    return timeline.join(users, col("actor_id") == col("user_id"), "left").select(
        *timeline.columns, access_status(col("route"), role).alias("access")
    )


def _to_responses(log: str, outcomes: DataFrame, subject_column: str) -> DataFrame:
    return outcomes.select(
        lit(log).alias("log_name"),
        "seq",
        "status",
        col(subject_column).alias("subject_id"),
    )


def _login_responses(timeline: DataFrame, users: DataFrame) -> DataFrame:
    logins = with_email_owner(timeline.where(col("route") == "login"), users, "since")
    user_id = when(_user_exists(col("owner.since")), col("owner.user_id"))
    status = (
        when(non_empty("login_email").isNull(), "missing_field")
        .when(user_id.isNull(), "unknown_email")
        .otherwise("signed_in")
    )
    return logins.select(
        *_REQUEST_KEY, status.alias("status"), user_id.alias("subject_id")
    )


def _list_responses(requests: DataFrame, size_deltas: DataFrame) -> DataFrame:
    """Compute the size of the list each request reads by summing all preceding `size_deltas`."""
    route = col("route")
    month = month_start(utc_date("moment.applied_at")).cast("string")
    part = when(route == SEARCH_ROUTE, non_empty(trimmed("zip_code")))
    list_key = list_sizes.list_name(route, part.when(route == "monthly_sales", month))
    reads = requests.where(
        (col("access") == "allowed") & route.isin(*list_sizes.LIST_ROUTES)
    )
    events = union_all(
        [reads.select(*_REQUEST_KEY, "moment", list_key.alias("list")), size_deltas]
    )
    sizes = with_preceding_aggregates(
        events, ["list"], ["moment"], {"reply_rows": total("change")}
    )
    return sizes.dropna(subset="seq").select(*_REQUEST_KEY, "reply_rows")

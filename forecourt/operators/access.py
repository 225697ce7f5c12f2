"""User resolution, authorization and session state for logged requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, when

from forecourt.functions.formats import full_name
from forecourt.functions.text import folded, non_empty
from forecourt.operators.joins import join_group_aggregates
from forecourt.operators.ordering import running_max, with_preceding_aggregates

# Public routes and routes that require the admin role. All others, including unknown routes,
# require an authenticated user.
PUBLIC_ROUTES = ("login", "logout", "register", "ping")
ADMIN_ROUTES = ("admin_list", "admin_add", "admin_delete")
ADMIN_ROLE = "Admin"
DENIED_STATUSES = ("unauthenticated", "forbidden")

# Routes that start or end a session, and the session timeout.
SESSION_ROUTES = ("login", "register", "logout")
SESSION_MINUTES = 60


def access_status(route: Column, role: Column) -> Column:
    """Return `allowed`, `unauthenticated` or `forbidden`. `role` is null for an unknown actor."""
    return (
        when(route.isin(*PUBLIC_ROUTES), "allowed")
        .when(role.isNull(), "unauthenticated")
        .when(route.isin(*ADMIN_ROUTES) & (role != ADMIN_ROLE), "forbidden")
        .otherwise("allowed")
    )


def requesting_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return the id and role of users who sent any of `requests`, a small subset in any batch."""
    actors = requests.select(col("actor_id").alias("user_id")).distinct()
    return users.join(actors, "user_id", "semi").select("user_id", "user_role")


def with_access_status(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add the role-based access `status` of each request. `requests` may be a stream."""
    roles = users.select(col("user_id").alias("actor_id"), "user_role")
    status = access_status(col("route"), col("user_role")).alias("status")
    return requests.join(roles, "actor_id", "left").select(*requests.columns, status)


def audit_access(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicate the access log and add each request's access status."""
    return with_access_status(
        requests.select("seq", "actor_id", "route").distinct(), users
    )


def with_email_owner(
    logins: DataFrame, users: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Add `owner`, a struct of the `user_id` and `extra_cols` of the user matching `login_email`.

    Matching ignores case and accents but does not trim. If several users match, the lowest id wins.
    """
    owners = (
        users.where(col("email") != "")
        .groupBy(folded("email").alias("email_key"))
        .agg(F.min(struct("user_id", *extra_cols)).alias("owner"))
    )
    keyed_logins = logins.withColumn("email_key", folded(non_empty("login_email")))
    return join_group_aggregates(keyed_logins, owners, ["email_key"], "left").drop(
        "email_key"
    )


def resolve_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return each login attempt with the id, name and role of the user matching its email."""
    logins = (
        requests.where(col("route") == "login").select("seq", "login_email").distinct()
    )
    resolved = with_email_owner(
        logins, users, full_name().alias("full_name"), "user_role"
    )
    return resolved.select("seq", "login_email", "owner.*")


def session_states(
    requests: DataFrame, timeout_minutes: int = SESSION_MINUTES
) -> DataFrame:
    """Return the actor's session state for each request that requires a session.

    The anchor is the actor's latest preceding login, registration or logout. The state is
    `no_login` without an anchor, `logged_out` after a logout, `expired` once the anchor is at least
    `timeout_minutes` old, and `live` otherwise.
    """
    route = col("route")
    actor_requests = (
        requests.where(col("actor_id").isNotNull() & (route != "ping"))
        .select("seq", "actor_id", "route", unix_micros("received_at").alias("micros"))
        .distinct()
    )
    session_event = when(route.isin(*SESSION_ROUTES), struct("micros", "seq", "route"))
    with_anchor = with_preceding_aggregates(
        actor_requests,
        ["actor_id"],
        ["micros", "seq"],
        {"anchor": running_max(session_event)},
    )
    state = (
        when(col("anchor").isNull(), "no_login")
        .when(col("anchor.route") == "logout", "logged_out")
        .when(
            col("micros") - col("anchor.micros") >= timeout_minutes * 60 * 10**6,
            "expired",
        )
        .otherwise("live")
    )
    return with_anchor.where(~route.isin(*SESSION_ROUTES)).select(
        "seq",
        "actor_id",
        col("anchor.seq").alias("anchor_seq"),
        state.alias("session_state"),
    )

"""Test the combined replay of all request logs against a sequential reference model."""

from __future__ import annotations

import re
import unicodedata
from itertools import accumulate, count

from forecourt.operators.history import LOGS
from forecourt.plans import changes_sql, dashboard_sql, users
from forecourt.plans.shared_sql import SIGN_UPS
from tests.support import collect_by_key, run_sql


def normalize_email(email: str) -> str:
    return (
        unicodedata.normalize("NFD", email).encode("ascii", "ignore").decode().lower()
    )


def sort_by_effective_time(tables: dict[str, list[dict]]) -> list[tuple]:
    timeline = []
    for log_rank, log_name in enumerate(LOGS):
        requests = sorted({row["seq"]: row for row in tables[log_name]}.items())
        effective_times = accumulate((row["received_at"] for _, row in requests), max)
        timeline += [
            (ts, log_rank, seq, log_name, row)
            for ts, (seq, row) in zip(effective_times, requests)
        ]
    return [
        (log_name, {**row, "applied_at": ts})
        for ts, _, _, log_name, row in sorted(timeline)
    ]


class DealershipReferenceModel:
    """In-memory model of the tables. Per-request validation results come from the reference SQL."""

    def __init__(self, tables: dict[str, list[dict]], source: str):
        def collect_by_seq(sql: str) -> dict:
            return {row["seq"]: row for row in run_sql(sql, source).to_pylist()}

        self.sign_ups = collect_by_seq(f"WITH {SIGN_UPS} FROM sign_ups")
        self.forms = collect_by_seq(changes_sql.INGEST_VEHICLES)
        static_queries = {
            "stores": dashboard_sql.STORES,
            "store_zips": dashboard_sql.STORE_ZIPS,
            "high_performing_stores": dashboard_sql.HIGH_PERFORMING_STORES,
            "transactions": dashboard_sql.RECENT_TRANSACTIONS,
        }
        self.fixed = {
            route: run_sql(sql, source).num_rows
            for route, sql in static_queries.items()
        }

        self.roles = {
            user["user_id"]: user["user_role"] for user in tables["user_info"]
        }
        self.owners = {
            normalize_email(user["email"]): user["user_id"]
            for user in tables["user_info"]
        }
        self.vehicles = {
            vehicle["vehicle_id"]: vehicle for vehicle in tables["vehicles"]
        }
        self.vehicle_ids = count(max(self.vehicles) + 1)
        self.sales = [
            (sale["vehicle_id"], sale["purchase_date"])
            for sale in tables["vehicle_sales"]
        ]
        zip_codes = {row["zip_code"] for row in tables["zip_codes"]}
        zip_by_address = {
            a["address_id"]: a["zip_code"]
            for a in tables["addresses"]
            if a["zip_code"] in zip_codes
        }
        self.zip_of = {
            store["store_id"]: zip_by_address.get(store["address_id"])
            for store in tables["stores"]
        }
        self.complete = {
            store["store_id"]
            for store in tables["stores"]
            if store["manager_id"] in self.roles
            and store["address_id"] in zip_by_address
        }

    def answer(self, log_name: str, request: dict) -> tuple:
        if log_name == "registrations":
            return self.sign_up(self.sign_ups[request["seq"]])
        route = request["route"]
        role = self.roles.get(request["actor_id"])
        if route == "login":
            user_id = self.owners.get(normalize_email(request["login_email"] or ""))
            failure_status = (
                "unknown_email" if request["login_email"] else "missing_field"
            )
            return "signed_in" if user_id else failure_status, user_id, None
        if role is None and route not in ("logout", "register", "ping"):
            return "unauthenticated", None, None
        if route.startswith("admin_") and role != "Admin":
            return "forbidden", None, None
        if (log_name, route) == ("admin_requests", "admin_add"):
            return self.add(self.forms[request["seq"]])
        if (log_name, route) == ("admin_requests", "admin_delete"):
            return self.delete(request["path_id"] or "")
        return "allowed", None, self.list_sizes(request).get(route)

    def sign_up(self, form: dict) -> tuple:
        if (
            form["flaw"] != "missing_field"
            and normalize_email(form["email"]) in self.owners
        ):
            return "email_taken", None, None
        if form["flaw"]:
            return form["flaw"], None, None
        user_id = self.owners[normalize_email(form["email"])] = max(self.roles) + 1
        self.roles[user_id] = "Buyer"
        return "inserted", user_id, None

    def add(self, form: dict) -> tuple:
        if form["status"] != "inserted":
            return form["status"], None, None
        vehicle_id = next(self.vehicle_ids)
        self.vehicles[vehicle_id] = form
        return "inserted", vehicle_id, None

    def delete(self, path_id: str) -> tuple:
        id_match = re.match(r"\s*[+-]?[0-9]+", path_id)
        vehicle_id = int(id_match[0]) if id_match else 0
        if vehicle_id == 0:
            return "invalid_id", None, None
        if vehicle_id in dict(self.sales):
            return "already_sold", None, None
        if self.vehicles.pop(vehicle_id, None) is None:
            return "not_found", None, None
        return "deleted", vehicle_id, None

    def list_sizes(self, request: dict) -> dict[str, int]:
        group_keys = {
            vehicle_id: (row["store_id"], row["body_style"])
            for vehicle_id, row in self.vehicles.items()
        }
        month_start = request["applied_at"].date().replace(day=1)
        sold_ids = {
            vehicle_id
            for vehicle_id, day in self.sales
            if day.replace(day=1) == month_start
        } & group_keys.keys()
        unsold_groups = [
            group_keys[vehicle_id]
            for vehicle_id in group_keys.keys() - dict(self.sales).keys()
        ]
        zip_codes = [
            self.zip_of[store_id]
            for store_id, _ in unsold_groups
            if store_id in self.zip_of
        ]
        zip_filter = ((request.get("criteria") or {}).get("zip_code") or "").strip()
        return {
            **self.fixed,
            "admin_list": len(zip_codes),
            "vehicles": sum(
                zip_filter in ("", zip_code) for zip_code in zip_codes if zip_code
            ),
            "inventory": sum(
                store_id in self.complete for store_id, _ in set(unsold_groups)
            ),
            "monthly_sales": len(
                {
                    group_keys[vehicle_id]
                    for vehicle_id in sold_ids
                    if group_keys[vehicle_id][0] in self.complete
                }
            ),
        }


def test_replay_matches_sequential_reference_model(spark, odd_sample, odd_source):
    reference_model = DealershipReferenceModel(odd_sample.rows, odd_source)
    expected = {
        f"{log_name} {request['seq']}": reference_model.answer(log_name, request)
        for log_name, request in sort_by_effective_time(odd_sample.rows)
    }
    replayed_df = users.replay_request_history(spark, odd_source)
    keyed_df = replayed_df.selectExpr("concat_ws(' ', log_name, seq) AS request", "*")
    assert (
        collect_by_key(keyed_df, "request", "status", "subject_id", "reply_rows")
        == expected
    )
    assert len({status for status, _, _ in expected.values()}) == 14

"""Tests for vehicle inserts, deletes and user registration. All emails and passwords are fake."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from forecourt import Target, open_tables
from forecourt.plans import changes, dashboard, incremental, users
from forecourt.session import settings
from forecourt.sources import snapshots
from tests.sample import PASSWORD, TODAY, timestamp_at_minute
from tests.support import (
    LARGE_INPUT_CONF,
    Stopped,
    FailBeforePublishTarget,
    read_all_files_as_text,
    assert_same_rows,
    generate_incompressible_text,
    collect_by_key,
    get_shuffle_write_bytes,
    collect_tuples,
    values,
)


def test_add_requests_are_parsed_validated_and_appended(spark, sample, target):
    sample.vehicle(61)
    valid = [
        {"Mileage": ""},
        {"Mileage": 0, "BodyStyle": "suv", "MPG": "", "Brand": " Zeta "},
    ]
    incomplete = [{"Mileage": None}, {"Price": ""}, {"Model": "\t"}]
    invalid = [{"Price": price} for price in ("0", " ", "abc", "100000000")]
    invalid += [{"StoreID": "2"}, {"BodyStyle": "2"}, {"SeatingCapacity": " "}]
    forms = {
        "inserted": valid,
        "missing_field": incomplete,
        "constraint_violation": invalid,
    }
    expected = {
        sample.add_request(form): status for status in forms for form in forms[status]
    }

    outcomes_df = changes.ingest_vehicles(spark, sample.save(), target.root)
    assert collect_by_key(outcomes_df, "seq", "status") == expected
    snapshot = target.current()
    assert collect_by_key(
        snapshot.read("vehicles"), "vehicle_id", "brand", "mileage", "body_style"
    ) == {
        61: ("Avro", 1000, "SUV"),
        62: ("Avro", 0, "SUV"),
        63: ("Zeta", 0, "SUV"),
    }
    reasons = values(snapshot.read("quarantine").orderBy("seq"), "reasons")
    assert reasons[-3:] == [["fk_vehicle_store"], ["enum_body_style"], ["chk_seats"]]


def test_only_first_valid_registration_per_email_is_inserted(spark, sample, target):
    expected = {
        sample.sign_up("bo@example.test", "weak"): ("weak_password", None),
        sample.sign_up(" Bo@example.test"): ("inserted", 2),
        sample.sign_up("bö@example.test", "weak"): ("email_taken", None),
        sample.sign_up("bo@example.test", ""): ("missing_field", None),
        sample.sign_up("USER1@example.test"): ("email_taken", None),
        sample.sign_up("cy@example.test", "weak", "n" * 51): (
            "constraint_violation",
            None,
        ),
        sample.sign_up("cy@example.test"): ("inserted", 3),
    }
    sample.deliver_again("registrations")

    outcomes_df = changes.register_buyers(spark, sample.save(), target.root)
    assert collect_by_key(outcomes_df, "seq", "status", "user_id") == expected
    stored_users = collect_by_key(
        target.current().read("user_info"), "user_id", "email", "phone", "store_id"
    )
    assert sorted(stored_users) == [1, 2, 3]
    assert stored_users[2] == ("Bo@example.test", "000-000-0000", None)
    assert PASSWORD not in read_all_files_as_text(target.root)


def test_delete_removes_unsold_vehicle_once_and_cascades_to_feature_links(
    spark, sample, target
):
    sample.sold_vehicles(1)
    sample.vehicle(12)
    sample.feature(1, "fog lamps", [1, 12])
    sample.feature(2, "roof rails", [12])
    expected = {
        sample.delete_request("abc"): ("invalid_id", None, 0),
        sample.delete_request("-0"): ("invalid_id", None, 0),
        sample.delete_request("-4"): ("not_found", -4, 0),
        sample.delete_request("9" * 20): ("not_found", None, 0),
        sample.delete_request("1"): ("already_sold", 1, 0),
        sample.delete_request(" 12abc"): ("deleted", 12, 2),
        sample.delete_request("12"): ("not_found", 12, 0),
    }
    outcomes_df = changes.delete_unsold_vehicles(spark, sample.save(), target.root)
    assert (
        collect_by_key(outcomes_df, "seq", "status", "vehicle_id", "links_removed")
        == expected
    )
    for table in ("vehicles", "vehicle_feat_map"):
        assert values(target.current().read(table), "vehicle_id") == [1]


def test_new_vehicle_can_be_deleted_only_after_insert(spark, sample, target):
    sample.user(2, "Manager")
    sample.vehicle(5)
    expected = {
        sample.delete_request("6"): ("not_found", None),
        sample.add_request(actor_id=2): ("forbidden", None),
        sample.add_request(): ("inserted", 6),
        sample.delete_request("6", actor_id=None): ("unauthenticated", None),
        sample.delete_request("6"): ("deleted", 6),
        sample.add_request(): ("inserted", 7),
    }
    outcomes_df = changes.apply_admin_changes(spark, sample.save(), target.root)
    assert collect_by_key(outcomes_df, "seq", "status", "vehicle_id") == expected
    assert sorted(values(target.current().read("vehicles"), "vehicle_id")) == [5, 7]
    assert target.current().read("quarantine").count() == 3


def test_incremental_run_resumed_after_failure_matches_full_run(
    spark, odd_source, target, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "BUCKET_BYTES", 2000)
    tables = open_tables(spark, odd_source)
    full_run_path = str(tmp_path / "at-once")
    outcomes_df = changes.apply_admin_changes(spark, odd_source, full_run_path)

    first_batch, second_batch = incremental.split_by_seq_range(tables.admin_requests, 2)
    snapshot_before_failure = incremental.merge_admin_batch(
        target, tables, first_batch, TODAY
    )
    with pytest.raises(Stopped):
        failing_target = FailBeforePublishTarget(spark, target.root)
        incremental.merge_admin_batch(failing_target, tables, second_batch, TODAY)
    assert (
        incremental.merge_admin_batch(target, tables, first_batch, TODAY)
        == snapshot_before_failure
    )
    balance_df = incremental.resume_admin_changes(
        spark, odd_source, target.root, batches=2
    )

    for table in ("vehicles", "vehicle_feat_map"):
        expected = collect_tuples(open_tables(spark, full_run_path)[table])
        assert_same_rows(
            collect_tuples(open_tables(spark, target.root)[table]), expected
        )
    for status in ("inserted", "deleted"):
        applied_count = values(outcomes_df, "status").count(status)
        assert sum(values(balance_df, f"vehicles_{status}")) == applied_count > 0


def test_merging_admin_batch_does_not_shuffle_existing_stock(
    spark, sample, target, monkeypatch
):
    monkeypatch.setattr(snapshots, "BUCKET_BYTES", 500_000)
    for vehicle_id in range(1, 1001):
        sample.vehicle(vehicle_id, model=generate_incompressible_text(vehicle_id))
    for vehicle_id in range(1, 31):
        sample.delete_request(str(vehicle_id))
    sample.add_request()
    tables = open_tables(spark, sample.save())
    incremental.open_or_init_stock(target, tables)

    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, LARGE_INPUT_CONF):
        snapshot = incremental.merge_admin_batch(
            target, tables, tables.admin_requests, TODAY
        )
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 200_000
    assert sorted(values(snapshot.read("vehicles"), "vehicle_id")) == list(
        range(31, 1002)
    )


def test_incremental_run_with_late_arriving_requests_matches_full_run(
    spark, sample, target, tmp_path
):
    def process_last_requests(count: int) -> None:
        all_requests = sample.rows["admin_requests"]
        sample.rows["admin_requests"] = all_requests[-count:]
        incremental.resume_admin_changes(
            spark, sample.save(), target.root, batches=count
        )
        sample.rows["admin_requests"] = all_requests

    def read_brands(source: str) -> dict:
        return collect_by_key(
            open_tables(spark, source).vehicles, "vehicle_id", "brand"
        )

    sample.add_request({"Brand": "on time"}, seq=20)
    sample.delete_request("2", seq=30)
    process_last_requests(2)
    sample.add_request({"Brand": "late"}, seq=25)
    process_last_requests(1)
    assert read_brands(target.root) == {1: "on time"}
    sample.add_request({"Brand": "latest"}, seq=10)
    process_last_requests(1)

    changes.apply_admin_changes(spark, sample.save(), str(tmp_path / "at-once"))
    assert (
        read_brands(target.root)
        == read_brands(str(tmp_path / "at-once"))
        == {1: "latest", 3: "late"}
    )
    state = target.current().state
    assert (state["last_seq"], state["next_ids"]) == (30, {"vehicles": 4})
    assert sorted(values(target.current().read("movements"), "seq")) == [10, 20, 25, 30]


def test_chained_runs_never_reuse_ids_and_outputs_are_valid_sources(
    spark, sample, target
):
    sample.vehicle(5)
    sample.feature(1, "fog lamps", [5, 7])
    end_of_march = datetime(2025, 3, 31, 23, 59, tzinfo=UTC)
    sample.add_request({"Brand": "later"})
    sample.add_request({"Brand": "earlier"}, received_at=end_of_march)
    sample.add_request({"Brand": "withdrawn"}, received_at=end_of_march)

    stock_df = changes.stock_after_changes(spark, sample.save(), target.root)
    expected = {5: ("Avro", None), 6: ("earlier", 1), 8: ("later", 3)}
    assert collect_by_key(stock_df, "vehicle_id", "brand", "added_in_run") == expected
    second_run_path = f"{target.root}/run-2"
    last_run_path = f"{target.root}/run-3"
    assert values(
        open_tables(spark, last_run_path, verify=True).vehicle_feat_map, "vehicle_id"
    ) == [5]

    Target(spark, second_run_path).publish(
        {"stores": open_tables(spark, second_run_path).stores.limit(0)}
    )
    assert sorted(
        values(dashboard.admin_vehicles(spark, last_run_path), "vehicle_id")
    ) == [5, 6, 8]
    with pytest.raises(ValueError, match="7 is not free"):
        changes.ingest_vehicles(spark, second_run_path, first_id=7)
    outcomes_df = changes.ingest_vehicles(spark, last_run_path, first_id=100)
    assert sorted(values(outcomes_df, "vehicle_id")) == [100, 101, 102]


def test_sales_summary_counts_late_arriving_sales_exactly_once(spark, sample, target):
    def add_sale(vehicle_id, sale_month, created_month):
        sample.vehicle(vehicle_id)
        created_at = created_month and datetime(2025, created_month, 9, tzinfo=UTC)
        sample.sale(
            vehicle_id, date(2025, sale_month, 5), "10", created_stamp=created_at
        )

    def refresh_summary() -> dict:
        summary_df = incremental.refresh_sales_summary(
            spark, sample.save(), target.root
        )
        rows = collect_by_key(
            summary_df, "month_start", "cars_sold", "revenue", "merge_result"
        )
        return {month_start.month: metrics for month_start, metrics in rows.items()}

    for vehicle_id, months in enumerate(
        [(1, None), (2, 2), (2, 4), (3, 3), (3, 4)], start=1
    ):
        add_sale(vehicle_id, *months)
    expected = {1: (1, 10, "unchanged"), 2: (2, 20, "updated"), 3: (2, 20, "inserted")}
    assert refresh_summary() == expected
    add_sale(6, sale_month=1, created_month=12)
    assert refresh_summary() == {**expected, 1: (2, 20, "updated")}

    for vehicle_id, created_month in enumerate([None, 1, 4, 12], start=7):
        add_sale(vehicle_id, 1, created_month)
    assert refresh_summary() == {**expected, 1: (6, 60, "updated")}
    tables = open_tables(spark, sample.save())
    previous_snapshot = target.current()
    assert (
        incremental.merge_sales_batch(target, tables, tables.vehicle_sales)
        == previous_snapshot
    )


def test_backfill_updates_only_store_id_and_is_idempotent(spark, sample, target):
    sample.user(2, store_id=9, phone="555")
    sample.store(5, manager_id=2)
    sample.store(4, manager_id=2)
    sample.user(3, store_id=9)
    tables = open_tables(spark, sample.save())
    target.publish({"user_info": tables.user_info, "stores": tables.stores})

    report_df = changes.backfill_manager_stores(spark, target.root, target.root)
    assert_same_rows(
        collect_tuples(report_df),
        [(1, None, 1, True), (2, 9, 4, True), (3, 9, 9, False)],
    )
    rerun_df = changes.backfill_manager_stores(spark, target.root, target.root)
    assert not any(values(rerun_df, "changed"))
    written_df = target.current().read("user_info").drop("store_id")
    assert_same_rows(
        collect_tuples(written_df), collect_tuples(tables.user_info.drop("store_id"))
    )


def test_session_ends_at_logout_or_one_hour_after_login(spark, sample):
    def request_at(minute, route="me") -> int:
        return sample.request(route, received_at=timestamp_at_minute(minute))

    expected = {
        request_at(0): "no_login",
        request_at(60.99): "live",
        request_at(61): "expired",
        request_at(63): "logged_out",
    }
    request_at(1, "login")
    request_at(62, "logout")
    states_df = users.audit_session_expiry(spark, sample.save())
    assert collect_by_key(states_df, "seq", "session_state") == expected

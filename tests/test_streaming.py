"""Test that streams match batch results despite out-of-order data, duplicates and crashes."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from forecourt import Target, open_tables
from forecourt.operators.facts import sales_with_vehicles, unsold_vehicles
from forecourt.operators.sales import monthly_summary
from forecourt.plans import changes as batch_changes
from forecourt.plans import dashboard, streams, users
from forecourt.session import settings
from forecourt.sources import snapshots
from forecourt.streaming import activity, changes, runtime, sales, stock
from tests.odd_rows import LARGE_ID
from tests.sample import PASSWORD, TODAY, timestamp_at_minute, write_rows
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


class FailAfterPublishTarget(Target):
    """A target that fails after publishing a micro-batch, before Spark checkpoints the commit."""

    def make_current(self, snapshot) -> None:
        super().make_current(snapshot)
        raise Stopped


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def tables(spark, odd_source):
    return open_tables(spark, odd_source)


@pytest.fixture
def run(spark, odd_sample, tables, target, tmp_path, monkeypatch):
    """Run a job on edge-case rows in three micro-batches, failing before and after a commit."""
    monkeypatch.setattr(snapshots, "BUCKET_BYTES", 1)
    monkeypatch.setattr(snapshots, "MAX_BUCKETS", 3)

    def run_stream(job, *table_names):
        inputs = {}
        for name in table_names:
            folder = tmp_path / name
            for part in range(3):
                write_rows(
                    folder / f"{part}.parquet", name, odd_sample.rows[name][part::3]
                )
            inputs[name] = runtime.read_stream(
                spark, name, str(folder), files_per_batch=1
            )
        for failing_target_cls in (FailAfterPublishTarget, FailBeforePublishTarget):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                writer = job(
                    tables.replacing(**inputs), failing_target_cls(spark, target.root)
                )
                runtime.start(spark, writer).awaitTermination()
        runtime.start(spark, job(tables.replacing(**inputs), target)).awaitTermination()
        assert target.current().version == 3
        return target.current()

    return run_stream


def test_monthly_sales(run, tables):
    result = run(sales.monthly_sales, "vehicle_sales").read("monthly_sales")
    assert_same_rows(collect_tuples(result), collect_tuples(monthly_summary(tables)))


def test_high_performing_stores(run, spark, odd_source):
    result = run(sales.high_performing_stores, "vehicle_sales").read(
        "high_performing_stores"
    )
    assert_same_rows(
        collect_tuples(result),
        collect_tuples(dashboard.high_performing_stores(spark, odd_source)),
    )


def test_recent_transactions(run, spark, odd_source):
    result = run(sales.recent_transactions, "vehicle_sales").read("recent_transactions")
    assert collect_tuples(result) == collect_tuples(
        dashboard.recent_transactions(spark, odd_source)
    )


@pytest.mark.parametrize("dangling", [0, 20])
def test_recent_transactions_does_not_shuffle_vehicles(
    spark, sample, target, tmp_path, monkeypatch, dangling
):
    monkeypatch.setattr(snapshots, "BUCKET_BYTES", 300_000)
    for vehicle_id in range(1, 1001):
        sample.vehicle(vehicle_id, model=generate_incompressible_text(vehicle_id))
        sample.sale(vehicle_id)
    sample.sold_vehicles(dangling, buyer_id=404)
    write_rows(
        tmp_path / "landed" / "0.parquet", "vehicle_sales", sample.rows["vehicle_sales"]
    )
    sales_stream = runtime.read_stream(spark, "vehicle_sales", str(tmp_path / "landed"))
    inputs = open_tables(spark, sample.save()).replacing(vehicle_sales=sales_stream)

    bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, LARGE_INPUT_CONF):
        runtime.start(
            spark, sales.recent_transactions(inputs, target, size=2)
        ).awaitTermination()
    assert get_shuffle_write_bytes(spark) - bytes_before < 200_000
    assert values(target.current().read("recent_transactions"), "trans_id") == [
        1000,
        999,
    ]


def test_available_inventory(run, tables):
    result = run(stock.available_inventory, "vehicles", "vehicle_sales")
    prices_by_group = defaultdict(list)
    for *group, price in collect_tuples(
        unsold_vehicles(tables).select("store_id", "body_style", "price")
    ):
        prices_by_group[tuple(group)].append(price)
    expected = [
        (*group, len(prices), sum(prices)) for group, prices in prices_by_group.items()
    ]
    assert_same_rows(collect_tuples(result.read("available_inventory")), expected)


def test_quick_sales(run, tables):
    result = run(partial(stock.quick_sales, days=90), "vehicles", "vehicle_sales")
    expected = {}
    for sale in (
        sales_with_vehicles(tables).dropna(subset="created_stamp").toArrow().to_pylist()
    ):
        days = (sale["purchase_date"] - sale["created_stamp"].date()).days
        if 0 <= days <= 90:
            expected[sale["trans_id"]] = (days, sale["price"] - sale["sale_price"])
    assert (
        collect_by_key(
            result.read("quick_sales"), "trans_id", "days_to_sell", "discount"
        )
        == expected
    )


def test_access_denials(run, spark, odd_sample, odd_source):
    result = run(activity.access_denials, "api_requests").read("access_denials")
    requests = {row["seq"]: row for row in odd_sample.rows["api_requests"]}
    hourly_counts = defaultdict(Counter)
    for seq, _, route, status in collect_tuples(users.audit_access(spark, odd_source)):
        hourly_counts[requests[seq]["received_at"].replace(minute=0), route][
            status
        ] += 1
    expected = [
        (*key, counts.total(), counts["unauthenticated"], counts["forbidden"])
        for key, counts in hourly_counts.items()
        if counts["allowed"] < counts.total()
    ]
    assert_same_rows(collect_tuples(result), expected)


def test_user_visits(run, odd_sample):
    result = run(activity.user_visits, "api_requests").read("user_visits")
    user_requests = {
        (row["actor_id"], row["received_at"], row["seq"], row["route"])
        for row in odd_sample.rows["api_requests"]
        if row["actor_id"] is not None
    }
    visits = []
    for actor, event_time, _, route in sorted(user_requests):
        if (
            not visits
            or visits[-1][0] != actor
            or event_time - visits[-1][2] > timedelta(hours=1)
        ):
            visits.append((actor, event_time, event_time, 0, 0))
        _, start_time, _, requests, searches = visits[-1]
        visits[-1] = (
            actor,
            start_time,
            event_time,
            requests + 1,
            searches + (route == "vehicles"),
        )
    assert_same_rows(collect_tuples(result), visits)


def test_late_request_merges_two_visits(spark, sample, target, tmp_path):
    def ingest_and_get_request_counts(*minutes) -> list:
        for minute in minutes:
            sample.request("me", received_at=timestamp_at_minute(minute))
        rows = sample.rows["api_requests"]
        write_rows(
            tmp_path / "api_requests" / f"{len(rows)}.parquet", "api_requests", rows
        )
        streams.stream(spark, "user_visits", sample.save(), str(tmp_path), target.root)
        return values(target.current().read("user_visits"), "request_count")

    assert ingest_and_get_request_counts(0, 120) == [1, 1]
    assert ingest_and_get_request_counts(60) == [3]


def test_vehicle_intake(run, spark, odd_source):
    result = run(partial(changes.vehicle_intake, today=TODAY), "admin_requests")
    outcomes = batch_changes.ingest_vehicles(spark, odd_source)
    accepted = outcomes.where("status = 'inserted'").drop("status", "vehicle_id")
    added = result.read("new_vehicles")
    assert_same_rows(
        collect_tuples(added.select(*accepted.columns)), collect_tuples(accepted)
    )
    assert sorted(values(added, "vehicle_id")) == [
        LARGE_ID + 1 + n for n in range(accepted.count())
    ]
    rejected = collect_by_key(outcomes.where("status <> 'inserted'"), "seq", "status")
    assert collect_by_key(result.read("quarantine"), "seq", "status") == rejected


def test_register_buyers(run, spark, odd_source, target):
    buyers = run(partial(changes.register_buyers, today=TODAY), "registrations").read(
        "new_users"
    )
    outcomes = batch_changes.register_buyers(spark, odd_source)
    accepted = outcomes.where("status = 'inserted'").drop("status", "user_id")
    assert_same_rows(
        collect_tuples(buyers.select(*accepted.columns)), collect_tuples(accepted)
    )
    assert sorted(values(buyers, "user_id")) == [
        LARGE_ID + 1 + n for n in range(accepted.count())
    ]
    assert PASSWORD not in read_all_files_as_text(target.root)


def test_vehicle_deletes(run, spark, tables, tmp_path):
    result = run(changes.vehicle_deletes, "admin_requests")
    admin_ids = values(tables.user_info.where("user_role = 'Admin'"), "user_id")
    batch = Target(spark, str(tmp_path / "batch"))
    batch.publish(
        {
            name: tables[name]
            for name in ("vehicles", "vehicle_sales", "vehicle_feat_map")
        }
        | {
            "admin_requests": tables.admin_requests.where(
                f"actor_id IN {tuple(admin_ids)}"
            )
        }
    )
    outcomes = collect_tuples(
        batch_changes.delete_unsold_vehicles(spark, batch.root, batch.root)
    )
    request_counts = Counter(vehicle_id for _, _, vehicle_id, _ in outcomes)
    expected = [
        (vehicle_id, seq, request_counts[vehicle_id], links)
        for seq, status, vehicle_id, links in outcomes
        if status == "deleted"
    ]
    assert_same_rows(collect_tuples(result.read("removed_vehicles")), expected)
    for name in ("vehicles", "vehicle_feat_map"):
        assert_same_rows(
            collect_tuples(result.read(name)),
            collect_tuples(batch.current().read(name)),
        )

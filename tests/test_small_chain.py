"""End-to-end tests for one day of operations at a four-store chain."""

from __future__ import annotations

import pytest

from forecourt import Target, open_tables
from forecourt.plans import dashboard, loads
from tests.sample import SampleDataBuilder
from tests.support import collect_by_key, collect_tuples, values

# Store ID -> (name, ZIP code, vehicle count, relative sale dates).
STORES = {
    1: ("River", "40004", 35, [f"month_start+{1 + sale // 2}" for sale in range(32)]),
    2: (
        "Forest",
        "30003",
        10,
        ["today-45", "today-40", "today-60", "today-25", "today-5"],
    ),
    3: ("Orchard", "20002", 8, ["today-70", "today-50", "today-30"]),
    4: ("Lake", "10001", 8, ["today-20", "today-15", "today-10", "today-5"]),
}


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory) -> str:
    """Rebuild the database from staged rows, add pending admin requests and return its path."""
    sample = SampleDataBuilder(tmp_path_factory.mktemp("staged"))
    vehicle_id = sale_id = 0
    for store, (name, zip_code, vehicle_count, sale_dates) in STORES.items():
        sample.staged("zip_codes", zip_code=zip_code)
        sample.staged("addresses", id=store, zip_code=zip_code)
        sample.staged("user_info", id=store, email=f"manager{store}@example.test")
        sample.staged(
            "stores", id=store, store_name=name, address_id=store, manager_id=store
        )
        for sale_date in [*sale_dates, *[None] * (vehicle_count - len(sale_dates))]:
            vehicle_id += 1
            sample.staged("vehicles", id=vehicle_id, store_id=store)
            if sale_date:
                sale_id += 1
                sample.staged(
                    "vehicle_sales", id=sale_id, vehicle_id=vehicle_id, day=sale_date
                )
    sample.add_request()
    for path_id in ("1", "33", "999", "0"):
        sample.delete_request(path_id)

    target = Target(spark, str(tmp_path_factory.mktemp("chain")))
    loads.rebuild_database(spark, sample.save(), target.root)
    target.publish(
        {"admin_requests": open_tables(spark, str(sample.folder)).admin_requests}
    )
    return target.root


def test_dashboard_reports(spark, chain):
    inventory = dashboard.inventory_by_body_type(spark, chain)
    assert collect_by_key(inventory, "store_id", "available_vehicles") == {
        1: 3,
        2: 5,
        3: 5,
        4: 4,
    }
    monthly_sales = dashboard.monthly_sales_by_body_type(spark, chain)
    assert collect_by_key(monthly_sales, "store_id", "cars_sold_this_month") == {
        1: 32,
        2: 1,
        4: 3,
    }
    top_stores = dashboard.high_performing_stores(spark, chain)
    assert collect_tuples(
        top_stores.select("store_id", "sale_month", "total_cars_sold")
    ) == [(1, 5, 32)]


def test_dashboard_lists(spark, chain):
    unsold_ids = [*range(41, 46), *range(58, 62), *range(49, 54), 33, 34, 35]
    assert (
        values(dashboard.available_vehicles(spark, chain), "vehicle_id") == unsold_ids
    )
    assert values(dashboard.admin_vehicles(spark, chain), "vehicle_id") == unsold_ids
    vehicles_in_zip = dashboard.available_vehicles_by_zip(spark, chain, " 40004 ")
    assert values(vehicles_in_zip, "vehicle_id") == [33, 34, 35]
    assert values(dashboard.stores(spark, chain), "store_id") == [2, 4, 3, 1]
    zip_codes = values(dashboard.store_zips(spark, chain), "zip_code")
    assert zip_codes == ["10001", "20002", "30003", "40004"]
    latest = values(dashboard.recent_transactions(spark, chain), "trans_id")
    assert (latest[:8], latest[-1], len(latest)) == (
        [32, 31, 30, 29, 44, 37, 28, 27],
        38,
        44,
    )

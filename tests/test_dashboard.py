"""Tests for reports, catalogue, search and exports, using small hand-verifiable datasets."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from forecourt import open_tables
from forecourt.operators.catalogue import VehicleSearch, catalogue
from forecourt.plans import dashboard, exports
from tests.support import collect_by_key, collect_tuples, values


def read_exported_rows(target, table_name) -> list[dict]:
    (export_dir,) = target.current().paths(table_name)
    files = sorted(Path(export_dir).glob("*.json"))
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def test_inventory_excludes_sold_vehicles_and_stores_with_missing_references(
    spark, sample
):
    sample.store(2, manager_id=404)
    sample.store(3)
    sample.vehicle(1)
    sample.vehicle(2)
    sample.vehicle(3, store_id=2)
    sample.sold_vehicles(1, date(2030, 1, 1))
    sample.sold_vehicles(1, store_id=3)
    assert collect_tuples(dashboard.inventory_by_body_type(spark, sample.save())) == [
        (1, "Store 1", "1 Elm St  Lowtown AA 00142", "Ada Moss", "SUV", 2)
    ]


def test_reports_and_catalogue_format_empty_apartment_number_differently(spark, sample):
    for store_id, apartment in ((2, ""), (3, "7")):
        sample.address(store_id, apartment_no=apartment)
        sample.store(store_id, address_id=store_id)
        sample.vehicle(store_id, store_id=store_id)
    source = sample.save()
    assert collect_by_key(
        dashboard.inventory_by_body_type(spark, source), "store_id", "store_address"
    ) == {
        2: "1 Elm St # Lowtown AA 00142",
        3: "1 Elm St #7 Lowtown AA 00142",
    }
    assert collect_by_key(
        dashboard.available_vehicles(spark, source), "vehicle_id", "store_address"
    ) == {
        2: "1 Elm St  Lowtown AA 00142",
        3: "1 Elm St #7 Lowtown AA 00142",
    }


def test_monthly_sales_cover_full_calendar_month_of_current_year(spark, sample):
    for sale_date in (
        "2025-04-30",
        "2025-05-01",
        "2025-05-31",
        "2025-06-01",
        "2024-05-15",
    ):
        sample.sold_vehicles(1, date.fromisoformat(sale_date))
    report_df = dashboard.monthly_sales_by_body_type(spark, sample.save())
    assert values(report_df, "cars_sold_this_month") == [2]


def test_high_performing_stores_lists_each_month_above_thirty_sales(spark, sample):
    for month, count in ((1, 30), (2, 31), (3, 32)):
        sample.sold_vehicles(count, date(2025, month, 9))
    report_df = dashboard.high_performing_stores(spark, sample.save())
    assert collect_by_key(report_df, "sale_month", "total_cars_sold") == {2: 31, 3: 32}


def test_register_views_replaces_existing_views(spark, sample):
    sample.sold_vehicles(1, date(2025, 4, 2))
    source = sample.save()
    assert dashboard.register_views(spark, source).isEmpty()
    dashboard.register_views(spark, source, today=date(2025, 4, 30))
    sales_df = spark.sql(
        "SELECT manager_name, cars_sold_this_month FROM monthly_sales_by_body_type"
    )
    assert collect_tuples(sales_df) == [("Ada Moss", 1)]


def test_listings_are_sorted_alphabetically_ignoring_case_and_accents(spark, sample):
    brands = ["BMW", "audi", "Bentley", "Élan", "elan", "Ford", "X 2", "X 10", " Zed"]
    for vehicle_id, brand in enumerate(brands, start=1):
        sample.vehicle(vehicle_id, brand=brand)
    listing_df = dashboard.admin_vehicles(spark, sample.save()).select(
        "list_position", "brand"
    )
    expected_order = [
        " Zed",
        "audi",
        "Bentley",
        "BMW",
        "Élan",
        "elan",
        "Ford",
        "X 10",
        "X 2",
    ]
    assert collect_tuples(listing_df) == list(enumerate(expected_order, start=1))


@pytest.mark.parametrize(
    ("form", "found"),
    [
        ({"zip_code": " 00142\t"}, [1, 2, 3]),
        ({"zip_code": "142"}, []),
        ({"zip_code": " ", "text": " ", "body_style": "", "max_price": 0}, [1, 2, 3]),
        ({"text": " RO l"}, [1, 2]),
        ({"text": "%"}, []),
        ({"body_style": "suv"}, []),
        ({"min_price": "25999", "max_price": 25999}, [2]),
        ({"min_price": "25999.001", "max_price": "1e999"}, [3]),
        ({"min_price": 30000, "max_price": 100}, []),
        ({"min_price": "20k", "year_from": 2019, "year_to": "2020.9"}, [1, 3]),
    ],
)
def test_search_form(spark, sample, form, found):
    sample.vehicle(1)
    sample.vehicle(2, "25999", model_year=2021)
    sample.vehicle(3, "26000", brand="Zeta", model_year=2019)
    matches_df = catalogue(open_tables(spark, sample.save()), VehicleSearch(**form))
    assert sorted(values(matches_df, "vehicle_id")) == found


def test_recent_transactions_returns_75_highest_ids_when_dates_tie(spark, sample):
    sample.sold_vehicles(80)
    transactions_df = dashboard.recent_transactions(spark, sample.save())
    assert values(transactions_df, "trans_id") == list(range(80, 5, -1))


@pytest.mark.parametrize("dangling", [200, 3000])
def test_recent_transactions_falls_back_to_older_sales_when_candidates_are_orphaned(
    spark, sample, dangling
):
    sample.sold_vehicles(3, date(2020, 1, 1))
    sample.sold_vehicles(dangling, buyer_id=404)
    assert values(
        dashboard.recent_transactions(spark, sample.save(), size=2), "trans_id"
    ) == [3, 2]


def test_export_keeps_nulls_writes_prices_as_strings_and_overwrites_previous_output(
    spark, sample, target
):
    sample.vehicle(1)
    exports.export_json(spark, sample.save(), target.root)
    sample.sale(1)
    sample.vehicle(2, "5", brand='É"\t')
    assert values(
        exports.export_json(spark, sample.save(), target.root), "json_line"
    ) == [
        '{"VehicleID":2,"Brand":"É\\"\\t","Model":"Lark","Year":2020,"ExteriorColor":null,'
        '"Price":"5.00","MPG":null,"RangeMiles":null}'
    ]


def test_dashboard_export_writes_all_panels_even_empty_ones(spark, sample, target):
    sample.vehicle(1)
    totals_df = exports.dashboard_export(spark, sample.save(), target.root)
    assert collect_by_key(totals_df, "panel", "row_count", "amount_total")[
        "transactions"
    ] == (0, 0)
    assert len(target.current().tables) == 6
    assert read_exported_rows(target, "inventory") == [
        {
            "StoreID": 1,
            "StoreName": "Store 1",
            "StoreAddress": "1 Elm St  Lowtown AA 00142",
            "ManagerName": "Ada Moss",
            "BodyStyle": "SUV",
            "AvailableVehicles": 1,
        }
    ]


def test_listing_report_is_rendered_and_exported_in_order(spark, sample, target):
    sample.vehicle(1, brand="Zeta")
    sample.vehicle(2, "21999.5", brand="", model=" ", mpg=31, range_miles=40)
    sample.vehicle(3, brand="élan")
    exports.vehicle_listing_report(spark, sample.save(), target.root)
    first_row, *other_rows = read_exported_rows(target, "vehicle_listing")
    assert [row["title"] for row in other_rows] == ["élan Lark", "Zeta Lark"]
    assert (first_row["title"], first_row["detail"]) == ("ID 2", "1000 mi · ext —")
    assert (first_row["price_text"], first_row["condition_text"]) == (
        "$21,999.50",
        "one owner · SUV",
    )
    assert first_row["powertrain"] == "gas · CVT · AWD\nMPG 31\nRange 40 mi"

"""Test quality checks and reports against hand-calculated results on small synthetic datasets."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from forecourt.plans import exports, loads, quality, sales, stock, users
from tests.sample import SampleDataBuilder
from tests.support import assert_same_rows, collect_by_key, collect_tuples


def assert_rows(df, *expected: tuple) -> None:
    assert_same_rows(collect_tuples(df), list(expected))


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory) -> str:
    """Build a staged dataset with valid rows on lines 1 to 8 and invalid rows from line 9 onward."""
    sample = SampleDataBuilder(tmp_path_factory.mktemp("staged"))
    sample.staged_database()
    line_numbers = [
        sample.staged("vehicles", id="01", brand=None, model="", price=None),
        sample.staged(
            "vehicles", id=2, body_style="suv", fuel_type=" gas", store_id="7.0"
        ),
        sample.staged(
            "vehicles", id="x", mileage=2**31, price="99999999.995", store_id=""
        ),
        sample.staged(
            "user_info", id=2, email="ÁDA@example.test", password=None, user_role="2"
        ),
        sample.staged(
            "user_info", id=3, email=" ada@example.test", first_name="🙂" * 51
        ),
        sample.staged(
            "vehicle_sales", id=" 2.5", buyer_id=9, price="-1.005", day="2025-02-30"
        ),
        sample.staged("addresses", id=2, zip_code="142"),
        sample.line("stores", [None]),
        sample.staged("vehicle_feat_map", feature_id="1e0"),
        sample.staged("vehicles"),
    ]
    assert line_numbers == list(range(9, 19))
    return sample.save()


def test_detects_nulls_in_required_columns(spark, staged):
    assert_rows(
        quality.check_not_null(spark, staged),
        ("vehicles", "not_null_brand", 9),
        ("vehicles", "not_null_price", 9),
        ("user_info", "not_null_password", 12),
    )


def test_detects_unique_constraint_violations(spark, staged):
    assert_rows(
        quality.check_unique(spark, staged),
        ("vehicles", "primary_key", 9, 5),
        ("vehicles", "primary_key", 18, 5),
        ("user_info", "unique_email", 12, 3),
        ("vehicle_sales", "unique_vehicle_id", 14, 8),
        ("vehicle_feat_map", "primary_key", 17, 7),
    )


def test_detects_foreign_key_violations(spark, staged):
    assert_rows(
        quality.check_foreign_keys(spark, staged),
        ("vehicles", "fk_vehicle_store", 10, "7.0"),
        ("vehicle_sales", "fk_tx_buyer", 14, "9"),
        ("addresses", "fk_address_zip", 15, "142"),
    )


def test_detects_invalid_enum_values(spark, staged):
    assert_rows(
        quality.check_enums(spark, staged),
        ("vehicles", "enum_body_style", 10, "suv", "SUV", False),
        ("vehicles", "enum_fuel_type", 10, " gas", None, True),
        ("user_info", "enum_user_role", 12, "2", None, True),
    )


def test_detects_type_and_length_violations(spark, staged):
    assert_rows(
        quality.check_type_bounds(spark, staged),
        ("vehicles", "type_vehicle_id", 11, 1),
        ("vehicles", "type_mileage", 11, 10),
        ("vehicles", "type_price", 11, 12),
        ("vehicles", "type_store_id", 11, 0),
        ("user_info", "length_first_name", 13, 51),
        ("vehicle_sales", "type_purchase_date", 14, 10),
    )


def test_quality_report_counts_violations_per_rule(spark, staged):
    report = {
        row[:2]: row[2:]
        for row in collect_tuples(quality.quality_report(spark, staged))
    }
    assert report.pop(("vehicles", "primary_key")) == (2, 9, 5)
    assert report.pop(("load_rows", "misshapen")) == (1, 16, 18)
    assert report.pop(("vehicle_sales", "chk_sale_price")) == (1, 14, 2)
    assert [violations for violations, _, _ in report.values()] == [1] * (
        3 + 3 + 3 + 2 + 6
    )


def test_staged_sales_are_cast_to_column_types(spark, staged):
    assert_rows(
        loads.load_staged_sales(spark, staged).drop("created_stamp"),
        (8, 1, 1, 1, 19000, date(2025, 5, 19), 0),
        (14, 3, 9, 1, Decimal("-1.01"), None, 1),
    )


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory) -> str:
    """Build three stores: store 1 sold 3 of 5 vehicles, store 2 sold 1 of 2, store 3 has no address."""
    sample = SampleDataBuilder(tmp_path_factory.mktemp("chain"))
    sample.head_office()
    sample.zip_code("00007", state_code="BB")
    sample.zip_code("99999")
    sample.address(2, zip_code="00007")
    sample.address(3, street_name=" ÉLM st", apartment_no="")
    sample.user(
        2, "Manager", address_id=3, phone="555-0100 12", email="Zoé@example.test"
    )
    sample.user(3, address_id=3, store_id=1, first_name="Bo")
    sample.user(4, address_id=1, phone="(555) 010012")
    sample.user(5, address_id=1, phone="000-000-0000")
    sample.store(2, address_id=2, manager_id=2)
    sample.store(3, address_id=404, manager_id=2)

    listing_kwargs = {"created_stamp": datetime(2025, 4, 1, 23, tzinfo=UTC)}
    for vehicle_id, brand in enumerate(["Avro", " AVRO", "Zeta"], start=1):
        sample.vehicle(vehicle_id, brand=brand, **listing_kwargs)
    sample.vehicle(4, **listing_kwargs)
    sample.vehicle(5, "41234.5", brand="Renno", created_stamp=None)
    sample.vehicle(6, store_id=2, fuel_type="EV", mpg=99)
    sample.vehicle(7, "14999.99", brand="Wren", store_id=2)
    sample.sale(1, date(2025, 4, 9), "19000", buyer_id=3)
    sample.sale(2, date(2025, 4, 2), "21000.50", buyer_id=3)
    sample.sale(3, date(2025, 5, 3), "18000", buyer_id=404)
    sample.sale(6, date(2025, 4, 9), "1000", buyer_id=3)
    sample.sale(404, buyer_id=404)
    for feature_id, name in enumerate(["roof rails", "Éco", "Fog lamps"], start=1):
        sample.feature(feature_id, name, [4])
    sample.link(404, 4)

    for email in ("ZOE@example.test", " zoé@example.test", None):
        sample.request("login", None, login_email=email)
    for route, actor_id in [
        ("me", 404),
        ("admin_list", 2),
        ("admin_add", 1),
        ("Admin_add", 2),
    ]:
        sample.request(route, actor_id)
    sample.deliver_again("api_requests")
    return sample.save()


def test_counts_orphan_rows_in_stored_tables(spark, chain):
    result_df = quality.check_stored_references(spark, chain)
    assert collect_by_key(
        result_df, "rule_name", "rows_checked", "orphan_rows", "missing_keys"
    ) == {
        "fk_address_zip": (3, 0, 0),
        "fk_user_address": (4, 0, 0),
        "fk_user_store": (1, 0, 0),
        "fk_store_address": (3, 1, 1),
        "fk_store_manager": (3, 0, 0),
        "fk_vehicle_store": (7, 0, 0),
        "fk_vfm_feature": (4, 1, 1),
        "fk_vfm_vehicle": (4, 0, 0),
        "fk_tx_buyer": (5, 2, 1),
        "fk_tx_vehicle": (5, 1, 1),
    }


def test_detects_business_rule_violations(spark, chain):
    assert_rows(
        quality.check_conventions(spark, chain),
        ("vehicles", "mpg_of_electric_car", "6"),
        ("user_info", "staff_without_store", "2"),
        ("user_info", "buyer_with_store", "3"),
        ("stores", "manager_without_role", "1"),
        ("vehicle_sales", "sold_before_listed", "4"),
    )


def test_login_lookup_ignores_case_and_accents_but_not_whitespace(spark, chain):
    assert_rows(
        users.resolve_users(spark, chain),
        (10, "ZOE@example.test", 2, "Ada Moss", "Manager"),
        (20, " zoé@example.test", None, None, None),
        (30, None, None, None, None),
    )


def test_access_status_depends_on_route_and_role(spark, chain):
    statuses = collect_by_key(users.audit_access(spark, chain), "seq", "status")
    denied = {40: "unauthenticated", 50: "forbidden"}
    assert statuses == dict.fromkeys((10, 20, 30, 60, 70), "allowed") | denied


def test_households_link_transitively_by_address_and_phone_ignoring_placeholders(
    spark, chain
):
    households_df = users.user_households(spark, chain)
    assert_rows(households_df, (1, 1, 1), (2, 2, 3), (3, 2, 3), (4, 2, 3), (5, 5, 1))


def test_detects_duplicate_addresses_and_listings(spark, chain):
    assert_rows(users.duplicate_addresses(spark, chain), (3, 1, 2))
    assert_rows(
        stock.duplicate_listings(spark, chain), (2, 1, 3, False), (4, 1, 3, True)
    )


def test_exports_format_display_strings(spark, chain):
    report_df = exports.transaction_report(spark, chain)
    assert collect_by_key(
        report_df, "list_position", "date_text", "vehicle_text", "price_text"
    ) == {
        1: ("4/9/2025", "Avro Lark 2020", "$1,000.00"),
        2: ("4/9/2025", "Avro Lark 2020", "$19,000.00"),
        3: ("4/2/2025", " AVRO Lark 2020", "$21,000.50"),
    }
    assert_rows(
        exports.admin_listing_report(spark, chain),
        (4, "Avro Lark", 2020, "$20,000.00", "SUV · gas", "Store 1"),
        (5, "Renno Lark", 2020, "$41,234.50", "SUV · gas", "Store 1"),
        (7, "Wren Lark", 2020, "$14,999.99", "SUV · gas", "Store 2"),
    )
    assert_rows(
        exports.store_zip_labels(spark, chain),
        ("00007", "00007 — Lowtown, BB", 1),
        ("00142", "00142 — Lowtown, AA", 2),
    )


def test_performance_report_includes_only_months_with_over_thirty_sales(spark, sample):
    sample.sold_vehicles(31, date(2024, 12, 31))
    sample.sold_vehicles(30, date(2025, 1, 1))
    assert_rows(
        exports.performance_report(spark, sample.save()),
        (1, "Store 1", "1 Elm St  Lowtown AA 00142", "Ada Moss", "December 2024", 31),
    )


def test_scorecard_aggregates_metrics_per_store(spark, chain):
    assert_rows(
        sales.store_scorecard(spark, chain),
        (
            1,
            "Store 1",
            5,
            3,
            2,
            Decimal("61234.5"),
            Decimal("58000.5"),
            Decimal("1999.5"),
            2,
            0.6,
        ),
        (2, "Store 2", 2, 1, 1, Decimal("14999.99"), 1000, 19000, 1, 0.5),
        (3, "Store 3", 0, 0, 0, 0, 0, 0, 0, None),
    )


def test_rollup_separates_same_named_cities_by_state(spark, chain):
    store_1_totals = (3, Decimal("58000.5"), 2)
    store_2_totals = (1, 1000, 1)
    assert_rows(
        sales.sales_rollup(spark, chain),
        ("store", 2025, "AA", "Lowtown", 1, *store_1_totals),
        ("city", 2025, "AA", "Lowtown", None, *store_1_totals),
        ("state", 2025, "AA", None, None, *store_1_totals),
        ("store", 2025, "BB", "Lowtown", 2, *store_2_totals),
        ("city", 2025, "BB", "Lowtown", None, *store_2_totals),
        ("state", 2025, "BB", None, None, *store_2_totals),
        ("chain", 2025, None, None, None, 4, Decimal("59000.5"), 2),
    )


def test_sales_trend_fills_missing_months_and_ranks_ties_equally(spark, chain):
    trend = {
        row[:2]: row[2:]
        for row in collect_tuples(sales.store_sales_trend(spark, chain))
    }
    assert len(trend) == 3 * 24 and trend[1, date(2023, 6, 1)] == (0, None, None, 1)
    april, may = (
        [trend[store, date(2025, month, 1)] for store in (1, 2, 3)] for month in (4, 5)
    )
    assert april == [(2, 2, 2, 1), (1, 1, 1, 2), (0, 0, 0, 3)]
    assert may == [(1, -1, 1, 1), (0, -1, 0, 2), (0, 0, 0, 2)]


def test_top_models_group_by_normalized_name(spark, chain):
    assert_rows(
        sales.top_models_per_store(spark, chain),
        (1, 1, "avro", "lark", 2, Decimal("40000.5"), 1),
        (1, 2, "zeta", "lark", 1, 18000, 0),
        (2, 1, "avro", "lark", 1, 1000, 0),
    )


def test_receipts_are_ordered_by_date_then_id(spark, chain):
    receipts_df = sales.buyer_receipts(spark, chain)
    assert collect_by_key(
        receipts_df, "trans_id", "receipt_no", "total_so_far", "days_since_previous"
    ) == {
        2: (1, Decimal("21000.5"), None),
        1: (2, Decimal("40000.5"), 7),
        4: (3, Decimal("41000.5"), 0),
    }


def test_inventory_history_never_records_sale_before_listing_date(spark, chain):
    history = {
        row[:2]: row[2:]
        for row in collect_tuples(stock.inventory_history(spark, chain))
    }
    assert len(history) == 3 * 720 and history[1, date(2023, 6, 1)] == (
        0,
        0,
        1,
        Decimal("41234.5"),
    )
    assert history[1, date(2025, 4, 1)] == (4, 0, 5, Decimal("121234.5"))
    assert history[1, date(2025, 4, 2)] == (0, 1, 4, Decimal("101234.5"))
    assert history[2, date(2025, 4, 9)] == (0, 0, 0, 0)
    assert history[2, date(2025, 5, 1)] == (2, 1, 1, Decimal("14999.99"))


def test_each_facet_ignores_only_its_own_filter(spark, chain):
    assert_rows(
        stock.search_facets(spark, chain),
        ("price", "40000", 1),
        ("zip_code", "00007", 1),
    )


def test_feature_lists_are_alphabetical(spark, chain):
    features_df = stock.vehicle_feature_lists(spark, chain)
    assert_rows(
        features_df, (4, 3, "Éco, Fog lamps, roof rails"), (5, 0, ""), (7, 0, "")
    )

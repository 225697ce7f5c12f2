"""Edge cases for the sales and stock analyses, using small hand-verifiable datasets."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pytest

from forecourt.plans import sales, stock, users
from tests.sample import BASE_TIMESTAMP, TODAY
from tests.support import assert_same_rows, collect_by_key, collect_tuples, values


def make_listing_timestamp(days_ago: int) -> datetime:
    """Return a 23:00 UTC timestamp, which falls on the next day in the test session's time zone."""
    return datetime(2025, 5, 20, 23, tzinfo=UTC) - timedelta(days=days_ago)


def test_streak_spans_year_boundary_and_breaks_at_thirty_sales(spark, sample):
    for year, month, count in (
        (2024, 12, 31),
        (2025, 1, 40),
        (2025, 2, 30),
        (2025, 3, 31),
    ):
        sample.sold_vehicles(count, date(year, month, 15))
    assert_same_rows(
        collect_tuples(
            sales.high_performing_streaks(spark, sample.save()).drop("store_id")
        ),
        [
            (date(2024, 12, 1), date(2025, 1, 1), 2, 71),
            (date(2025, 3, 1), date(2025, 3, 1), 1, 31),
        ],
    )


def test_age_band_upper_bounds_are_inclusive(spark, sample):
    for vehicle_id, days in enumerate((-3, 30, 31, 90, 91, 365, 366)):
        sample.vehicle(vehicle_id, created_stamp=make_listing_timestamp(days))
    sample.vehicle(9, created_stamp=None)
    aging_df = stock.inventory_aging(spark, sample.save())
    assert collect_by_key(aging_df, "age_band", "vehicle_count", "oldest_days") == {
        "0-30": (2, 30),
        "31-90": (2, 90),
        "91-365": (2, 365),
        "366+": (1, 366),
        "unknown": (1, None),
    }


def test_time_to_sell_counts_unsold_vehicles_while_listed(spark, sample):
    for vehicle_id, days_listed in enumerate((20, 20, 20, 3)):
        sample.vehicle(vehicle_id, created_stamp=make_listing_timestamp(days_listed))
    sample.sale(0, TODAY - timedelta(days=14))
    sample.sale(1, TODAY - timedelta(days=13))
    sample.sale(2, TODAY + timedelta(days=1))
    curve_df = stock.time_to_sell(spark, sample.save())
    assert collect_by_key(
        curve_df, "week_no", "on_offer", "cars_sold", "share_unsold"
    ) == {
        1: (4, 1, 0.75),
        2: (2, 1, 0.375),
        3: (1, 0, 0.375),
    }


def test_time_to_sell_carries_unsold_share_through_weeks_without_sales(spark, sample):
    for vehicle_id in (1, 2):
        sample.vehicle(vehicle_id, created_stamp=make_listing_timestamp(30))
    sample.sale(1, TODAY - timedelta(days=20))
    curve = collect_by_key(
        stock.time_to_sell(spark, sample.save()), "week_no", "on_offer", "share_unsold"
    )
    assert curve == {1: (2, 1), 2: (2, 0.5), 3: (1, 0.5), 4: (1, 0.5), 5: (1, 0.5)}


def test_price_outliers_are_strictly_above_twice_or_below_half_the_lower_median(
    spark, sample
):
    for vehicle_id, price in enumerate(("49.99", "50", "100", "150", "200", "200.01")):
        sample.vehicle(vehicle_id, price)
    for vehicle_id, price in enumerate(("1", "100", "100", "9000"), start=10):
        sample.vehicle(vehicle_id, price, model="Too few")
    outliers_df = stock.price_outliers(spark, sample.save())
    expected = {0: (100, "low"), 5: (100, "high")}
    assert (
        collect_by_key(outliers_df, "vehicle_id", "median_price", "verdict") == expected
    )


def test_feature_bundle_with_exactly_two_percent_support_is_included(spark, sample):
    for vehicle_id in range(350):
        sample.vehicle(vehicle_id)
    sample.feature(2, "everywhere", range(350))
    sample.feature(10, "on seven", range(7))
    sample.feature(11, "on six", range(6))
    assert collect_tuples(stock.feature_bundles(spark, sample.save())) == [
        ("2,10", 2, 7, 0.02)
    ]


@pytest.mark.parametrize(
    ("wanted", "found"),
    [
        (["FOG LAMPS"], [1, 2]),
        (["fog lamps", "eco"], [2]),
        (["eco", "fog"], []),
        ([], [1, 2, 3]),
    ],
)
def test_feature_search_requires_all_requested_features(spark, sample, wanted, found):
    for vehicle_id in (1, 2, 3):
        sample.vehicle(vehicle_id)
    sample.feature(1, "fog lamps", [1, 2])
    sample.feature(2, "Éco", [2])
    matches_df = stock.search_by_features(spark, sample.save(), wanted)
    assert sorted(values(matches_df, "vehicle_id")) == found


def test_search_to_purchase_uses_thirty_day_attribution_window(spark, sample):
    sample.sold_vehicles(1, BASE_TIMESTAMP.date())
    seqs = [
        sample.request(
            "vehicles", received_at=BASE_TIMESTAMP - timedelta(days=days), criteria=None
        )
        for days in (31, 30, 0, -1)
    ]
    assert collect_tuples(users.search_to_purchase(spark, sample.save())) == [
        (1, 1, 2, seqs[2], None)
    ]

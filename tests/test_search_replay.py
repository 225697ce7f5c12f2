"""Test that search replay matches filtering the inventory separately for each search."""

from __future__ import annotations

from decimal import Decimal
from random import Random

from pyspark.sql.functions import coalesce, lit

from forecourt import open_tables
from forecourt.operators.catalogue import VehicleSearch
from forecourt.plans import users
from tests.support import collect_by_key


def test_replay_handles_boundary_values_for_any_price_range_size(spark, sample):
    rng = Random(4)
    cents = [rng.randint(-(10**digits) // 9, 10**digits - 1) for digits in range(1, 11)]
    cents = [base - rng.choice([0, 1, 99, 5000]) for base in cents * 20]
    cents += [0, 100, 5000, 250_000, 25_000_000, 10**9, 10**10 - 1, 1 - 10**10]
    prices = [Decimal(amount) / 100 for amount in cents]
    for vehicle_id, price in enumerate(prices):
        sample.vehicle(vehicle_id, price)

    expected = {}
    for _ in range(600):
        offsets = [
            Decimal(offset) for offset in ("0", "0", "0.01", "-0.01", "0.001", "-0.004")
        ]
        low, high = (rng.choice(prices) + rng.choice(offsets) for _ in range(2))
        matches = [
            p for p in prices if (low == 0 or p >= low) and (high == 0 or p <= high)
        ]
        seq = sample.request(
            "vehicles", criteria={"min_price": str(low), "max_price": str(high)}
        )
        expected[seq] = (len(matches), min(matches, default=None))

    replayed = users.replay_searches(spark, sample.save())
    assert collect_by_key(replayed, "seq", "match_count", "lowest_price") == expected


def test_bounds_are_not_rounded_in_replay_or_live_search(spark, sample):
    sample.vehicle(1, "20000", model_year=2020)
    should_match = {
        ("max_price", "19999." + "9" * 60): False,
        ("min_price", "20000.0000000000001"): False,
        ("min_price", " +0.2E5"): True,
        ("max_price", "2000000e-2"): True,
        ("max_price", "1e-400"): False,
        ("max_price", "-1e-" + "9" * 30): False,
        ("min_price", "-1e400"): True,
        ("min_price", "1e" + "9" * 30): False,
        ("max_price", "0.00e7"): True,
        ("year_to", "2019.99999999999999999"): False,
        ("year_from", "2020.00000000000000001"): False,
        ("year_from", "2020."): True,
    }
    expected = {
        sample.request("vehicles", criteria=dict([c])): n
        for c, n in should_match.items()
    }
    assert (
        collect_by_key(
            users.replay_searches(spark, sample.save()), "seq", "match_count"
        )
        == expected
    )

    filters = [
        VehicleSearch(**dict([bound])).conditions().values() for bound in should_match
    ]
    match_exprs = [coalesce(*conditions, lit(True)) for conditions in filters]
    live_matches = (
        open_tables(spark, sample.save()).vehicles.select(match_exprs).first()
    )
    assert list(live_matches) == list(should_match.values())

"""Test that sketch-based estimates match exact results within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from forecourt.operators.estimates import PRICE_QUANTILES
from forecourt.plans import sales, stock, users
from forecourt.plans.shared_sql import SOLD, UNSOLD, trim, utc_date
from tests.support import get_data_dir, run_sql, collect_tuples


@pytest.fixture(params=["sf0.1", "odd"])
def source(request, odd_source) -> str:
    return odd_source if request.param == "odd" else get_data_dir(request.param)


def collect_by_composite_key(rows, num_key_columns: int) -> dict:
    return {
        row[:num_key_columns]: row[num_key_columns:] for row in collect_tuples(rows)
    }


def near(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_buyers(spark, source):
    exact_sql = f"""
        WITH {SOLD}
        SELECT store_id, coalesce(label, 'all'), count(*), count(DISTINCT buyer_id)
        FROM (SELECT *, year(purchase_date) || '-Q' || quarter(purchase_date) AS label FROM sold)
        GROUP BY store_id, ROLLUP (label)"""
    exact_counts = collect_by_composite_key(run_sql(exact_sql, source), 2)
    expected = {
        key: (cars_sold, near(buyer_count))
        for key, (cars_sold, buyer_count) in exact_counts.items()
    }
    assert (
        collect_by_composite_key(sales.approx_distinct_buyers(spark, source), 2)
        == expected
    )


def test_active_users(spark, source):
    exact_sql = f"""
        WITH seen AS (
            SELECT DISTINCT actor_id, {utc_date("received_at")} AS seen_on
            FROM api_requests WHERE actor_id IS NOT NULL)
        SELECT ending, count(DISTINCT actor_id) FILTER (seen_on = ending),
               count(DISTINCT actor_id) FILTER (seen_on > ending - 7), count(DISTINCT actor_id)
        FROM (SELECT DISTINCT seen_on AS ending FROM seen)
        JOIN seen ON seen_on BETWEEN ending - 29 AND ending GROUP BY ending"""
    exact_counts = collect_by_composite_key(run_sql(exact_sql, source), 1)
    expected = {day: tuple(map(near, counts)) for day, counts in exact_counts.items()}
    assert (
        collect_by_composite_key(users.approx_active_users(spark, source), 1)
        == expected
    )


def test_price_quantiles(spark, source):
    exact_sql = f"WITH {UNSOLD} SELECT body_style, fuel_type, list(price) FROM unsold GROUP BY ALL"
    prices_by_group = collect_by_composite_key(run_sql(exact_sql, source), 2)
    estimates = collect_by_composite_key(stock.approx_price_quantiles(spark, source), 2)
    assert estimates.keys() == prices_by_group.keys()
    for group, (count, *quantiles) in estimates.items():
        prices = sorted(*prices_by_group[group])
        assert count == len(prices) and set(quantiles) <= set(prices)
        for probability, price in zip(PRICE_QUANTILES.values(), quantiles, strict=True):
            assert bisect_right(prices, price) >= math.floor(
                (probability - 0.005) * count
            )
            assert bisect_left(prices, price) < math.ceil((probability + 0.005) * count)


def test_top_search_terms(spark, source):
    exact_sql = f"""
        SELECT lower({trim("criteria.search_text")}) AS term, count(DISTINCT seq)
        FROM api_requests WHERE route = 'vehicles' AND term <> '' GROUP BY term"""
    exact_counts = dict(collect_tuples(run_sql(exact_sql, source)))
    search_count = sum(exact_counts.values())
    estimates = collect_tuples(users.approx_top_search_terms(spark, source))
    assert {row[0] for row in estimates} >= {
        t for t, n in exact_counts.items() if n >= 0.005 * search_count
    }
    for term, estimate, total in estimates:
        assert total == search_count and exact_counts[term] >= 0.004 * search_count
        assert abs(estimate - exact_counts[term]) <= math.ceil(0.001 * search_count)

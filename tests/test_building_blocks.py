"""Test the generic distributed operators against brute-force implementations."""

from __future__ import annotations

import math
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, pmod, spark_partition_id, zeroifnull

from forecourt.operators import graphs, joins, neighbours, ordering
from forecourt.operators.search_replay import match_title_substrings
from forecourt.session import settings
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    collect_by_key,
    collect_tuples,
    values,
)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


def create_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


def test_global_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(5000).withColumn("kind", pmod(F.hash("id"), lit(3)))
    numbered_df = ordering.with_global_row_number(df, [desc("kind"), "id"])
    expected = sorted(collect_tuples(df), key=lambda row: (-row[1], row[0]))
    assert collect_tuples(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(expected, start=1)
    ]
    assert numbered_df.rdd.getNumPartitions() > 1


def test_running_aggregates_match_window_functions_and_split_skewed_key(
    spark, as_if_large
):
    key = expr("CASE WHEN id < 3000 THEN 7 WHEN id < 4500 THEN NULL ELSE id DIV 9 END")
    amount = expr("nullif(pmod(hash(id), 50), 0)")
    df = spark.range(6000).withColumns({"key": key, "amount": amount})
    aggregates = {
        "total": ordering.total("amount"),
        "highest": ordering.running_max("amount"),
        "lowest": ordering.running_min("amount"),
    }
    result_df = ordering.with_preceding_aggregates(
        df, ["key"], [desc("id")], aggregates
    )

    window = Window.partitionBy("key").orderBy(desc("id"))
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    total, highest, lowest = (
        agg_func("amount").over(window) for agg_func in (F.sum, F.max, F.min)
    )
    assert_same_rows(
        collect_tuples(result_df),
        collect_tuples(df.select("*", zeroifnull(total), highest, lowest)),
    )
    assert max(values(result_df.groupBy(spark_partition_id()).count(), "count")) < 1500


def test_connected_components_handles_long_chains_stars_and_self_loops(spark):
    rng = Random(3)
    shuffled_nodes = rng.sample(range(1000, 3000), 2000)
    components = [list(range(500)), shuffled_nodes, [2**62, -5]]
    edges = [edge for chain in components for edge in zip(chain, chain[1:])]
    components.append(list(range(5000, 5800)))
    edges += [(5799, node) for node in components[-1]] + [(9999, 9999), edges[0]]

    components_df = graphs.connected_components(create_df(spark, edges, "a", "b"))
    expected = {
        node: (min(component), len(component))
        for component in components
        for node in component
    }
    assert collect_by_key(components_df, "node", "group_id", "group_size") == expected


def test_reachable_nodes_follows_directed_edges_through_long_chains_and_cycles(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (300, 250),
        (400, 401),
        (401, None),
    ]
    seeds_df = create_df(spark, [(9,), (777,)], "node")
    reachable_df = graphs.reachable_nodes(
        create_df(spark, edges, "src", "dst"), seeds_df
    )
    assert sorted(values(reachable_df, "node")) == [*range(9, 301), 777]


def test_search_terms_match_any_title_substring(spark):
    titles = ["avro lark", "aaaa", "élan 100%", "🚙 go", " "]
    terms = ["a", "aa", "aaaaa", "o l", "lark", "avro lark", "%", "é", "e", "🚙 ", "k "]
    matches_df = match_title_substrings(
        create_df(spark, zip(terms), "text"), create_df(spark, zip(titles), "title")
    )
    expected = [(term, title) for term in terms for title in titles if term in title]
    assert_same_rows(collect_tuples(matches_df.select("text", "title")), expected)


def test_nearest_neighbours_are_exact_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 400)
    rng = Random(5)
    points = [
        (int(rng.lognormvariate(9, 2)), rng.randint(0, 90000), rng.randint(2018, 2021))
        for _ in range(400)
    ]
    points += [(20000, 500, 2020)] * 200 + [(-7, 2**31 - 1, 0)]
    rows = [(vehicle_id, "van", *point) for vehicle_id, point in enumerate(points)]
    vehicles_df = create_df(
        spark, rows, "vehicle_id", "body_style", *neighbours.FEATURE_SCALES
    )

    scaled = [(price / 2000, mileage / 10000, year) for price, mileage, year in points]
    expected = []
    for vehicle_id, point in enumerate(scaled):
        distances = sorted(
            (math.dist(point, other), i)
            for i, other in enumerate(scaled)
            if i != vehicle_id
        )
        expected += [
            (vehicle_id, rank, i, distance)
            for rank, (distance, i) in enumerate(distances[:5], start=1)
        ]
    assert_same_rows(collect_tuples(neighbours.similar_vehicles(vehicles_df)), expected)

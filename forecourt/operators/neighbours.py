"""Exact k-nearest-neighbour search for similar vehicles, without an all-pairs comparison.

Each vehicle is a point with price, mileage and model year as its axes. Only vehicles with the same
body style are compared. The search uses a packed R-tree with one DataFrame per level:

1. Vehicles with identical coordinates are limited to the number that could be returned as
   neighbours.
2. Points are sorted along a space-filling curve and split into small leaves. Consecutive leaves are
   grouped into the nodes of the next level, and so on. Each node stores its bounding box.
3. A vehicle's own leaf gives a search radius guaranteed to contain its neighbours. That radius is
   far too large at discontinuities in the curve, so a second curve gives another radius and the
   smaller one is used.
4. The search descends the tree, one join per level, visiting only bounding boxes within the radius.

Leaves hold equal numbers of points, so each query visits about eight, regardless of local density.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    shiftleft,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zeroifnull,
)

from forecourt.operators.joins import broadcast_if_few, join_group_aggregates
from forecourt.operators.ordering import top_per_group, with_global_row_number
from forecourt.workspace import checkpoint, run_concurrently, get_shuffle_partitions

DEFAULT_NEIGHBOUR_COUNT = 5
# The difference in each feature that corresponds to a distance of 1.
FEATURE_SCALES = {"price": 2000, "mileage": 10000, "model_year": 1}

# Minimum points in a leaf per requested neighbour, and maximum children per node.
_LEAF_FACTOR = 3
_FAN_OUT = 8
_NODE_KEY = ["body_style", "node"]

# Added to the search radius to cover floating-point error.
_DISTANCE_TOLERANCE = 1e-6
# Each curve is (leading sort axes, interleaved axes, offset of the interleaved axes). The offset
# keeps the discontinuities of the two curves from coinciding.
_CURVES = (
    (["model_year"], ["price", "mileage"], 0.0),
    ([], ["mileage", "model_year", "price"], 2**10 / 3),
)
# Coordinates are clamped to this many units when computing a position on a curve.
_CURVE_EXTENT = 2**12


def similar_vehicles(
    vehicles: DataFrame, count: int = DEFAULT_NEIGHBOUR_COUNT
) -> DataFrame:
    """Rank each vehicle's `count` nearest neighbours within its body style by distance, then id."""
    features = [
        (col(name).cast("double") / scale).alias(name)
        for name, scale in FEATURE_SCALES.items()
    ]
    points = vehicles.select(
        "vehicle_id", "body_style", struct(*features).alias("point")
    )
    capped_points = top_per_group(
        points, ["body_style", "point"], ["vehicle_id"], count + 1, "copy"
    )
    capped_points = checkpoint(capped_points)
    leaf_builders = [
        partial(_build_leaves, capped_points, _z_order_sort_keys(*curve), count)
        for curve in _CURVES
    ]
    leaves, secondary_leaves = run_concurrently(vehicles.sparkSession, leaf_builders)
    queries = (
        _with_search_radius(leaves.unionByName(secondary_leaves), count)
        .repartition(get_shuffle_partitions(vehicles), "vehicle_id")
        .groupBy(*points.columns)
        .agg(F.min("radius").alias("radius"))
    )
    pairs = _pairs_within_radius(_find_candidate_leaves(queries, leaves))
    pairs = pairs.unionByName(_pairs_for_duplicate_points(points, capped_points, count))
    sort_keys = ["pair_distance", "similar_vehicle_id"]
    return top_per_group(pairs, ["vehicle_id"], sort_keys, count, "match_rank").select(
        "vehicle_id", "match_rank", "similar_vehicle_id", "pair_distance"
    )


def _euclidean_norm(deltas: list[Column]) -> Column:
    return sqrt(sum(delta * delta for delta in deltas))


def _distance_to(other: Column) -> Column:
    return _euclidean_norm(
        [col("point")[axis] - other[axis] for axis in FEATURE_SCALES]
    )


def _distance_to_box() -> Column:
    point, low, high = map(col, ("point", "low", "high"))
    deltas = [
        greatest(low[a] - point[a], point[a] - high[a], lit(0)) for a in FEATURE_SCALES
    ]
    return _euclidean_norm(deltas)


def _z_order_sort_keys(
    leading: list[str], interleaved: list[str], offset: float
) -> list[Column]:
    """Return sort keys: the `leading` axes, then the Z-order value of the `interleaved` axes."""
    point, stride = col("point"), len(interleaved)
    bit_width = 63 // stride

    def spread_bits(axis: str) -> Column:
        quantized = floor((point[axis] + offset) * (2**bit_width / _CURVE_EXTENT))
        bits = least(greatest(quantized, lit(0)), lit(2**bit_width - 1))
        for run in (16, 8, 4, 2, 1):
            mask = sum(
                1 << (bit // run * run * stride + bit % run) for bit in range(bit_width)
            )
            bits = bits.bitwiseOR(shiftleft(bits, run * (stride - 1))).bitwiseAND(mask)
        return bits

    z_value = sum(
        shiftleft(spread_bits(axis), n) for n, axis in enumerate(reversed(interleaved))
    )
    return [*(point[axis] for axis in leading), z_value]


def _build_nodes(entries: DataFrame, low: str, high: str) -> DataFrame:
    """Group `entries` into nodes, each with its list of entries and their bounding box."""
    return entries.groupBy(*_NODE_KEY).agg(
        collect_list("entry").alias("entries"),
        struct(*[F.min(col(low)[axis]).alias(axis) for axis in FEATURE_SCALES]).alias(
            "low"
        ),
        struct(*[F.max(col(high)[axis]).alias(axis) for axis in FEATURE_SCALES]).alias(
            "high"
        ),
    )


def _build_leaves(points: DataFrame, curve: list[Column], count: int) -> DataFrame:
    """Split each body style's points along `curve` into evenly sized leaves, numbered from 0."""
    with_curve = points.withColumn("curve", struct(*curve))
    numbered = with_global_row_number(
        with_curve, ["body_style", "curve", "vehicle_id"], "place"
    )
    style_stats = numbered.groupBy("body_style").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    num_leaves = greatest(floor(col("n") / (_LEAF_FACTOR * count + 1)), lit(1))
    entries = join_group_aggregates(numbered, style_stats, ["body_style"]).withColumns(
        {
            "node": floor((col("place") - col("first")) / col("n") * num_leaves),
            "entry": struct("vehicle_id", "point"),
        }
    )
    return checkpoint(
        _build_nodes(
            entries.repartition(get_shuffle_partitions(points), *_NODE_KEY),
            "point",
            "point",
        )
    )


def _with_search_radius(leaves: DataFrame, count: int) -> DataFrame:
    """Return each point with a `radius` covering `count` neighbours (infinite if fewer exist)."""
    distances = sort_array(transform("entries.point", _distance_to))
    radius = coalesce(get(distances, count) + _DISTANCE_TOLERANCE, lit(float("inf")))
    points = leaves.select("body_style", "entries", inline("entries"))
    return points.select("vehicle_id", "body_style", "point", radius.alias("radius"))


def _find_candidate_leaves(queries: DataFrame, leaves: DataFrame) -> DataFrame:
    """Join each query point to the `entries` of every leaf within its search radius."""
    max_node_id, num_points = leaves.agg(
        F.max("node"), zeroifnull(F.sum(size("entries")))
    ).first()
    levels = [leaves]
    while max_node_id:
        max_node_id //= _FAN_OUT
        children = levels[-1].withColumn("entry", struct("node", "low", "high"))
        parents = children.withColumn("node", floor(col("node") / _FAN_OUT))
        levels.append(checkpoint(_build_nodes(parents, "low", "high")))

    query_columns = queries.columns
    queries = queries.withColumn("node", lit(0))
    for height, level in reversed(list(enumerate(levels))):
        # Every query joins to the same few upper nodes, so broadcast them to avoid skew.
        num_entries = levels[height - 1].count() if height else num_points
        nodes = broadcast_if_few(level.select(*_NODE_KEY, "entries"), num_entries)
        queries = queries.join(nodes, _NODE_KEY)
        if height:
            boxes = queries.select(*query_columns, inline("entries"))
            queries = boxes.where(_distance_to_box() <= col("radius")).select(
                *query_columns, "node"
            )
    return queries


def _pairs_within_radius(candidate_leaves: DataFrame) -> DataFrame:
    other = col("other")
    return (
        candidate_leaves.withColumn("other", explode("entries"))
        .withColumn("pair_distance", _distance_to(other["point"]))
        .where(col("pair_distance") <= col("radius"))
        .where(col("vehicle_id") != other["vehicle_id"])
        .select(
            "vehicle_id",
            other["vehicle_id"].alias("similar_vehicle_id"),
            "pair_distance",
        )
    )


def _pairs_for_duplicate_points(
    points: DataFrame, capped_points: DataFrame, count: int
) -> DataFrame:
    """Pair each vehicle excluded from `capped_points` with the `count` lowest ids at its point."""
    duplicate_groups = (
        capped_points.groupBy("body_style", "point")
        .agg(sort_array(collect_list("vehicle_id")).alias("first_ids"))
        .where(size("first_ids") > count)
    )
    return (
        join_group_aggregates(points, duplicate_groups, ["body_style", "point"])
        .where(~array_contains("first_ids", col("vehicle_id")))
        .select(
            "vehicle_id",
            explode(F.slice("first_ids", 1, count)).alias("similar_vehicle_id"),
            lit(0.0).alias("pair_distance"),
        )
    )

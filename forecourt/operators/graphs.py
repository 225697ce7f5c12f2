"""Graph traversal to any depth, in a number of iterations logarithmic in the depth."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from forecourt.operators.joins import broadcast_if_small, join_group_aggregates
from forecourt.workspace import checkpoint, materialize

# Number of pointers a node follows towards its representative in one contraction step.
_HOPS_PER_STEP = 4


def reachable_nodes(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the `seeds` and every `node` reachable from them along `edges` (`src`, `dst`).

    Either every node has out-degree at most 1 or every node has in-degree at most 1, as with a
    store and its manager's store. Cycles are allowed. Each iteration self-joins the edges, doubling
    the path length without adding paths. A reached node is stored as an edge with a null `src`.
    """
    seed_edges = seeds.select(lit(None).alias("src"), col("node").alias("dst"))
    paths = materialize(edges.dropna().unionByName(seed_edges).distinct())
    is_reached = col("src").isNull()
    while True:
        edges = paths.select("src", "dst")
        extended_paths = edges.toDF("src", "via").join(edges.toDF("via", "dst"), "via")
        paths = materialize(
            extended_paths.select("src", "dst", lit(True).alias("is_new"))
            .unionByName(edges.where(is_reached).withColumn("is_new", lit(False)))
            .groupBy("src", "dst")
            .agg(bool_and("is_new").alias("is_new"))
        )
        if paths.where(is_reached & col("is_new")).isEmpty():
            return paths.where(is_reached).select(col("dst").alias("node"))


def group_by_shared_tokens(node_tokens: DataFrame) -> DataFrame:
    """Group nodes that are transitively connected by shared tokens, given (`node`, `token`) rows.

    Returns the output of `connected_components`; nodes that share no token are omitted. Each node
    is linked to the lowest node with the same token, which avoids generating all pairs.
    """
    hubs = (
        node_tokens.groupBy("token")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .where(col("token").isNotNull() & (col("hub") < col("last")))
    )
    with_hub = join_group_aggregates(node_tokens, hubs, ["token"])
    return connected_components(
        with_hub.select(col("hub").alias("a"), col("node").alias("b"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` (`a`, `b`) with its `group_id` (lowest node) and `group_size`.

    The graph is contracted until no edges remain (Boegeholz, Brand and Todor, "In-database
    connected component analysis", 2020). In each step, every node points to the neighbour with the
    lowest hash and merges with the node these pointers lead to. Rehashing at each step shrinks the
    graph by a constant factor, regardless of its topology and node numbering.
    """
    mappings: list[DataFrame] = []
    is_not_self_loop = col("a") != col("b")
    edges = materialize(edges.where(is_not_self_loop))
    while not edges.isEmpty():
        mapping = materialize(_choose_representatives(edges, step=len(mappings)))
        mappings.append(mapping)
        edges = _map_to_representatives(
            _map_to_representatives(edges, "a", mapping), "b", mapping
        )
        edges = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        edges = materialize(edges.where(is_not_self_loop).distinct())

    roots = mappings[-1] if mappings else edges.toDF("node", "leader")
    for later, earlier in itertools.pairwise(reversed(mappings)):
        roots = _map_to_representatives(
            earlier, "leader", broadcast_if_small(roots, bounded_by=later)
        )
    roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return join_group_aggregates(roots, components, ["leader"]).drop("leader")


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each `node` in `edges` to the representative (`leader`) it merges with in this step."""
    salt = lit(step)
    min_hash_node = when(xxhash64("a", salt) < xxhash64("b", salt), col("a"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        min_hash_node.otherwise(col("b")).alias("leader"),
    )
    pointers = candidates.groupBy("node").agg(
        min_by("leader", xxhash64("leader", salt)).alias("leader")
    )
    representatives = pointers = checkpoint(pointers)
    for _ in range(_HOPS_PER_STEP - 1):
        representatives = _map_to_representatives(representatives, "leader", pointers)
    return representatives


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    joined = df.join(representatives.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)

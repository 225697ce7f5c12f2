"""Near-duplicate document detection using MinHash LSH over word shingles.

1. Compute a signature per document with one-permutation hashing. Documents with identical shingle
   sets collapse into one node, so a text with a million copies costs no more than any other.
2. Bucket nodes by signature band. Each bucket yields a star graph instead of all pairs: members
   are compared only with the bucket's hub, using the full shingle sets. Verified edges form
   connected components.
3. Two members that do not match their hub may still match each other. Resolve these stars exactly
   by prefix filtering on the rare passages that two matching sets must share.

There are no false positives, and a match is missed only if its two sets share no band.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    first,
    floor,
    least,
    log,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.numbers import clamp
from forecourt.llm import minhash, tasks
from forecourt.llm.components import component_labels
from forecourt.llm.sampling import deterministic_uniform
from forecourt.llm.words import offsets
from forecourt.operators.joins import broadcast_if_few, join_group_aggregates
from forecourt.workspace import materialize

# Factor by which the number of hubs grows in each refinement round (the `turn` column).
_HUB_GROWTH = 16
_MAX_TURNS = 8
# Rounds are batched together while they stay within this many candidate pairs per star edge.
_MEETINGS_PER_STAR_EDGE = 32

_AS_HUB = {"node": "hub", "label": "hub_label", "size": "hub_size", "rest": "hub_rest"}


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents match if their Jaccard similarity reaches `min_percent`.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace and with A-Z
    lowercased. A pair with similarity s shares none of the `bands` with probability
    (1 - s ** band_rows) ** bands: by default 5 in a million at 0.75, and 5 in 100 million at 0.8.
    """

    min_percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4

    def is_enough(self, overlap, total_size):
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return (100 + self.min_percent) * overlap >= self.min_percent * total_size


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the lowest id in the connected component, and the row with that id is marked
    `kept`. Texts without words match nothing. Rows that share an id are each evaluated on their
    own text. Null ids sort last.
    """
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    grouped = _assign_groups(docs, similarity)
    return grouped.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` keeps, unchanged and exactly one per group.

    Identical rows are deduplicated too. Texts without words belong to no group and are all kept.
    """
    members = materialize(_assign_groups(docs, similarity).where(col("members") > 1))
    representatives = members.groupBy("label").agg(_first_row()).select("row")
    key_col = tasks.temp_column_name()
    n_members = members.count()
    keyed = docs.withColumn(key_col, tasks.row_key())
    singletons = keyed.join(
        broadcast_if_few(members.select("row").toDF(key_col), n_members),
        key_col,
        "left_anti",
    )
    selected = keyed.join(
        broadcast_if_few(representatives.toDF(key_col), n_members), key_col, "left_semi"
    )
    return singletons.unionByName(selected.dropDuplicates([key_col])).drop(key_col)


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `row` key with its group's `label`, size (`members`) and `component_id`."""
    texts = docs.select(tasks.row_key().alias("row"), "text")
    sketch = functools.partial(_sketch, similarity)
    schema = "n_shingles long, digest binary, buckets array<long>"
    sketches = materialize(tasks.annotate(texts, sketch, schema).drop("text"))
    nodes = materialize(
        sketches.where(col("n_shingles") > 0)
        .groupBy("digest", col("n_shingles").alias("size"))
        .agg(
            _first_row(),
            F.count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )

    collisions = materialize(_bucket_collisions(nodes))
    node_texts = _lookup_texts(
        nodes.join(collisions.select("node").distinct(), "node"), texts
    )
    star_edges = _compare(_star_edges(collisions), node_texts, similarity)
    labels = component_labels(star_edges.where("linked").drop("linked"))
    labels = _refine_components(star_edges, labels, node_texts, similarity)

    labelled = _with_label(
        nodes.select("node", "digest", "row.doc_id", "copies"), labels
    )
    groups = labelled.groupBy("label").agg(
        F.min("doc_id").alias("lowest_id"), F.sum("copies").alias("members")
    )
    duplicates = join_group_aggregates(
        labelled, groups.where(col("members") > 1), ["label"]
    )
    duplicates = duplicates.select("digest", "label", "members", "lowest_id")
    return (
        sketches.select("row", "row.doc_id", "n_shingles", "digest")
        .join(duplicates, "digest", "left")
        .withColumn("component_id", coalesce("lowest_id", "doc_id"))
        .drop("digest", "lowest_id")
    )


def _first_row() -> Column:
    return F.min(struct(col("row.doc_id").isNull(), "row"))["row"].alias("row")


def _bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the (`node`, `bucket`) pairs for buckets with more than one node.

    `company` is the node's hub score: the total size of those buckets plus a tie-breaker.
    """
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().where(col("count") > 1)
    hub_score = F.sum("count").over(Window.partitionBy("node")) + deterministic_uniform(
        "node"
    )
    return (
        join_group_aggregates(entries, shared_buckets, ["bucket"])
        .withColumn("company", hub_score)
        .drop("count")
    )


def _star_edges(collisions: DataFrame) -> DataFrame:
    """Return the distinct edges from each bucket's `hub` to every other `node` in the bucket.

    The hub is the member with the highest hub score (`company`). Among variants of a text, this is
    the one closest to the original, which most of them match.
    """
    hubs = collisions.groupBy("bucket").agg(max_by("node", "company").alias("hub"))
    edges = join_group_aggregates(collisions, hubs, ["bucket"]).select("hub", "node")
    return edges.where(col("hub") != col("node")).distinct()


def _edge_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("hub", "node")).alias("node")).distinct()


def _lookup_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the `text` of each `node` and materialize the result."""
    node_keys = materialize(nodes.select("node", "row"))
    matched = texts.join(broadcast_if_few(node_keys, at_most=node_keys.count()), "row")
    return materialize(
        matched.select("node", tasks.utf8("text").alias("text")).distinct()
    )


def _compare(
    edges: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize `edges` with a `linked` flag based on exact Jaccard similarity."""
    with_hub = edges.join(node_texts.toDF("hub", "hub_text"), "hub")
    verify = functools.partial(_verify_edges, similarity)
    schema = "hub long, node long, linked boolean"
    return materialize(
        tasks.map_batches(with_hub.join(node_texts, "node"), verify, schema)
    )


def _with_label(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _refine_components(
    star_edges: DataFrame,
    labels: DataFrame,
    node_texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return `labels` updated with all matches among members of stars that have a rejected edge.

    Nodes containing a rare passage serve as its hubs in rounds of increasing size. Only nodes in
    different components are compared, and a large cluster of similar texts merges into one
    component within the first round or two.
    """
    unresolved = star_edges.join(
        star_edges.where(~col("linked")).select("hub").distinct(), "hub"
    )
    members = _with_label(_edge_nodes(unresolved), labels).join(node_texts, "node")
    prefixes = materialize(_prefixes(_shared_passages(members, similarity), similarity))
    pair_budget = _MEETINGS_PER_STAR_EDGE * star_edges.count()
    completed_round = -1
    while True:
        prefixes = materialize(
            _filter_viable_prefixes(prefixes, completed_round, similarity)
        )
        if not (pair_counts := _pair_counts_by_round(prefixes, completed_round)):
            return labels
        running_totals = zip(pair_counts, itertools.accumulate(pair_counts.values()))
        end_round = max(
            (i for i, total in running_totals if total <= pair_budget),
            default=min(pair_counts),
        )
        edges = _candidate_edges(
            prefixes, col("turn").between(completed_round + 1, end_round), similarity
        )
        verified_edges = (
            _compare(edges, node_texts, similarity).where("linked").drop("linked")
        )
        labels = component_labels(verified_edges.union(labels))
        completed_round = end_round
        if completed_round == max(pair_counts):
            return labels
        prefixes = _with_label(prefixes.drop("label"), labels)


def _shared_passages(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's passages that also occur in another component.

    A `passage` groups all shingles that occur in exactly the same nodes. `holders` is the number
    of those nodes, and `length` is the number of shingles.
    """
    list_shingles = functools.partial(_list_shingles, similarity)
    shingle_sets = materialize(
        tasks.annotate(members, list_shingles, "shingles array<long>").drop("text")
    )
    node_cols = ["node", "label", "size"]
    size = F.size("shingles").cast("long")
    node_shingles = shingle_sets.withColumn("size", size).select(
        *node_cols, explode("shingles").alias("shingle")
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        bit_xor(xxhash64("node")).alias("passage"),
        (F.min("label") < F.max("label")).alias("crosses"),
    )
    shared_shingles = join_group_aggregates(
        node_shingles, shingle_stats.where("crosses"), ["shingle"]
    )
    return shared_shingles.groupBy(*node_cols, "holders", "passage").agg(
        F.count("*").alias("length")
    )


def _prefixes(passages: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's `passages` that could be the rarest one shared with a matching set.

    This is prefix filtering (Xiao et al., 2008). `rest` sums a node's passage lengths from this one
    to the most frequent, giving an upper bound on the overlap. `turn`, the round in which the node
    is a hub, is null unless that bound allows a match with a set at least as large as the node's.
    """
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "passage")
    max_overlap, size = col("rest"), col("size")
    log_rank = log(float(_HUB_GROWTH), deterministic_uniform("node") * col("holders"))
    hub_round = when(
        similarity.is_enough(max_overlap, 2 * size),
        floor(clamp(log_rank, 0, _MAX_TURNS - 1)),
    )
    return (
        passages.withColumn("rest", F.sum("length").over(frequency_window))
        .where(similarity.is_enough(max_overlap, size + max_overlap))
        .select("node", "label", "size", "passage", "rest", hub_round.alias("turn"))
    )


def _filter_viable_prefixes(
    prefixes: DataFrame, after_round: int, similarity: SimilarityConfig
) -> DataFrame:
    """Keep `prefixes` whose overlap bound could match the passage's smallest remaining hub."""
    remaining_hubs = prefixes.where(col("turn") > after_round)
    min_hub_sizes = remaining_hubs.groupBy("passage").agg(
        F.min("size").alias("hub_size")
    )
    may_match = similarity.is_enough(col("rest"), col("size") + col("hub_size"))
    return (
        join_group_aggregates(prefixes, min_hub_sizes, ["passage"])
        .where(may_match)
        .drop("hub_size")
    )


def _pair_counts_by_round(prefixes: DataFrame, after_round: int) -> dict[int, int]:
    """Count the cross-component (hub, node) pairs for each remaining round, in round order.

    Rounds with no pairs are omitted. The counts are computed without generating the pairs.
    """
    hub_cols = [f"hubs_{i}" for i in range(_MAX_TURNS)]
    hub_counts = [
        count_if(col("turn") == i).alias(name) for i, name in enumerate(hub_cols)
    ]
    components = prefixes.groupBy("passage", "label").agg(
        F.count("*").alias("nodes"), *hub_counts
    )

    def count_pairs(name: str) -> Column:
        n_nodes = col("nodes").cast("decimal(19,0)")
        return (F.sum(name) * F.sum(n_nodes) - F.sum(col(name) * n_nodes)).alias(name)

    pair_counts = (
        components.groupBy("passage")
        .agg(*map(count_pairs, hub_cols))
        .agg(*map(F.sum, hub_cols))
        .first()
    )
    return {
        i: int(count)
        for i, count in enumerate(pair_counts)
        if count and i > after_round
    }


def _candidate_edges(
    prefixes: DataFrame, is_hub: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate edges from the hubs selected by `is_hub` to nodes in other components.

    Nodes are joined to per-component aggregates first to avoid generating same-component pairs.
    """
    hubs = prefixes.where(is_hub).drop("turn").withColumnsRenamed(_AS_HUB)
    components = hubs.groupBy("passage", "hub_label").agg(
        F.min("hub_size").alias("hub_size"), F.max("hub_rest").alias("hub_rest")
    )
    size = col("size")
    hub_size = col("hub_size")
    max_overlap = least("rest", "hub_rest")
    may_match = (hub_size <= size) & similarity.is_enough(max_overlap, size + hub_size)
    return (
        prefixes.join(components, "passage")
        .where((col("label") != col("hub_label")) & may_match)
        .drop("hub_size", "hub_rest")
        .join(hubs, ["passage", "hub_label"])
        .where(may_match)
        .select("hub", "node")
        .distinct()
    )


def _sketch(similarity: SimilarityConfig, texts: list[bytes]) -> tasks.Columns:
    hashes, sizes = minhash.shingle_hashes(texts, similarity.shingle_words)
    signature = minhash.signatures(
        hashes, sizes, similarity.bands * similarity.band_rows
    )
    keys = minhash.band_keys(signature, similarity.bands)
    bounds = itertools.pairwise(offsets(sizes).tolist())
    return {
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(hashes[start:end]) for start, end in bounds],
        "buckets": tasks.to_list_array(
            keys.ravel().view(np.int64), [similarity.bands] * len(texts)
        ),
    }


def _list_shingles(similarity: SimilarityConfig, texts: list[bytes]) -> tasks.Columns:
    hashes, sizes = minhash.shingle_hashes(texts, similarity.shingle_words)
    return {"shingles": tasks.to_list_array(hashes.view(np.int64), sizes)}


def _verify_edges(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    # A node's edges arrive consecutively, so a small cache is enough.
    shingle_set = functools.lru_cache(4)(minhash.shingle_set)

    def is_match(*texts: pa.BinaryScalar) -> bool:
        left, right = (
            shingle_set(text.as_py(), similarity.shingle_words) for text in texts
        )
        return similarity.is_enough(len(left & right), len(left) + len(right))

    for batch in batches:
        linked = list(map(is_match, batch["hub_text"], batch["text"]))
        yield {"hub": batch["hub"], "node": batch["node"], "linked": linked}

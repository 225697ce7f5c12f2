"""Exact top-k inner product search, pruned with segment statistics (Hwang et al., 2012).

Split two vectors into the same segments. Within a segment of n components, their squared distance
is at least n times the sum of the squared differences of the means and of the standard deviations.
Since q.x = (|q|^2 + |x|^2 - distance^2) / 2, a lower bound on the distance gives an upper bound on
the score. Candidates are pruned against this bound with progressively shorter segments, and only
the remaining ones are scored exactly.

Each task holds a block of candidates in memory and streams over all queries, one block at a time.
Only the top k results per query and candidate block are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, forall, isnotnull, transform, when

from forecourt.llm import tasks
from forecourt.llm.shared_files import SideTable
from forecourt.llm.words import offsets, owners, concat_ranges
from forecourt.operators.ordering import top_per_group

_QUERY_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 2048
# Segment length shrinks by this factor at each resolution, down to two components.
_REFINEMENT_FACTOR = 4
# Above this fraction of unpruned pairs, a dense matrix product is faster than gathering the pairs.
_DENSITY_THRESHOLD = 0.02
# Bounds are relaxed by this fraction of |q||x|, which far exceeds any floating-point error.
_BOUND_TOLERANCE = 1e-9

_LONG = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: float) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_inner_product(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Ties go to the lower id, and a query never
    matches its own id. Rows with a null id, vector or component are dropped. Rows are deduplicated
    by id, keeping the greatest vector. Shorter vectors are zero-padded, and scores are clamped to
    the int64 range.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    search = partial(_search_partition, SideTable.of(_clean_vectors(queries)), k)
    matches = tasks.map_batches(
        _clean_vectors(candidates), search, "query_id long, vec_id long, score long"
    )
    top_k = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid = typed.where(col("vec_id").isNotNull() & forall("vector", isnotnull))
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


@dataclass(frozen=True)
class VectorBlock:
    """A block of vectors, with one matrix of statistics per resolution, from coarse to fine."""

    ids: np.ndarray
    values: np.ndarray
    statistics: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> VectorBlock:
        lengths = [2]
        while lengths[0] * _REFINEMENT_FACTOR < values.shape[1]:
            lengths.insert(0, lengths[0] * _REFINEMENT_FACTOR)
        return cls(
            ids, values, [_segment_statistics(values.astype(float), n) for n in lengths]
        )

    def __getitem__(self, rows: slice) -> VectorBlock:
        return VectorBlock(
            self.ids[rows], self.values[rows], [s[rows] for s in self.statistics]
        )


def _segment_statistics(values: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so row dot products bound the score.

    The norms cancel out of the upper bound, leaving the sum over segments of
    length * (mean_q * mean_x + std_q * std_x). The last column adds the rounding tolerance.
    """
    segments = np.pad(values, [(0, 0), (0, -values.shape[1] % length)])
    segments = segments.reshape(len(values), -1, length)
    moments = np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(length)
    return np.hstack(
        [
            moments,
            np.linalg.norm(values, axis=1, keepdims=True) * np.sqrt(_BOUND_TOLERANCE),
        ]
    )


def prune_pairs(queries: VectorBlock, candidates: VectorBlock, thresholds: np.ndarray):
    """Return the index pairs whose upper bound meets the query's threshold at every resolution."""
    is_active = queries.ids[:, None] != candidates.ids
    for left, right in zip(queries.statistics, candidates.statistics):
        if np.count_nonzero(is_active) > _DENSITY_THRESHOLD * is_active.size:
            is_active &= left @ right.T >= thresholds[:, None]
        else:
            query, candidate = is_active.nonzero()
            is_active[query, candidate] = (
                _inner_products(left, right, query, candidate) >= thresholds[query]
            )
    return is_active.nonzero()


def _inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
):
    if len(rows) > _DENSITY_THRESHOLD * len(left) * len(right):
        return (left @ right.T)[rows, columns]
    return (left[rows] * right[columns]).sum(axis=1)


def _exact_scores(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
):
    """Compute inner products with doubles where exact (below 2^53), else with Python integers."""
    max_product = np.abs(left.astype(float)).max() * np.abs(right.astype(float)).max()
    if max_product * left.shape[1] < 2**53:
        return _inner_products(
            left.astype(float), right.astype(float), rows, columns
        ).astype(np.int64)
    scores = _inner_products(left.astype(object), right.astype(object), rows, columns)
    return scores.clip(_LONG.min, _LONG.max).astype(np.int64)


def _search_block(
    queries: VectorBlock, candidates: VectorBlock, k: int
) -> tasks.Columns:
    """Search candidates in growing chunks, pruning with each query's current k-th best score."""
    top_k = np.zeros((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    start = 0
    while start < len(candidates.ids):
        chunk = candidates[start : start + min(start + k + 1, _CANDIDATE_BATCH_SIZE)]
        start += len(chunk.ids)
        query, candidate = prune_pairs(queries, chunk, thresholds)
        score = _exact_scores(queries.values, chunk.values, query, candidate)
        matches = np.stack([query, chunk.ids[candidate], score])[
            :, score >= thresholds[query]
        ]

        query, vec_id, score = top_k = np.hstack([top_k, matches])
        top_k = top_k[:, np.lexsort((vec_id, ~score, query))]
        rank = np.arange(len(query)) - offsets(np.bincount(query))[top_k[0]]
        # A score at the int64 minimum may have been clamped, so it can't be used for pruning.
        kth_best = top_k[:, (rank == k - 1) & (top_k[2] > _LONG.min)]
        thresholds[kth_best[0]] = kth_best[2]
        top_k = top_k[:, rank < k]
    return {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}


def _search_partition(
    queries: SideTable, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for batch in batches:
        candidates = _to_vector_block(batch, 1)
        for query_batch in queries.batches(_QUERY_BATCH_SIZE):
            query_block = _to_vector_block(query_batch, candidates.values.shape[1])
            if query_block.values.shape[1] > candidates.values.shape[1]:
                candidates = _to_vector_block(batch, query_block.values.shape[1])
            yield _search_block(query_block, candidates, k)


def _to_vector_block(batch: pa.RecordBatch, min_width: int) -> VectorBlock:
    sizes = pc.list_value_length(batch["vector"]).to_numpy()
    values = np.zeros((len(sizes), sizes.max(initial=min_width)), np.int64)
    values[owners(sizes), concat_ranges(np.zeros_like(sizes), sizes)] = batch[
        "vector"
    ].flatten()
    return VectorBlock.of(batch["vec_id"].to_numpy(), values)

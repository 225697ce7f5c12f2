"""Compute connected components of an edge list, doing most of the work within each partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm import tasks
from forecourt.operators.graphs import connected_components
from forecourt.workspace import materialize

# Approximate limit on the edges a task holds in memory (tens of megabytes).
LINKS_PER_TASK = 500_000

_LABELS = "node long, label long"


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each `node` in the two-column `edges` with its component's minimum ID as `label`.

    Each task first reduces its local edges to one per node. If the remaining edges fit in a single
    task, it merges the partial components. Otherwise, distributed graph contraction is used.
    """
    local_labels = materialize(
        tasks.map_batches(edges, _label_local_components, _LABELS)
    )
    if local_labels.count() <= LINKS_PER_TASK:
        return materialize(
            tasks.map_batches(
                local_labels.coalesce(1), _label_local_components, _LABELS
            )
        )
    components = connected_components(local_labels.toDF("a", "b"))
    return materialize(components.select("node", "group_id").toDF("node", "label"))


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    for edges in tasks.coalesce_arrays(
        (np.stack(batch.columns) for batch in batches), LINKS_PER_TASK
    ):
        nodes, endpoints = np.unique(edges, return_inverse=True)
        yield {
            "node": nodes,
            "label": nodes[_find_roots(endpoints.reshape(2, -1), len(nodes))],
        }


def _find_roots(edges: np.ndarray, size: int) -> np.ndarray:
    """Run union-find, linking roots to their lowest neighbor and compressing paths until stable."""
    parent = np.arange(size)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    return parent

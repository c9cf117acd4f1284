"""Connected components by alternating star operations (Kiveris et al., 2014).

Edges point from a node to a smaller parent. Each iteration contracts every task's edges into stars,
then redirects each edge to its grandparent (pointer jumping). It converges when the whole graph
consists of stars. Edges are partitioned by their larger endpoint, so a component of any size is
distributed across tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.frames import Batches, map_batches
from stargauge.operators.skew import salted_join
from stargauge.sources.scratch import materialize, materialize_observing, release

EDGE_SCHEMA = "node bigint, parent bigint"
# Number of buffered edges at which a task contracts and flushes them.
EDGES_PER_TASK = 2**20


class UnionFind:
    """Union-find over `range(size)`, where each index points to the smallest index in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, pairs: np.ndarray) -> None:
        """Merge the sets of the two indices in each column of `pairs`."""
        while (is_disjoint := np.not_equal(*self.roots[pairs])).any():
            pairs = self.roots[pairs[:, is_disjoint]]
            np.minimum.at(self.roots, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self, nodes: np.ndarray) -> pa.RecordBatch:
        """Return an edge between each non-root index and its root, mapped to the ids in `nodes`."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(nodes)))
        endpoints = nodes[non_roots], nodes[self.roots[non_roots]]
        return pa.record_batch(
            {"node": np.maximum(*endpoints), "parent": np.minimum(*endpoints)}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    Input edges must have `node` greater than `parent`. The roots themselves get no output row.
    """
    edges = edges.select("node", "parent")
    while True:
        partitioned = (
            edges.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        stars = materialize(
            map_batches(partitioned, _contract_partition_edges, EDGE_SCHEMA)
        )
        release(edges)
        parent_bounds = F.min("parent").alias("root"), F.max("parent").alias("other")
        min_parents, conflict_metrics = materialize_observing(
            stars.groupBy("node").agg(*parent_bounds), n="count_if(root != other)"
        )
        with_grandparents = salted_join(
            stars, min_parents.selectExpr("node AS parent", "root"), "parent"
        )
        redirected = with_grandparents.selectExpr(
            "node", "coalesce(root, parent) AS parent", "root"
        )
        edges, update_metrics = materialize_observing(redirected, n="count(root)")
        if conflict_metrics["n"] == update_metrics["n"] == 0:
            release(stars, edges)
            return min_parents.drop("other")
        release(stars, min_parents)


def _contract_partition_edges(batches: Batches) -> Batches:
    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(
            np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        )
        if sum(chunk.shape[1] for chunk in edge_buffer) >= EDGES_PER_TASK:
            yield _build_star_edges(np.hstack(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _build_star_edges(np.hstack(edge_buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.unite(node_indices.reshape(2, -1))
    return union_find.links(nodes)

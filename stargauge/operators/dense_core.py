"""The dense core (k-core) of a bipartite graph, such as users and the movies they have rated.

Removing a user with too few movies can leave a movie with too few users, and so on. Degrees are
updated incrementally: removing a node decrements the degree of each of its neighbours. The edges
are shuffled once per side and never rewritten, so each iteration shuffles only counts.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions import sql
from stargauge.operators.lookup import can_broadcast
from stargauge.operators.skew import HotKeys
from stargauge.session import run_concurrently, get_shuffle_partitions
from stargauge.sources.scratch import WORD_BYTES, materialize_observing, release

logger = logging.getLogger(__name__)

# In-memory size of a node id and its salt.
NODE_BYTES = 3 * WORD_BYTES


def core_counts(
    links: DataFrame, min_degrees: Mapping[str, int]
) -> dict[str, DataFrame]:
    """Return the nodes of the largest subgraph in which every node meets its side's minimum degree.

    `min_degrees` is keyed by the two integer id columns. `links` must have no duplicates or nulls,
    and should be materialized. Each side's result has the ids in the core and their degree `n`
    within it. An edge is in the core if both its endpoints are. The core is unique and may be empty.
    Pruning takes one iteration per step of the longest removal cascade, with no iteration limit.
    """
    left_key, right_key = keys = list(min_degrees)
    links = links.select(*keys)
    hot_keys = run_concurrently(
        links.sparkSession, (partial(HotKeys.find, links, key) for key in keys)
    )
    below_min_degree = f"n < {sql.element_at_index(min_degrees.values(), 'side')}"
    with _partition_edges(links, 0, hot_keys[0], right_key) as left, _partition_edges(
        links, 1, hot_keys[1], left_key
    ) as right:
        degrees, superseded = left.counts().unionByName(right.counts()), []
        while True:
            nodes, metrics = materialize_observing(
                degrees, n_leaving=f"count_if({below_min_degree})"
            )
            release(*superseded)
            if not (n_pruned := metrics["n_leaving"]):
                break
            logger.info("%d nodes leave the core", n_pruned)
            decrements = (
                side.losses(nodes.filter(below_min_degree), n_pruned)
                for side in (left, right)
            )
            degrees, superseded = _decrement_degrees(
                nodes.filter(f"NOT {below_min_degree}"), decrements
            ), [nodes]
    return {
        key: nodes.filter(F.col("side") == side_index).select(
            F.col("id").alias(key), "n"
        )
        for side_index, key in enumerate(keys)
    }


@dataclass(frozen=True)
class _PartitionedEdges:
    """Edges partitioned by one endpoint, with hot nodes salted across several partitions."""

    number: int
    hot: HotKeys
    far_end: str
    links: DataFrame

    def counts(self) -> DataFrame:
        """Return the degree of each node on this side."""
        return _count_degrees(self.links, self.hot.key, self.number)

    def losses(self, pruned_nodes: DataFrame, n_pruned: int) -> DataFrame:
        """For each node on the opposite side, count its edges to this side's `pruned_nodes`."""
        spark = pruned_nodes.sparkSession
        n_bytes = n_pruned * NODE_BYTES
        ids = pruned_nodes.filter(F.col("side") == self.number).select(
            F.col("id").alias(self.hot.key)
        )
        if can_broadcast(spark, n_bytes):
            pruned_edges = self.links.join(F.broadcast(ids), self.hot.key, "left_semi")
        else:
            can_hash_join = can_broadcast(
                spark, n_bytes / get_shuffle_partitions(spark)
            )
            salted_ids = self.hot.replicate(ids).hint(
                "shuffle_hash" if can_hash_join else "merge"
            )
            pruned_edges = self.links.join(salted_ids, self.hot.columns, "left_semi")
        return _count_degrees(pruned_edges, self.far_end, 1 - self.number)


@contextmanager
def _partition_edges(
    links: DataFrame, number: int, hot: HotKeys, far_end: str
) -> Iterator[_PartitionedEdges]:
    """Salt, repartition and cache the edges. Caching preserves the partitioning, and a lost
    partition is recomputed from the materialized `links`."""
    partitioned = hot.salt(links).repartition(
        get_shuffle_partitions(links.sparkSession), *hot.columns
    )
    try:
        yield _PartitionedEdges(number, hot, far_end, partitioned.persist())
    finally:
        partitioned.unpersist()


def _count_degrees(links: DataFrame, key: str, side: int) -> DataFrame:
    counts = links.groupBy(key).count()
    return counts.selectExpr(f"{side} AS side", f"{key} AS id", "count AS n")


def _decrement_degrees(
    remaining_nodes: DataFrame, decrements: Iterable[DataFrame]
) -> DataFrame:
    """Subtract `decrements` from the node degrees, ignoring nodes that were already pruned."""
    deltas = (df.selectExpr("side", "id", "-n AS n") for df in decrements)
    nodes = reduce(DataFrame.unionByName, deltas, remaining_nodes).groupBy("side", "id")
    return nodes.agg(F.sum("n").alias("n")).filter("n > 0")

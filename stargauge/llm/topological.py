"""Stable topological sort that only reorders a node when its dependencies require it.

Node ids follow the input order. A node's `anchor` is the maximum id among itself and its transitive
dependencies, and its `depth` is the longest path from that anchor. Sorting by anchor, depth and id
either leaves a node in place or moves it after its last dependency.

A graph whose edges all point backwards is already sorted. Otherwise, small graphs are ranked within
a single task and large ones by join-based contraction (Miller and Reif, 1985). Both methods produce
the same ranks.
"""

from __future__ import annotations

from collections import defaultdict
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.frames import Batches, map_batches
from stargauge.operators.lookup import Lookup, attach
from stargauge.sources.scratch import materialize_observing, release

RANKS_SCHEMA = "node long, anchor long, depth long"
# Maximum number of edges for a graph to be ranked within a single task.
TASK_EDGES = 2**16
# Depth cap, since path lengths around a cycle double every iteration. No acyclic path reaches it.
INFINITE_DEPTH = 2**61


def compute_topological_ranks(edges: DataFrame) -> DataFrame:
    """Compute `RANKS_SCHEMA` rows from materialized (`graph`, `node`, `parent`) dependency edges.

    Node ids must be unique across graphs. A node absent from the result is its own anchor at
    depth 0. A node that is on a cycle, or depends on one, has a null anchor and depth.
    """
    graph_stats = edges.groupBy("graph").agg(
        F.count("*").alias("n_edges"), F.expr("bool_or(parent >= node) AS is_unsorted")
    )
    unsorted_graphs = Lookup.materialize(graph_stats.filter("is_unsorted"), "graph")
    edges_with_stats = attach(edges, unsorted_graphs)
    is_small = F.col("n_edges") <= TASK_EDGES
    edge_list = F.collect_list(F.struct("node", "parent")).alias("edges")
    small_graphs = edges_with_stats.filter(is_small).groupBy("graph").agg(edge_list)
    local_ranks = map_batches(
        small_graphs.select("edges"), _rank_graphs_locally, RANKS_SCHEMA
    )
    if unsorted_graphs.frame.filter(~is_small).isEmpty():
        return local_ranks
    return local_ranks.unionByName(_contract_edges(edges_with_stats.filter(~is_small)))


def _rank_graphs_locally(batches: Batches) -> Batches:
    for batch in batches:
        parents, ranks = defaultdict(list), {}
        for node, parent in zip(
            *(ids.to_pylist() for ids in batch["edges"].flatten().flatten())
        ):
            parents[node].append(parent)
        sorter = TopologicalSorter(parents)
        with suppress(CycleError):
            sorter.prepare()
        while ready := sorter.get_ready():
            for node in ready:
                parent_ranks = (ranks[parent] for parent in parents.get(node, ()))
                ranks[node] = max(
                    [
                        (node, 0),
                        *((anchor, depth + 1) for anchor, depth in parent_ranks),
                    ]
                )
            sorter.done(*ready)
        rows = ((node, *ranks.get(node, (None, None))) for node in parents)
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
        yield pa.record_batch(columns, ["node", "anchor", "depth"])


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Rank nodes by iteratively tightening bounds on their `depth` below a `parent` or `anchor`.

    An edge to a parent with no dependencies becomes a bound on the anchor. An edge to a parent with
    one dependency is redirected to that dependency. Chains and trees therefore converge in a
    logarithmic number of iterations, and no graph needs more than its longest path length. If an
    iteration removes no edges, the remaining nodes are blocked by cycles.
    """
    initial_bounds_sql = (
        "stack(2, NULL, node, 0L, parent, NULL, 1L) AS (parent, anchor, depth)"
    )
    max_rank = F.max(F.struct("anchor", "depth")).alias("latest")
    bounds = edges.selectExpr("node", initial_bounds_sql)
    stale_dfs = []
    prev_n_edges = None
    while True:
        tightest_bounds = (
            bounds.groupBy("node", "parent")
            .agg(max_rank)
            .select("node", "parent", "latest.*")
        )
        bounds, metrics = materialize_observing(
            tightest_bounds, n_edges="count(parent)"
        )
        parent_aggs = F.count("parent").alias("n_waits"), F.max(
            F.struct("parent", "depth")
        ).alias("wait")
        summary = (
            bounds.groupBy("node")
            .agg(max_rank, *parent_aggs)
            .withColumnRenamed("node", "parent")
        )
        node_lookup = Lookup.materialize(summary, "parent")
        release(*stale_dfs)
        if metrics["n_edges"] in (0, prev_n_edges):
            rank_sql = "if(n_waits = 0, latest, NULL) AS rank"
            return node_lookup.frame.selectExpr("parent AS node", rank_sql).select(
                "node", "rank.*"
            )
        stale_dfs = [bounds, node_lookup.frame]
        prev_n_edges = metrics["n_edges"]
        contracted = _skip_parents(
            attach(bounds.filter("parent IS NOT NULL"), node_lookup)
        )
        bounds = bounds.filter("parent IS NULL").unionByName(contracted)


def _skip_parents(edges: DataFrame) -> DataFrame:
    """Derive the next iteration's bounds from edges joined with their parents' summaries."""
    anchor_bound = "NULL, nvl(latest.anchor, parent), depth + nvl(latest.depth, 0)"
    parent_bound = "if(n_waits > 1, parent, wait.parent), NULL, depth + if(n_waits = 1, wait.depth, 0)"
    bounds = edges.selectExpr(
        "node", f"stack(2, {anchor_bound}, {parent_bound}) AS (parent, anchor, depth)"
    )
    valid_bounds = bounds.filter("parent IS NOT NULL OR anchor IS NOT NULL")
    return valid_bounds.withColumn("depth", F.least("depth", F.lit(INFINITE_DEPTH)))

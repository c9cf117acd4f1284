"""Tests for task-local and join-based topological ranking against a recursive reference."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from stargauge.llm import topological
from stargauge.llm.topological import compute_topological_ranks
from tests.llm import plain
from tests.support import assert_same_rows

EDGE_SCHEMA = "graph long, node long, parent long"


@pytest.mark.parametrize("task_edges", [0, 10, 100], ids=["joins", "both", "tasks"])
def test_ranks_match_reference_on_random_graphs_with_cycles(
    frame, monkeypatch, task_edges
):
    monkeypatch.setattr(topological, "TASK_EDGES", task_edges)
    rng = random.Random(0)
    edges = []
    parents = defaultdict(list)
    for graph in range(120):
        for _ in range(graph % 20):
            node, parent = (100 * graph + rng.randrange(12) for _ in range(2))
            edges.append((graph if graph != 7 else None, node, parent))
            parents[node].append(parent)
    actual = {
        node: tuple(rank)
        for node, *rank in compute_topological_ranks(
            frame(edges, EDGE_SCHEMA)
        ).collect()
    }
    expected = {
        node: plain.rank(node, parents) or (None, None) for node in list(parents)
    }
    assert {node: (node, 0) for node in expected} | actual == expected
    assert {None, 0, 1, 2, 3} <= {depth for _, depth in expected.values()}


def test_permuted_chain_converges_in_logarithmic_rounds(frame, monkeypatch):
    rounds = []
    original_skip = topological._skip_parents
    monkeypatch.setattr(topological, "TASK_EDGES", 0)
    monkeypatch.setattr(
        topological, "_skip_parents", lambda df: rounds.append(1) or original_skip(df)
    )
    chain = [250, *random.Random(0).sample(range(250), 250)]
    ranks_df = compute_topological_ranks(
        frame(zip([1] * 250, chain[1:], chain), EDGE_SCHEMA)
    )
    assert_same_rows(
        ranks_df, [(node, 250, depth) for depth, node in enumerate(chain) if depth]
    )
    assert len(rounds) == 8

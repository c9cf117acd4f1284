"""Tests for SimHash fingerprints, the trie join, connected components, and deduplication."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from stargauge.llm import trie
from stargauge.llm.components import EDGE_SCHEMA, connected_components
from stargauge.llm.queries import near_duplicate_groups, read_text_table
from stargauge.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from stargauge.session import use_default_settings
from tests.llm import plain
from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_DOCS, generate_sentence
from tests.support import assert_same_rows


def make_fingerprint_clusters(n_clusters: int, cluster_size: int) -> list[int]:
    rng = random.Random(0)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for centre in [rng.getrandbits(64) for _ in range(n_clusters)]:
        bit_flips = (
            rng.sample(range(64), rng.randint(0, 4)) for _ in range(cluster_size)
        )
        fingerprints.update(centre ^ sum(2**bit for bit in bits) for bits in bit_flips)
    return sorted(fingerprints)


def compute_reference_groups(docs: list[tuple]) -> list[tuple]:
    fingerprints = [plain.simhash(text) for _, text in docs]
    roots = plain.find_connected_components(
        fingerprints, plain.close_pairs(fingerprints, 3)
    )
    id_root_pairs = sorted(
        (doc[0], roots[fp]) for doc, fp in zip(docs, fingerprints) if doc[0] is not None
    )
    min_id_by_root = {root: doc_id for doc_id, root in reversed(id_root_pairs)}
    return [
        (doc[0], fp, min_id_by_root.get(roots[fp]))
        for doc, fp in zip(docs, fingerprints)
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_reference(size):
    texts = [text for _, text in EDGE_CASE_DOCS] + [
        "a b",
        "a B c",
        "a b c d",
        "a a a a a b",
    ]
    actual = (
        SimHashConfig(shingle_words=size).fingerprints(pa.array(texts)).view(np.uint64)
    )
    assert actual.tolist() == [plain.simhash(text, size) for text in texts]


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_join_finds_each_close_pair_once_per_group(monkeypatch, budget):
    monkeypatch.setattr(trie, "STEP_PAIRS", 100)
    groups = [make_fingerprint_clusters(4, 40)[start::2] for start in (0, 1)] + [[5]]
    leaves = np.array([value for group in groups for value in group], np.uint64)
    tries = trie.Tries.build(np.repeat([0, 1, 2], [*map(len, groups)]), leaves)
    pairs = (
        pair
        for indices in tries.close_pairs(budget)
        for pair in leaves[indices].T.tolist()
    )
    expected = [pair for group in groups for pair in plain.close_pairs(group, budget)]
    assert sorted(tuple(sorted(pair)) for pair in pairs) == sorted(expected)


def test_splitting_oversized_subtries_preserves_components(frame):
    fingerprints = (
        np.array(make_fingerprint_clusters(3, 150), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = frame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    ).coalesce(2)
    edges = link_fingerprints(fingerprints_df, SimHashConfig(max_subtrie=24)).collect()
    assert plain.find_connected_components(
        fingerprints, edges
    ) == plain.find_connected_components(
        fingerprints, plain.close_pairs(fingerprints, 3)
    )


def test_finds_connected_components_across_partitions(spark, frame):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    chain = zip(nodes[:60], nodes[1:60])
    star = ((nodes[60], node) for node in nodes[61:380])
    edges = [
        (max(pair), min(pair))
        for pair in (*chain, *star, *zip(nodes[380:390], nodes[390:]))
    ]
    with use_default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots_df = connected_components(frame(2 * edges, EDGE_SCHEMA))
    expected = plain.find_connected_components(nodes, edges).items()
    assert_same_rows(
        roots_df, [(node, root) for node, root in expected if node != root]
    )


def test_edge_case_groups_match_reference(odd_docs):
    rows = group_near_duplicates(odd_docs).collect()
    unsigned_rows = [(doc_id, value % 2**64, group) for doc_id, value, group in rows]
    assert sorted(unsigned_rows, key=repr) == sorted(
        compute_reference_groups(EDGE_CASE_DOCS), key=repr
    )


def test_groups_near_duplicates_transitively(frame):
    words = generate_sentence(3, 2400).split()
    docs = [
        (-start, " ".join(words[start : start + 2000])) for start in range(0, 300, 3)
    ]
    expected = compute_reference_groups(docs)
    assert (
        max(
            (value ^ expected[-group // 3][1]).bit_count()
            for _, value, group in expected
        )
        > 3
    )
    result_df = group_near_duplicates(frame(docs, DOC_SCHEMA)).drop("fingerprint")
    assert_same_rows(result_df, [(doc_id, group) for doc_id, _, group in expected])


def test_dedup_keeps_one_unmodified_edge_case_row_per_group(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected = {row for row in EDGE_CASE_DOCS if row[0] not in (2, 3, 8)} - {
        (None, None)
    }
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_dedup_keeps_one_row_from_large_duplicate_group(frame):
    docs = [
        (doc_id, generate_sentence(0 if doc_id % 100 else doc_id, 8))
        for doc_id in range(1, 6000)
    ]
    deduped_df = drop_near_duplicates(frame(docs, DOC_SCHEMA))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        1,
        *range(100, 6000, 100),
    ]


def test_dedup_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_sample_corpus_groups_match_reference(spark, corpus_dir):
    expected = compute_reference_groups(
        read_text_table(spark, corpus_dir).select("doc_id", "text").collect()
    )
    expected_hex = [
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    ]
    assert_same_rows(near_duplicate_groups(spark, corpus_dir), expected_hex)

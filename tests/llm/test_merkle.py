"""Tests for Merkle manifests against a list-based reference implementation."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.merkle import build_manifest, fold_proof, leaf_hash
from stargauge.llm.queries import (
    METADATA_COLUMNS,
    audit_received_texts,
    read_text_table,
)
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_DOCS, with_conflicting_columns
from tests.measures import capture_stages
from tests.support import assert_same_rows

ROW_SCHEMA = "doc_id bigint, source string, text string"
# The last two values sort in opposite orders in UTF-8 and UTF-16.
EDGE_CASE_SOURCES = [None, "", "-", "a", "～", "🙂"]


def compute_leaf_hashes(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("doc_id", "source", leaf_hash(*docs_df.columns).alias("leaf"))


def assert_matches_reference_trees(frame, rows: list[tuple], fanout: int) -> None:
    leaves_df = with_conflicting_columns(compute_leaf_hashes(frame(rows, ROW_SCHEMA)))
    manifest = build_manifest(leaves_df, fanout)
    root, expected_entries = plain.manifest(
        [(*row[:2], plain.hash_leaf(*row)) for row in rows], fanout
    )
    assert manifest.root == root and manifest.entries.columns == leaves_df.columns
    entry_rows = manifest.entries.withColumn(
        "folded", fold_proof("leaf", "proof")
    ).collect()
    actual_entries = [
        (*row[:3], row.subroot, list(map(tuple, row.proof))) for row in entry_rows
    ]
    assert sorted(actual_entries, key=repr) == sorted(expected_entries, key=repr)
    assert {(row.folded, row.position) for row in entry_rows} == {(root, "extra")}
    sources = [source for _, source, _ in rows]
    assert_same_rows(
        manifest.sources, {(e[1], sources.count(e[1]), e[3]) for e in expected_entries}
    )


def test_manifest_matches_reference_at_run_and_block_boundaries(frame):
    sizes = [1, 2, 15, 16, 17, 128, 129, 256, 257, 273, *range(3, 10)]
    rows = [
        (3 * n - 50, f"source {size}", f"text {n}")
        for size in sizes
        for n in range(size)
    ]
    assert_matches_reference_trees(frame, rows, 16)


@pytest.mark.usefixtures("no_broadcast")
def test_manifest_handles_edge_case_rows_and_sources(frame):
    rows = [
        (doc_id, source, text)
        for source in EDGE_CASE_SOURCES
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_matches_reference_trees(frame, rows, 3)


def test_single_leaf_is_root_and_empty_input_has_no_root(frame):
    assert_matches_reference_trees(frame, [(1, "a", "text")], 16)
    manifest = build_manifest(compute_leaf_hashes(frame([], ROW_SCHEMA)))
    assert (
        manifest.root is None
        and manifest.entries.collect() == manifest.sources.collect() == []
    )


def test_leaf_hash_encodes_fields_unambiguously(frame):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "-"),
        ("-", None),
        ("", None),
        (None, ""),
        ("é", "1:"),
    ]
    hashed_df = frame(rows, "a string, b string").select(leaf_hash(*"ab"))
    leaves = [row[0] for row in hashed_df.collect()]
    assert len(set(leaves)) == len(rows) and leaves[-1] == plain.sha256("2:é2:1:")


def test_skewed_source_is_distributed_across_tasks(spark, tmp_path):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "'hot' AS source")
    with capture_stages(spark, tmp_path, spread=True) as stages:
        manifest = build_manifest(compute_leaf_hashes(docs_df))
        n_verified = manifest.entries.filter(
            fold_proof("leaf", "proof") == manifest.root
        ).count()
    assert (
        n_verified == 20_000
        and max(stage.most_rows_received for stage in stages) < 5000
    )


def test_audit_flags_exactly_the_modified_texts(spark, corpus_dir):
    # Every seventh text is deliberately corrupted for the test.
    received_text = F.concat(
        "text", F.when(F.col("doc_id") % 7 == 0, " ").otherwise("")
    )
    docs_df = read_text_table(spark, corpus_dir).select(*METADATA_COLUMNS, "text")
    root, entries = plain.manifest(
        [(*row[:2], plain.hash_leaf(*row)) for row in docs_df.collect()]
    )
    expected = [
        (
            doc_id,
            leaf,
            subroot,
            root,
            plain.sha256(*map("".join, proof)),
            doc_id % 7 != 0,
        )
        for doc_id, _, leaf, subroot, proof in entries
    ]
    audit_df = audit_received_texts(docs_df.withColumn("received_text", received_text))
    assert_same_rows(audit_df.drop("folded_root"), expected)

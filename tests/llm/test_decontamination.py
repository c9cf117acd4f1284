"""Tests for benchmark decontamination. The benchmark items are synthetic."""

from __future__ import annotations

import random

import duckdb
import pytest

from stargauge.llm import decontamination
from stargauge.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from stargauge.llm.queries import benchmark_overlap
from stargauge.llm.queries_sql import BENCHMARK_OVERLAP
from tests.llm import plain
from tests.llm.texts import (
    DOC_SCHEMA,
    EDGE_CASE_DOCS,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id bigint, text string"
PASSAGE = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"
EDGE_CASE_ITEMS = [
    (1, PASSAGE),
    (1, PASSAGE),
    (10, PASSAGE.upper().replace(" ", ", ")),
    (2, None),
    (3, "?!"),
    (4, "one"),
    (5, "12 345"),
    (6, "École"),
    (7, " ".join(EDGE_CASE_DOCS[-2][1].split()[-11:])),
    (None, generate_sentence(9, 12)),
]
CONTAMINATED_DOCS = [
    (20, PASSAGE),
    (21, f"x {PASSAGE} {PASSAGE} y {PASSAGE}"),
    (22, "w1 w2 w3 w4 w5 w6 w7 w8 w9"),
    (23, "w10 w11 w12"),
    (24, "w3-w4_w5\nW6 w7 w8 w9 w10 w11 w12!"),
    (25, "w1 w2 w3 w4 w5 other w7 w8 w9 w10 w11 w12"),
]


def assert_matches_reference_search(
    result, docs: list[tuple], items: list[tuple], *settings
) -> None:
    def summarize(doc_id, n_words, hit_positions, item_ids) -> str:
        return repr((doc_id, n_words, sorted(hit_positions), item_ids))

    actual = []
    for row in result.collect():
        hit_positions = [
            position for start, end in row.spans for position in range(start, end)
        ]
        assert len(hit_positions) == row.n_hit
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )
        actual.append(summarize(row.doc_id, row.n_words, hit_positions, row.item_ids))
    expected = [
        summarize(doc_id, *plain.find_overlap(text, items, *settings))
        for doc_id, text in docs
    ]
    assert sorted(actual) == sorted(expected)


def test_edge_case_docs_and_items_match_reference(frame):
    docs = with_conflicting_columns(
        frame(EDGE_CASE_DOCS + CONTAMINATED_DOCS, DOC_SCHEMA)
    )
    result = find_contamination(
        docs, with_conflicting_columns(frame(EDGE_CASE_ITEMS, ITEM_SCHEMA))
    )
    assert_matches_reference_search(
        result, EDGE_CASE_DOCS + CONTAMINATED_DOCS, EDGE_CASE_ITEMS
    )


@pytest.mark.usefixtures("no_broadcast")
def test_partial_containment_with_saturated_prefilter(frame, monkeypatch):
    def generate_texts(n_texts: int, length_limit: int) -> list[tuple]:
        return [
            (n, " ".join(rng.choices("abcd", k=n % length_limit)))
            for n in range(n_texts)
        ]

    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    rng = random.Random(0)
    docs = generate_texts(60, 40)
    items = generate_texts(12, 12)[3:]
    result = find_contamination(
        frame(docs, DOC_SCHEMA), frame(items, ITEM_SCHEMA), OverlapConfig(7, 2, 0.5)
    )
    assert_matches_reference_search(result, docs, items, 7, 2, 0.5)


def test_window_shared_by_many_items_is_verified_once(frame, monkeypatch):
    def count_and_verify(candidates, reach):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, reach)

    candidate_counts = []
    original_verify = decontamination._verify
    monkeypatch.setattr(decontamination, "_verify", count_and_verify)
    docs = frame(
        [(n, f"{PASSAGE} {generate_sentence(n, 20)}") for n in range(200)], DOC_SCHEMA
    )
    for n_items in (10, 1000):
        items = frame(
            [(n, f"{PASSAGE} question{n}") for n in range(n_items)], ITEM_SCHEMA
        )
        match_counts = (
            find_contamination(docs, items).groupBy("n_hit", "item_ids").count()
        )
        assert match_counts.collect() == [(12, list(range(n_items)), 200)]
    assert candidate_counts == [3 * 200, 3 * 200]


def test_drop_contaminated_preserves_clean_rows(frame, odd_docs):
    clean_df = drop_contaminated(
        odd_docs,
        frame(
            [(1, generate_sentence(7, 10)), (2, generate_sentence(9, 10))], ITEM_SCHEMA
        ),
    )
    assert clean_df.columns == odd_docs.columns
    expected = [
        row
        for row in EDGE_CASE_DOCS
        if row[1] not in (generate_sentence(7, 40), generate_sentence(9, 30))
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_empty_tables(frame, no_docs):
    result = find_contamination(
        frame(CONTAMINATED_DOCS, DOC_SCHEMA), frame([], ITEM_SCHEMA)
    )
    assert_matches_reference_search(result, CONTAMINATED_DOCS, [])
    assert (
        find_contamination(no_docs, frame(EDGE_CASE_ITEMS, ITEM_SCHEMA)).collect() == []
    )


def test_sample_corpus_overlap_matches_duckdb_query(spark, corpus_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(BENCHMARK_OVERLAP).to_arrow_table()
    result = benchmark_overlap(spark, corpus_dir).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(result, expected)

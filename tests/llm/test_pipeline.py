"""Tests for the corpus pipeline."""

from __future__ import annotations

import pytest

import corpus_pipeline
from stargauge.llm.queries import read_text_table
from stargauge.sources.scratch import materialize
from tests.llm import plain
from tests.llm.texts import (
    DOC_SCHEMA,
    EDGE_CASE_DOCS,
    generate_sentence,
    with_conflicting_columns,
)
from tests.measures import list_scratch_tables
from tests.support import assert_same_rows

# The insult and the benchmark passage are both synthetic test data.
INSULT = "You zorgwit blaxhead!"
PASSAGE = generate_sentence(1000, 12)
FILTERS = dict(corpus_pipeline.STAGES[:-1])


@pytest.fixture(scope="module")
def data_dir(frame, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n % 3 == 0), ("aa", "bb")[n % 2]) for n in range(2000, 2200)]
    docs = [
        (n, f"{generate_sentence(n, 30, lang)} {INSULT * toxic}", lang)
        for n, toxic, lang in labels
    ]
    tables = {
        "documents": frame(docs, f"{DOC_SCHEMA}, lang string"),
        "labels": frame(labels, "doc_id bigint, toxic int"),
        "benchmark": frame([(1, PASSAGE)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{base_dir}/{name}.parquet")
    return str(base_dir)


def test_each_stage_drops_only_its_target_rows(
    spark, frame, data_dir, library_tokenizer
):
    clean_rows = [
        (7, generate_sentence(7, 40)),
        (7, generate_sentence(70, 40)),
        (None, generate_sentence(9, 30)),
        EDGE_CASE_DOCS[-2],
    ]
    dropped_by_stage = {
        "language_id": [
            (1, None),
            (2, ""),
            (None, None),
            (3, "12 345"),
            (4, "これは日本語です"),
        ],
        "toxicity": [(10, f"{generate_sentence(11, 30)} {INSULT}")],
        "simhash_near_dedup": [
            clean_rows[0],
            clean_rows[2],
            (20, f"{EDGE_CASE_DOCS[-2][1]} One more."),
        ],
        "decontamination": [(30, f"{generate_sentence(30, 20)} {PASSAGE}")],
    }
    rows = clean_rows + [
        row for dropped_rows in dropped_by_stage.values() for row in dropped_rows
    ]
    docs_df = with_conflicting_columns(frame(rows, DOC_SCHEMA))
    for name, stage in FILTERS.items():
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert filtered_df.dtypes == docs_df.dtypes
        assert_same_rows(filtered_df.select("doc_id", "text"), rows)
        docs_df = filtered_df
    encoded = [
        (doc_id, library_tokenizer.encode(text).ids) for doc_id, text in clean_rows
    ]
    actual = map(tuple, corpus_pipeline.tokenize(spark, docs_df, data_dir).collect())
    assert sorted(actual, key=repr) == sorted(
        ((*e, len(e[1]), True) for e in encoded), key=repr
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [0, 1, 2, 3, 4, 5, 12, 14]),
        ("toxicity", []),
        ("simhash_near_dedup", [1, 2, 7, 9, 11, 12]),
        ("decontamination", []),
    ],
)
def test_each_filter_handles_edge_case_rows(spark, odd_docs, data_dir, name, dropped):
    filtered_df = FILTERS[name](spark, odd_docs, data_dir)
    assert filtered_df.dtypes == odd_docs.dtypes
    expected = [row for index, row in enumerate(EDGE_CASE_DOCS) if index not in dropped]
    assert_same_rows(filtered_df.select("doc_id", "text"), expected)


def test_tokenize_handles_edge_case_rows(spark, odd_docs, data_dir, library_tokenizer):
    encoded = [
        (doc_id, library_tokenizer.encode(text or "").ids)
        for doc_id, text in EDGE_CASE_DOCS
    ]
    actual = map(tuple, corpus_pipeline.tokenize(spark, odd_docs, data_dir).collect())
    assert sorted(actual, key=repr) == sorted(
        ((*e, len(e[1]), True) for e in encoded), key=repr
    )


def test_drops_unknown_languages_in_known_script(spark, frame, corpus_dir):
    # The sentences, the number and the key are synthetic test data.
    unknown_texts = [
        "Hyvää huomenta, tänään on kaunis päivä ja aurinko paistaa järven yllä koko iltapäivän.",
        "Wczoraj wieczorem poszliśmy z przyjaciółmi do kina, a potem długo rozmawialiśmy.",
        "Yarın sabah erkenden kalkıp çocuklarla birlikte deniz kıyısında yürüyüş yapacağız.",
    ]
    corpus = read_text_table(spark, corpus_dir).filter(r"text RLIKE '\\p{L}'").collect()
    multilingual_text = " ".join({row.lang: row.text[:100] for row in corpus}.values())
    text_with_ids = (
        'Erinst resh 1234509876543210 "00d78a45c418324758e099eb7cb89bcf3a6f1e2d".'
    )
    known_texts = [*(row.text for row in corpus), multilingual_text, text_with_ids]
    docs_df = frame(enumerate(known_texts + unknown_texts), DOC_SCHEMA)
    filtered_df = corpus_pipeline.filter_known_languages(spark, docs_df, corpus_dir)
    assert_same_rows(filtered_df, list(enumerate(known_texts)))


def test_each_stage_handles_empty_input(spark, no_docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, data_dir).collect() == []


def test_pipeline_deduplicates_and_decontaminates_sample_corpus(spark, sample_dir):
    texts_by_id = dict(
        read_text_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    benchmark_items = read_text_table(spark, sample_dir, "benchmark").collect()
    tables_before = list_scratch_tables(spark)
    result = (
        corpus_pipeline.run_pipeline(spark, sample_dir)
        .select("doc_id", "round_trip")
        .collect()
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1
    output_texts = [texts_by_id[row.doc_id] for row in result]
    fingerprints = {plain.simhash(text) for text in output_texts}
    assert len(fingerprints) == len(output_texts) > 0.7 * len(
        texts_by_id
    ) and not plain.close_pairs(fingerprints, 3)
    assert not any(
        plain.find_overlap(text, benchmark_items)[1] for text in output_texts
    )
    assert all(row.round_trip for row in result)

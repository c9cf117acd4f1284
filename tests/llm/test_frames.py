"""Tests for the helpers shared by the text operators."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stargauge.llm import ngrams
from stargauge.llm.arrays import build_struct_array
from stargauge.llm.frames import (
    BATCH_BYTES,
    with_arrow_columns,
    stratified_sample,
    to_valid_utf8,
)
from stargauge.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, TokenizedBatch
from tests.llm import plain
from tests.support import get_physical_plan, collect_sorted_rows

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB_é9 \n\x00,\x1c🙂", max_size=30), max_size=5
)


@pytest.mark.parametrize(
    "separators, word",
    [
        (WHITE_SPACE, plain.NON_WHITESPACE_PATTERN),
        (NOT_ALPHANUMERIC, plain.ALPHANUMERIC_WORD_PATTERN),
    ],
)
@given(texts=TEXTS_STRATEGY)
@example(
    texts=["9 \x009 9\x00 12345678 12345678\x00 aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa"]
)
def test_tokens_match_regex_and_hash_without_collisions(separators, word, texts):
    batch = TokenizedBatch.split(
        pa.array(["skipped", *texts], pa.string())[1:], separators
    )
    expected = [token.encode() for text in texts for token in plain.words(text, word)]
    positions = np.arange(len(expected))
    assert list(batch.phrases(positions, positions + 1)) == expected
    assert batch.counts.tolist() == [len(plain.words(text, word)) for text in texts]
    hashes = batch.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_chunking_long_text_preserves_ngrams(monkeypatch):
    space = ngrams.NgramSpace((2, 3), 22)
    texts = pa.array(["Abc, abd éé", None])
    unchunked = space.presence(texts)
    padded = " abc  abd éé "
    assert unchunked.sizes.tolist() == [
        len({*plain.ngrams(padded, 2), *plain.ngrams(padded, 3)}),
        1,
    ]
    monkeypatch.setattr(ngrams, "STRETCH", 3)
    assert sorted(space.presence(texts).columns) == sorted(unchunked.columns)


def test_sparse_matmul_matches_dense(monkeypatch):
    monkeypatch.setattr(ngrams, "PRODUCT_CELLS", 4)
    dense = np.array([[0, 0, 0], [1, 1, 1], [0, 0, 0], [0, 1, 0], [0, 0, 0]])
    sparse = ngrams.PresenceMatrix(np.array([0, 1, 2, 1]), np.array([0, 0, 3, 3, 4, 4]))
    matrix = np.arange(6.0).reshape(3, 2)
    assert (sparse @ matrix == dense @ matrix).all()


def test_kernels_run_once_on_bounded_batches(spark):
    def measure_batch(texts: pa.Array) -> pa.StructArray:
        return build_struct_array(
            n_bytes=np.full(len(texts), texts.nbytes), other=np.zeros(len(texts))
        )

    df = spark.range(0, 1000, 1, 1).select(
        F.rpad(F.col("id").cast("string"), 20_000, "x")
    )
    sizes_df = with_arrow_columns(
        df.toDF("text"), F.col("text"), measure_batch, "n_bytes long, other double"
    )
    assert sizes_df.agg(F.max("n_bytes")).first()[0] < 1.1 * BATCH_BYTES
    assert get_physical_plan(sizes_df.filter("other = 0")).count("ArrowEvalPython") == 1


def test_malformed_utf8_decodes_to_replacement_characters(spark):
    # Synthetic input with deliberately invalid UTF-8.
    assert (
        spark.sql("SELECT X'61FF62' AS raw").select(to_valid_utf8("raw")).first()[0]
        == "a�b"
    )


def test_stratified_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 7 THEN 1 WHEN id > 9 THEN 0 END AS y"
    )
    sample = collect_sorted_rows(stratified_sample(df, "y", 100))
    label_counts = Counter(label for _, label in sample)
    assert (
        label_counts.keys() == {0, 1}
        and label_counts[1] == 7
        and 30 <= label_counts[0] <= 50
    )
    assert collect_sorted_rows(stratified_sample(df.repartition(3), "y", 100)) == sample

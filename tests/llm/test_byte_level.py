"""Tests for byte-level BPE loaded from a rank file, using tiktoken as the reference."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from stargauge.llm.byte_level import (
    RankTokenizer,
    decode_tokens,
    encode_texts,
    pack_tokens,
)
from stargauge.llm.queries import (
    RANKS_FILE,
    multilingual_token_digests,
    read_text_table,
)
from tests.llm.texts import EDGE_CASE_DOCS
from tests.support import assert_same_rows, get_physical_plan

# Pre-tokenization regex for byte-level BPE.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_CHARS = "aAs't1.é日🙂 \n\t\r\x00\x1c\x85\xa0 　"
TEXTS_STRATEGY = st.lists(st.none() | st.text(EDGE_CASE_CHARS) | st.text(), max_size=5)


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def build_ranks(multibyte_tokens: list[bytes]) -> dict[bytes, int]:
    return {token: rank for rank, token in enumerate(SINGLE_BYTES + multibyte_tokens)}


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="module")
def ranked(path) -> RankTokenizer:
    return RankTokenizer.from_file(path)


@pytest.fixture(scope="module")
def expected(path) -> tiktoken.Encoding:
    lines = map(bytes.split, path.read_bytes().splitlines())
    return build_encoding({base64.b64decode(token): int(rank) for token, rank in lines})


@pytest.fixture(scope="module")
def library(ranked) -> Tokenizer:
    return Tokenizer.from_str(ranked.definition)


@given(texts=TEXTS_STRATEGY)
def test_ids_and_offsets_match_references_and_round_trip(
    ranked, expected, library, texts
):
    ids = ranked.encode(pa.array(["skipped", *texts], pa.string())[1:])
    texts = [text or "" for text in texts]
    assert ids.to_pylist() == list(map(expected.encode_ordinary, texts))
    assert ranked.decode(ids).to_pylist() == list(map(str.encode, texts))
    starts, ends = (bounds.to_pylist() for bounds in ranked.offsets(ids))
    assert [[*zip(*offsets)] for offsets in zip(starts, ends)] == [
        library.encode(t).offsets for t in texts
    ]


def test_pretokenization_matches_pattern_across_unicode():
    # A prefix merges with the next byte if and only if both are in the same regex match.
    ranks = build_ranks(
        [prefix + byte for prefix in (b"a", b"1", b"!") for byte in SINGLE_BYTES]
    )
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [
        "".join(f"{prefix}{chr(code_point)}\n" for code_point in code_points)
        for prefix in "a1!"
    ]
    ids = RankTokenizer.from_ranks(ranks).encode(pa.array(texts))
    for token_ids, text in zip(ids, texts):
        assert np.array_equal(
            token_ids.values, build_encoding(ranks).encode_ordinary(text)
        )


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_tiktoken_for_random_rank_order(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(byte_values)
        for n in range(2, 6)
        for byte_values in itertools.product(b"ab", repeat=n)
    ]
    ranks = build_ranks(rng.sample(tokens, 35))
    texts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(300)]
    ids = RankTokenizer.from_ranks(ranks).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(build_encoding(ranks).encode_ordinary, texts))


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="single byte"):
        RankTokenizer.from_ranks({b"a": 0})


def test_edge_case_rows_round_trip(ranked, expected, odd_docs, no_docs):
    rows = decode_tokens(encode_texts(odd_docs, ranked), ranked).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_DOCS]
    for row in rows:
        text = row.text or ""
        assert row.token_ids == expected.encode_ordinary(text) and row.block == "extra"
        assert (row.decoded, row.decoded_bytes) == (text, text.encode())
        assert [0, *row.token_ends][-1] == len(text) and len(row.token_starts) == len(
            row.token_ids
        )
    assert (
        pack_tokens(decode_tokens(encode_texts(no_docs, ranked), ranked)).collect()
        == []
    )


def test_decode_preserves_bytes_when_ids_are_split_mid_character(
    frame, ranked, expected
):
    text = "a🦩b𓀀鱻"
    ids = expected.encode_ordinary(text)
    id_slices = [
        id_slice
        for split_at in range(len(ids))
        for id_slice in (ids[:split_at], ids[split_at:])
    ]
    rows = decode_tokens(
        frame(zip(id_slices), "token_ids array<int>"), ranked
    ).collect()
    assert [row.decoded for row in rows] == list(map(expected.decode, id_slices))
    assert any("\N{REPLACEMENT CHARACTER}" in row.decoded for row in rows)
    assert b"".join(row.decoded_bytes for row in rows) == len(ids) * text.encode()


def test_decode_skips_null_and_unknown_ids(frame, ranked, expected):
    id_lists = [None, [], [None, -1, *expected.encode_ordinary("é"), 10**12]]
    rows = decode_tokens(
        frame(zip(id_lists), "token_ids array<bigint>"), ranked
    ).collect()
    assert [row.decoded for row in rows] == ["", "", "é"]


def test_pack_tokens_requires_ids_to_fit_dtype(frame):
    ids_df = frame([(None,), ([1, 258],)], "token_ids array<int>")
    assert [row.packed_ids for row in pack_tokens(ids_df, ">u2").collect()] == [
        b"",
        b"\0\1\1\2",
    ]
    with pytest.raises(PythonException, match="not in range"):
        pack_tokens(ids_df, "u1").collect()


def test_sample_corpus_digests_match_tiktoken(spark, corpus_dir, expected):
    def compute_digests(text: str) -> tuple:
        ids = np.array(expected.encode_ordinary(text), "<u4")
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (ids, text.encode())
        )

    docs = read_text_table(spark, corpus_dir).collect()
    result = multilingual_token_digests(spark, corpus_dir)
    assert_same_rows(result, [(doc.doc_id, *compute_digests(doc.text)) for doc in docs])
    plan = get_physical_plan(result)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 2

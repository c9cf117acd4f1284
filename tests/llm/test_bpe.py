"""Tests for BPE encoding and decoding against `tokenizers` and a reference merge loop."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stargauge.llm.arrays import flatten_bytes
from stargauge.llm.bpe import BytePairTokenizer, decode_tokens, encode_texts
from stargauge.llm.merges import NONE, MergeRules
from stargauge.llm.queries import read_text_table, token_digests
from tests.llm.texts import EDGE_CASE_DOCS
from tests.support import assert_same_rows

FRAGMENTS = [
    *"'s 't 're 've 'm 'll 'd 'S ' '' r l the é 日本 🙂 12 ² Ⅷ !? _ <| <|endoftext|>".split(),
    *" \n\t\x1c\x85\xa0\u2003\u200b\u0301\x00",
    "  ",
    "a" * 70,
]


def apply_reference_merges(
    word: bytes, merges: list[tuple[bytes, bytes]]
) -> list[bytes]:
    parts = [bytes([byte]) for byte in word]
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    while candidates := [
        (ranks[p], i) for i, p in enumerate(itertools.pairwise(parts)) if p in ranks
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("seed", range(8))
def test_compatibility_and_encoding_match_reference_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    ids = {
        text: n
        for n, text in enumerate([bytes([byte]) for byte in range(256)] + tokens[2:])
    }
    rules = MergeRules(ids, merges)

    reachable = [
        token for token in tokens if apply_reference_merges(token, merges) == [token]
    ]
    pairs = list(itertools.product(reachable, repeat=2))
    compatible = rules.compatible(
        *np.array([(ids[left], ids[right]) for left, right in pairs]).T
    )
    assert compatible.tolist() == [
        apply_reference_merges(a + b, merges) == [a, b] for a, b in pairs
    ]

    words = [
        bytes(rng.choices(b"ab", k=length))
        for length in [*range(1, 20), 64, 65, 150] * 3
    ]
    encoded = rules.encode(*flatten_bytes(pa.array(words)))
    expected = [
        ids[part] for word in words for part in apply_reference_merges(word, merges)
    ]
    assert encoded[encoded != NONE].tolist() == expected


def test_failing_words_returns_exactly_the_greedy_mismatches(tokenizer):
    words = [
        f" {word}"
        for word in (EDGE_CASE_DOCS[6][1] + " the tokenization of unseen words").split()
    ]
    rules, (data, offsets) = tokenizer.rules, flatten_bytes(pa.array(words))
    greedy_ids = rules.trie.longest_matches(data, offsets)
    mismatches = np.flatnonzero(
        np.add.reduceat(greedy_ids != rules.encode(data, offsets), offsets[:-1])
    )
    assert 0 < len(mismatches) < len(words)
    assert rules.failing_words(greedy_ids, offsets).tolist() == mismatches.tolist()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_encode_matches_library_and_round_trips(tokenizer, library_tokenizer, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [library_tokenizer.encode(text).ids for text in texts]
    assert tokenizer.decode(encoded).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_library(tokenizer, library_tokenizer, ids):
    decoded = tokenizer.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library_tokenizer.decode(ids, skip_special_tokens=False)
    ]


def test_special_token_matching_can_be_disabled(tokenizer):
    text = pa.array(["a<|endoftext|>"])
    encoded = tokenizer.encode(text, match_specials=False)
    assert 50_256 not in encoded[0].as_py() and tokenizer.decode(encoded) == text


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_edge_case_docs_round_trip(tokenizer, library_tokenizer, odd_docs, no_docs):
    decoded_df = decode_tokens(encode_texts(odd_docs, tokenizer), tokenizer)
    assert decoded_df.columns == odd_docs.columns
    expected = [
        (n, library_tokenizer.encode(text or "").ids, text or "")
        for n, text in EDGE_CASE_DOCS
    ]
    assert decoded_df.select("doc_id", "token_ids", "decoded").collect() == expected
    assert decode_tokens(encode_texts(no_docs, tokenizer), tokenizer).collect() == []


def test_null_and_unknown_ids_are_skipped(frame, tokenizer):
    df = frame(
        [(None,), ([],), ([64, None, -1, 10**10, 65],)], "token_ids array<bigint>"
    )
    assert [row.decoded for row in decode_tokens(df, tokenizer).collect()] == [
        "",
        "",
        "ab",
    ]


def test_sample_corpus_digests_match_library(spark, corpus_dir, library_tokenizer):
    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = library_tokenizer.encode(text).ids
        texts = ",".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in texts),
        )

    docs = read_text_table(spark, corpus_dir).select("doc_id", "text").collect()
    assert_same_rows(
        token_digests(spark, corpus_dir), [compute_digests(*doc) for doc in docs]
    )

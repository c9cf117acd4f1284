"""Byte-level BPE from a rank file, applied to Arrow batches with the `tokenizers` library.

The library merges characters, so each byte is mapped to a printable character and the ranks are
converted to merge rules over that alphabet. Batches are split at boundaries no token can cross, and
each distinct span is encoded once. Decoding inverts the byte mapping. A token may contain only part
of a multi-byte character, so bytes are concatenated before being decoded as text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from stargauge.llm.arrays import (
    build_binary_array,
    build_list_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    build_struct_array,
)
from stargauge.llm.frames import with_arrow_columns, apply_arrow_udf, to_valid_utf8

# Byte-to-character mapping: these bytes map to themselves, and all others to U+0100 onward.
PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
CHARACTER_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)).difference(PRINTABLE)), 0x100)
)
BYTE_TO_CHARACTER = {byte: code_point for code_point, byte in CHARACTER_TO_BYTE.items()}

# The last UTF-8 byte of each whitespace character. The ideographic space (U+3000) is the highest.
WHITESPACE_LAST_BYTES = sorted(
    {
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    }
)
# Limit spans per call to bound memory: `tokenizers` uses on the order of 100 bytes per token.
SPANS_PER_CALL = 2048

TOKEN_IDS_SCHEMA = "token_ids array<int>"
TOKEN_OFFSETS_SCHEMA = "token_starts array<int>, token_ends array<int>"


@dataclass(frozen=True)
class RankTokenizer:
    """A tokenizer stored as `tokenizers` JSON, serialized with tasks (2 MB for 50,000 tokens)."""

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> RankTokenizer:
        """Load a file with one Base64 token and rank per line. Only the driver needs the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> RankTokenizer:
        """Build a tokenizer with ranks as token ids and the standard byte-level BPE split pattern.

        A pattern match that is in the vocabulary becomes a single token. Otherwise, the adjacent
        pair whose concatenation has the lowest rank is merged first, so every split of a token into
        two vocabulary entries is a merge rule.
        """
        if any(bytes([byte]) not in ranks for byte in range(0x100)):
            raise ValueError("every single byte needs a rank")
        vocabulary = {
            raw.decode("latin-1").translate(BYTE_TO_CHARACTER): ranks[raw]
            for raw in ranks
        }
        merges = [
            (token[:split_index], token[split_index:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for split_index in range(1, len(token))
            if token[:split_index] in vocabulary and token[split_index:] in vocabulary
        ]
        hf_tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        hf_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        hf_tokenizer.decoder = decoders.ByteLevel()
        return cls(hf_tokenizer.to_str())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Nulls are treated as empty."""
        data, offsets = flatten_bytes(texts)
        boundaries = _find_span_boundaries(data, offsets)
        spans = build_binary_array(data, boundaries).dictionary_encode()
        ids, token_offsets = self._encode_spans(spans.dictionary)
        span_indices = spans.indices.to_numpy()
        n_tokens = np.diff(token_offsets).take(span_indices)
        ordered_ids = ids.take(
            concat_ranges(token_offsets.take(span_indices), n_tokens)
        )
        return build_list_array(
            ordered_ids,
            lengths_to_offsets(n_tokens)[np.searchsorted(boundaries, offsets)],
        )

    def decode(self, token_ids: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode id lists to bytes, skipping null or unknown ids. Null lists decode as empty."""
        _, token_bytes = _load_tokenizer(self.definition)
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(token_bytes) - 1
        data, byte_offsets = flatten_bytes(
            token_bytes.take(np.where(ids < 0, unknown_id, ids.clip(max=unknown_id)))
        )
        return build_binary_array(data, byte_offsets[_list_offsets(token_ids)])

    def offsets(self, token_ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the start and end code point offsets of each token in the output of `encode`.

        A character split across tokens is included in the range of each of them.
        """
        _, token_bytes = _load_tokenizer(self.definition)
        data, byte_offsets = flatten_bytes(token_bytes.take(token_ids.flatten()))
        char_counts = lengths_to_offsets(data & 0xC0 != 0x80)
        list_offsets = _list_offsets(token_ids)
        text_starts = np.repeat(
            char_counts[byte_offsets[list_offsets[:-1]]], np.diff(list_offsets)
        )
        bounds = char_counts[byte_offsets[:-1] + 1] - 1, char_counts[byte_offsets[1:]]
        return tuple(
            build_list_array((bound - text_starts).astype(np.int32), list_offsets)
            for bound in bounds
        )

    def _encode_spans(
        self, spans: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all spans and each span's offset into them."""
        hf_tokenizer, token_bytes = _load_tokenizer(self.definition)
        strings = spans.cast(pa.large_string())
        id_batches = [np.empty(0, np.int32)]
        for start in range(0, len(spans), SPANS_PER_CALL):
            batch = strings[start : start + SPANS_PER_CALL].to_pylist()
            (encoding,) = hf_tokenizer.encode_batch_fast([batch], is_pretokenized=True)
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_batches)
        byte_offsets = lengths_to_offsets(
            np.diff(flatten_bytes(token_bytes)[1]).take(ids)
        )
        return ids, np.searchsorted(byte_offsets, flatten_bytes(spans)[1])


def encode_texts(
    docs: DataFrame,
    tokenizer: RankTokenizer,
    text_column: str = "text",
    offsets: bool = True,
) -> DataFrame:
    """Add `token_ids` and, if `offsets` is set, `token_starts` and `token_ends` in code points.

    Texts are not truncated, and special tokens are not recognized. Null and empty texts have no
    tokens, and invalid UTF-8 becomes U+FFFD. Tied merges are applied leftmost first. All rows are
    preserved, including duplicates, so empty input produces empty output. Existing columns with
    these names are overwritten.
    """

    def encode(texts: pa.Array) -> pa.StructArray:
        fields = {"token_ids": tokenizer.encode(texts)}
        if offsets:
            fields["token_starts"], fields["token_ends"] = tokenizer.offsets(
                fields["token_ids"]
            )
        return build_struct_array(**fields)

    return with_arrow_columns(
        docs,
        to_valid_utf8(text_column),
        encode,
        f"{TOKEN_IDS_SCHEMA}, {TOKEN_OFFSETS_SCHEMA}" if offsets else TOKEN_IDS_SCHEMA,
    )


def decode_tokens(
    df: DataFrame, tokenizer: RankTokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded_bytes` column and a `decoded` text column.

    If a list starts or ends mid-character, the text contains U+FFFD, while the bytes stay exact and
    can be concatenated with those of the next list. Null lists are treated as empty, and null or
    unknown ids are skipped. All rows are preserved. Existing columns with these names are
    overwritten.
    """

    def decode(token_ids: pa.Array) -> pa.Array:
        return tokenizer.decode(token_ids).cast(pa.binary())

    decoded_bytes = apply_arrow_udf(
        df.sparkSession, F.col(ids_column), decode, "binary"
    )
    return df.withColumn("decoded_bytes", decoded_bytes).withColumn(
        "decoded", to_valid_utf8("decoded_bytes")
    )


def pack_tokens(
    df: DataFrame, dtype: str = "<u4", ids_column: str = "token_ids"
) -> DataFrame:
    """Add `packed_ids`, the token ids serialized as a flat binary array of NumPy type `dtype`.

    Null lists are treated as empty. An id that is null or out of range for `dtype` raises an error.
    """
    np_dtype = np.dtype(dtype)

    def pack(token_ids: pa.Array) -> pa.Array:
        ids = (
            token_ids.flatten()
            .cast(pa.from_numpy_dtype(np_dtype))
            .to_numpy()
            .astype(np_dtype)
        )
        return build_binary_array(
            ids, np_dtype.itemsize * _list_offsets(token_ids)
        ).cast(pa.binary())

    packed = apply_arrow_udf(df.sparkSession, F.col(ids_column), pack, "binary")
    return df.withColumn("packed_ids", packed)


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, pa.LargeBinaryArray]:
    """Load the tokenizer and id-to-bytes table (last entry for unknown ids), cached per worker."""
    # Disable parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    hf_tokenizer = Tokenizer.from_str(definition)
    id_to_token = {
        token_id: token for token, token_id in hf_tokenizer.get_vocab().items()
    }
    ordered_tokens = (
        id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 2)
    )
    token_bytes = [
        token.translate(CHARACTER_TO_BYTE).encode("latin-1") for token in ordered_tokens
    ]
    return hf_tokenizer, pa.array(token_bytes, pa.large_binary())


def _find_span_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries and of spaces or newlines known to follow non-whitespace.

    Splitting here is safe because no split pattern match runs from non-whitespace into whitespace.
    """
    candidates = 1 + np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = ~np.isin(data.take(candidates - 1), WHITESPACE_LAST_BYTES)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())

"""Byte-level BPE encoding and decoding, with the results of the `tokenizers` library.

A batch is cut into words, and each distinct word is encoded once: see `merges`.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import (
    build_binary_array,
    build_list_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    build_struct_array,
)
from stargauge.llm.frames import with_arrow_columns, to_valid_utf8
from stargauge.llm.merges import NONE, MergeRules
from stargauge.llm.pretokenize import character_classes, split_words

# A vocabulary file writes these bytes as the same code point, and the others from U+0100 on.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Options of a tokenizer file that would change the encoding.
MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
SPECIAL_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class BytePairTokenizer:
    """A byte-level BPE vocabulary. It travels with the tasks: about 7 MB for 50,000 tokens."""

    rules: MergeRules
    specials: dict[bytes, int]
    spellings: pa.LargeBinaryArray
    classes: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairTokenizer:
        """Read a `tokenizer.json`. Only this machine needs the file."""
        config = json.loads(Path(path).read_bytes())
        _check_supported(config)
        others = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        to_bytes = dict(enumerate(others, 256))

        def spell(token: str) -> bytes:
            return token.translate(to_bytes).encode("latin-1")

        added = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        ids = {
            spell(token): vocabulary[token]
            for token in vocabulary
            if token not in added
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        rules = MergeRules(ids, [(spell(left), spell(right)) for left, right in pairs])
        specials = {text.encode(): number for text, number in added.items()}
        by_id = {number: text for text, number in (*ids.items(), *specials.items())}
        spellings = [by_id.get(number, b"") for number in range(max(by_id) + 2)]
        return cls(
            rules, specials, pa.array(spellings, pa.large_binary()), character_classes()
        )

    def encode(self, texts: pa.Array, match_specials: bool = True) -> pa.ListArray:
        """The token ids of each text."""
        specials = self.specials if match_specials else {}
        words, first_word = split_words(texts, self.classes, specials)
        coded = words.dictionary_encode()
        data, offsets = flatten_bytes(coded.dictionary)
        tokens = self.rules.encode(data, offsets)
        found = pc.index_in(
            pa.array(list(specials), pa.large_binary()), coded.dictionary
        )
        for word, number in zip(found.to_pylist(), specials.values()):
            if word is not None:
                tokens[offsets[word] : offsets[word + 1]] = NONE
                tokens[offsets[word]] = number

        is_token = tokens != NONE
        which = coded.indices.to_numpy()
        first_token = lengths_to_offsets(is_token)[offsets]
        n_tokens = np.diff(first_token)[which]
        ids = tokens[is_token].astype(np.int32)[
            concat_ranges(first_token[which], n_tokens)
        ]
        return build_list_array(ids, lengths_to_offsets(n_tokens)[first_word])

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """The text of each list of token ids."""
        ids = id_lists.flatten().fill_null(NONE).to_numpy()
        unknown = len(self.spellings) - 1
        known = np.where((ids >= 0) & (ids < unknown), ids, unknown)
        data, offsets = flatten_bytes(self.spellings.take(known))
        texts = build_binary_array(
            data, offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0))]
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in texts.to_pylist()], pa.string()
        )


def encode_texts(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    match_specials: bool = True,
    text_column: str = "text",
) -> DataFrame:
    """Add `token_ids` for each whole text, with nothing added, cut off or padded. Null is empty.

    A special token's string within a text becomes that token, unless `match_specials` is off.
    Every row stays, so an empty table stays empty; a column named `token_ids` is replaced.
    """

    def encode(texts: pa.Array) -> pa.StructArray:
        return build_struct_array(token_ids=tokenizer.encode(texts, match_specials))

    return with_arrow_columns(
        docs, to_valid_utf8(text_column), encode, "token_ids array<int>"
    )


def decode_tokens(
    rows: DataFrame, tokenizer: BytePairTokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, the text of each list of ids, special tokens included.

    A null list is empty, null and unknown ids are skipped, and bytes that are not UTF-8 become
    U+FFFD. Every row stays; a column named `decoded` is replaced.
    """

    def decode(id_lists: pa.ListArray) -> pa.StructArray:
        return build_struct_array(decoded=tokenizer.decode(id_lists))

    return with_arrow_columns(rows, F.col(ids_column), decode, "decoded string")


def encode_and_decode(
    docs: DataFrame, tokenizer: BytePairTokenizer, text_column: str = "text"
) -> DataFrame:
    """`encode_texts` and then `decode_tokens`, in one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> pa.StructArray:
        id_lists = tokenizer.encode(texts)
        return build_struct_array(
            token_ids=id_lists, decoded=tokenizer.decode(id_lists)
        )

    return with_arrow_columns(
        docs,
        to_valid_utf8(text_column),
        round_trip,
        "token_ids array<int>, decoded string",
    )


def _check_supported(config: dict[str, Any]) -> None:
    model = config["model"]
    splitter = config.get("pre_tokenizer") or {}
    changes = [config.get("normalizer"), splitter.get("add_prefix_space")]
    changes += map(model.get, MODEL_OPTIONS)
    for token in config.get("added_tokens", []):
        changes += map(token.get, SPECIAL_TOKEN_OPTIONS)
    is_byte_level = splitter.get("type") == "ByteLevel" and splitter.get(
        "use_regex", True
    )
    if model.get("type", "BPE") != "BPE" or not is_byte_level or any(changes):
        raise ValueError("only plain byte-level BPE tokenizers are supported")

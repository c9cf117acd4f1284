r"""Pre-tokenize a batch of texts into the words that byte-level BPE encodes independently.

The splits match the standard regex below, but are computed by comparing adjacent bytes:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stargauge.llm.arrays import build_binary_array, flatten_bytes, lengths_to_offsets

OTHER, LETTER, NUMBER, BLANK = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Arrow treats these control characters as whitespace; Unicode does not.
INFORMATION_SEPARATORS = slice(0x1C, 0x20)
SURROGATES = slice(0xD800, 0xE000)
# The first code points that take two, three and four bytes in UTF-8.
UTF8_STEPS = (0x80, 0x800, 0x10000)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[SURROGATES] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = build_binary_array(
        data, lengths_to_offsets(_utf8_lengths(code_points))
    ).cast(pa.large_string())
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        BLANK: pc.utf8_is_space,
    }
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    classes[INFORMATION_SEPARATORS] = OTHER
    return classes


def split_words(
    texts: pa.Array, classes: np.ndarray, special_tokens: Collection[bytes] = ()
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return a flat array of words and each text's offset into it. Null texts have no words.

    Each occurrence of a special token is a single word, and no split rule applies across it.
    """
    data, offsets = flatten_bytes(texts)
    spans = _find_special_token_spans(data.tobytes(), offsets.tolist(), special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[spans] = True

    byte_classes = _byte_classes(data, classes)
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]
    _split_trailing_whitespace(data, byte_classes == BLANK, is_boundary, is_word_start)
    _split_contractions(data, is_boundary, is_word_start)
    for start, end in spans:
        is_word_start[start + 1 : end] = False
    starts = np.flatnonzero(is_word_start)
    return build_binary_array(data, starts), np.searchsorted(starts, offsets)


def _find_special_token_spans(
    data: bytes, offsets: list[int], special_tokens: Collection[bytes]
) -> np.ndarray:
    spans = []
    if present := sorted(
        (token for token in special_tokens if token in data), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present)))
        for start, end in zip(offsets, offsets[1:]):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    return np.array(spans, np.intp).reshape(-1, 2)


def _byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(classes[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= UTF8_STEPS[0])
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[non_ascii] = np.repeat(
        classes[code_points], _utf8_lengths(code_points)
    )
    return byte_classes


def _split_trailing_whitespace(
    data: np.ndarray,
    is_whitespace: np.ndarray,
    is_boundary: np.ndarray,
    is_word_start: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; attach a plain space to that word."""
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_word_start[run_ends + 1] = data[run_ends] != ord(" ")
    while (is_continuation := data[run_ends] & 0xC0 == 0x80).any():
        run_ends -= is_continuation
    is_word_start[run_ends] = True


def _split_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_word_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True


def _utf8_lengths(code_points: np.ndarray) -> np.ndarray:
    return 1 + np.searchsorted(UTF8_STEPS, code_points, side="right")

"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stargauge.llm.arrays import (
    GOLDEN_RATIO,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# ASCII word separators, as regex character classes without the enclosing brackets.
WHITE_SPACE = r"\x20\x09-\x0D"
NOT_ALPHANUMERIC = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

SPACE = ord(" ")
LANE_BYTES = 8


@dataclass(frozen=True)
class TokenizedBatch:
    """ASCII-lowercased words from a batch of texts, indexed across the whole batch.

    `data` holds the words in order, each followed by one space. `starts` holds each word's byte
    offset in `data`, and `first` the index of each text's first word.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: str = WHITE_SPACE) -> TokenizedBatch:
        """Lowercase texts, then split on runs of `separators`. Null texts produce no words."""
        translation_table = re.sub(
            f"[{separators}]".encode(), b" ", bytes(range(256)).lower()
        )
        raw, offsets = flatten_bytes(texts)
        delimited = np.insert(raw, offsets[1:], SPACE)
        normalized = np.frombuffer(
            delimited.tobytes().translate(translation_table), np.uint8
        )
        in_word = normalized != SPACE
        after_word = np.roll(in_word, 1)
        starts, ends = np.flatnonzero(in_word != after_word).reshape(-1, 2).T
        first_word = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        return cls(
            normalized[in_word | after_word],
            lengths_to_offsets(ends - starts + 1),
            first_word,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.data, self.starts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text counts and start and end indices for sliding windows of `width` words.

        A text with at least one word but fewer than `width` produces a single window.
        """
        widths = np.minimum(self.counts, width)
        n_windows = self.counts - widths + (widths > 0)
        begin = concat_ranges(self.first[:-1], n_windows)
        return n_windows, begin, begin + np.repeat(widths, n_windows)

    def phrases(self, begin: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """Return each word range as a space-joined byte string. Ranges must be non-empty."""
        spans = map(
            slice, memoryview(self.starts[begin]), memoryview(self.starts[end] - 1)
        )
        return map(self.data.tobytes().__getitem__, spans)


def hash_strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash non-empty byte strings by summing their 8-byte lanes, each mixed with its index."""
    lengths = np.diff(offsets)
    n_lanes = -(-lengths // LANE_BYTES)
    lane_idx = concat_ranges(0, n_lanes)
    last_lane = np.cumsum(n_lanes) - 1
    padded = np.pad(data, (0, LANE_BYTES))
    lane_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lanes = lane_view[np.repeat(offsets[:-1], n_lanes) + LANE_BYTES * lane_idx]
    lanes[last_lane] &= ~np.uint64(0) >> (8 * (LANE_BYTES * n_lanes - lengths)).view(
        np.uint64
    )
    prefix_sums = np.cumsum(mix64(lanes + lane_idx.view(np.uint64) * GOLDEN_RATIO))
    return np.diff(prefix_sums[last_lane], prepend=np.uint64(0))

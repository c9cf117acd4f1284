"""Character n-gram presence features for a batch of texts, stored as a sparse binary matrix."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stargauge.llm.arrays import (
    as_binary,
    build_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
)

HASH_MULTIPLIER = 0x9E3779B1
# Chunk size, in characters, for hashing long texts.
STRETCH = 2**18
# Maximum number of cells gathered from the dense operand at a time during matrix multiplication.
PRODUCT_CELLS = 2**16

SEPARATOR_BYTES = (string.punctuation + string.whitespace).encode()
SEPARATOR_TO_SPACE = bytes.maketrans(SEPARATOR_BYTES, b" " * len(SEPARATOR_BYTES))


@dataclass(frozen=True)
class PresenceMatrix:
    """A binary CSR matrix with one row per text.

    The nonzero column indices of a row are `columns[offsets[row] : offsets[row + 1]]`.
    """

    columns: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> PresenceMatrix:
        """Build a matrix from Arrow lists of column indices. Inverse of `to_arrow`."""
        combined = lists.combine_chunks()
        return cls(
            combined.flatten().to_numpy().astype(np.intp),
            lengths_to_offsets(combined.value_lengths()),
        )

    def to_arrow(self) -> pa.ListArray:
        """Return each row's column indices as an Arrow list."""
        return build_list_array(self.columns.astype(np.int32), self.offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of nonzero entries in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each nonzero entry."""
        return owners(self.sizes)

    def renumbered(self, index_map: np.ndarray) -> PresenceMatrix:
        """Return a matrix with each column index remapped to `index_map[column]`."""
        return PresenceMatrix(index_map.take(self.columns), self.offsets)

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        product = np.zeros((len(self.offsets) - 1, matrix.shape[1]))
        chunk_size = max(1, PRODUCT_CELLS // matrix.shape[1])
        for start in range(0, len(self.columns), chunk_size):
            gathered = matrix.take(self.columns[start : start + chunk_size], axis=0)
            chunk_offsets = np.clip(self.offsets - start, 0, len(gathered))
            rows = np.flatnonzero(np.diff(chunk_offsets))
            product[rows] += np.add.reduceat(gathered, chunk_offsets[rows], dtype=float)
        return product


@dataclass(frozen=True)
class NgramSpace:
    """Character n-grams of the given `sizes`, hashed into `2**bits` buckets to bound model size.

    Longer n-grams, up to `word_size`, are included if they span a whole space-delimited word.
    """

    sizes: tuple[int, ...]
    bits: int
    word_size: int = 0

    def presence(
        self, texts: pa.Array, wanted: np.ndarray | None = None
    ) -> PresenceMatrix:
        """Return the buckets present in each full text, optionally filtered by the `wanted` mask.

        Texts are lowercased and padded with a space. ASCII punctuation is replaced with spaces.
        """
        rows = []
        last_seen = np.empty(2**self.bits, np.int32)
        empty = np.empty(0, np.intp)
        overlap = max(*self.sizes, self.word_size) - 1
        for raw in as_binary(texts).to_pylist():
            text = f" {raw.translate(SEPARATOR_TO_SPACE).decode().lower()} "
            row = empty
            for start in range(0, len(text), STRETCH):
                buckets = self._buckets(text[start : start + STRETCH + overlap])
                row = np.concatenate(
                    [row, buckets if wanted is None else buckets[wanted.take(buckets)]]
                )
                positions = np.arange(len(row), dtype=np.int32)
                last_seen[row] = positions
                row = row[last_seen.take(row) == positions]
            rows.append(row)
        return PresenceMatrix(
            np.concatenate([empty, *rows]), lengths_to_offsets([*map(len, rows)])
        )

    def numbering(self, buckets: np.ndarray) -> np.ndarray:
        """Map every bucket to its 1-based index in the distinct `buckets`, or 0 if absent."""
        index_map = np.zeros(2**self.bits, np.min_scalar_type(len(buckets)))
        index_map[buckets] = np.arange(1, len(buckets) + 1)
        return index_map

    def _buckets(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        hashes = np.full(len(code_points) + 1, HASH_MULTIPLIER, np.uint32)
        all_hashes = []
        for size in range(1, max(self.sizes) + 1):
            hashes = hashes[:-1] ^ code_points[size - 1 :]
            hashes *= HASH_MULTIPLIER
            if size in self.sizes:
                all_hashes.append(hashes)
        if self.word_size:
            all_hashes.append(self._word_hashes(code_points))
        return np.concatenate(all_hashes) >> (32 - self.bits)

    def _word_hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Hash each long word by summing the hashes of its (position, code point) pairs."""
        spaces = np.flatnonzero(code_points == ord(" "))
        sizes = np.diff(spaces) + 1
        is_long = (sizes > max(self.sizes)) & (sizes <= self.word_size)
        starts = spaces[:-1][is_long] + 1
        lengths = sizes[is_long] - 2
        positions = concat_ranges(0, lengths)
        hashes = mix64(
            positions << 32 | code_points.take(np.repeat(starts, lengths) + positions)
        )
        return np.add.reduceat(hashes, lengths_to_offsets(lengths)[:-1]).astype(
            np.uint32
        )

"""A read-only lookup table from 64-bit hashes to count rows, as sorted arrays in shared files.

Each shard is built by one task. Following Pauls and Klein (2011), entries are compressed by
omitting what can be inferred:

- `directory` holds the start offset of each slot (the hashes sharing the same leading bits);
- `fingerprints` holds the next 32 bits of each hash, in sorted order;
- `rows` is a small dictionary of count rows: all zeros for missing hashes, then the most common;
- `marks` is a bitmap of entries that do not use the most common row. `marks_before` counts the set
  bits before each 64-bit lane, and `ranks[n]` is the row index of the n-th marked entry.

The false positive rate for missing hashes is about three in a billion. An `exact` table stores all
64 bits.

Shards are bundled into at most `MAX_FILES` files. A worker memory-maps each file once and searches
all of its shards in one vectorised step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from stargauge.llm import task_files
from stargauge.llm.arrays import hash_rows, lengths_to_offsets, is_run_start
from stargauge.llm.frames import Batches, map_batches

ENTRIES_PER_SLOT = 16
FINGERPRINT_BITS = 32
MOST_COMMON_ROW = 1
MAX_FILES = 16
LANE_BYTES = 8


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard ID of each hash, equivalent to `pmod(key, n_shards)` in SQL."""
    return (keys.view(np.int64) % n_shards).astype(np.min_scalar_type(n_shards))


class Shard(NamedTuple):
    """The arrays of one shard."""

    directory: np.ndarray
    fingerprints: np.ndarray
    marks: np.ndarray
    marks_before: np.ndarray
    ranks: np.ndarray
    rows: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, columns: np.ndarray, exact: bool = False) -> Shard:
        """Build a shard from sorted, distinct unsigned keys and one count array per column."""
        rows, all_ranks = _dictionary_encode_rows(columns)
        is_marked = all_ranks != MOST_COMMON_ROW
        padded = np.pad(is_marked, (0, 64 - len(keys) % 64))
        marks = np.packbits(padded, bitorder="little").view("<u8")
        marks_before = _downcast_counts(lengths_to_offsets(np.bitwise_count(marks)))
        ranks = _downcast_counts(np.append(MOST_COMMON_ROW, all_ranks[is_marked]))
        slot_bits = (len(keys) // ENTRIES_PER_SLOT).bit_length()
        slots, fingerprints = _split_hashes(keys, slot_bits, exact)
        directory = lengths_to_offsets(np.bincount(slots, minlength=2**slot_bits))
        return cls(
            _downcast_counts(directory),
            fingerprints,
            marks,
            marks_before,
            ranks,
            _downcast_counts(rows),
        )

    @classmethod
    def load(cls, staging: str, shard_id: int) -> Shard:
        """Load a shard from the staging folder."""
        return ShardBundle(task_files.read(_path(staging, shard_id))).shard(0)

    def save(self, staging: str, shard_id: int) -> None:
        """Write the shard to the staging folder as a single-shard bundle."""
        ShardBundle.write(_path(staging, shard_id), [self])

    def uses(self) -> np.ndarray:
        """Return the number of entries that reference each row."""
        marked_ranks = self.ranks[1:]
        frequencies = np.bincount(marked_ranks, minlength=len(self.rows))
        frequencies[MOST_COMMON_ROW : MOST_COMMON_ROW + 1] = len(
            self.fingerprints
        ) - len(marked_ranks)
        return frequencies


class ShardBundle:
    """A file of concatenated shard arrays, with a footer of their offsets, widths and lengths."""

    def __init__(self, content: pa.Buffer):
        lanes = np.frombuffer(content, "<i8")
        n_arrays = len(Shard._fields)
        self.content, (self.n_columns, n_shards) = content, lanes[-2:]
        index = lanes[-2 - 3 * n_arrays * n_shards : -2].reshape(n_shards, n_arrays, 3)
        self.index = dict(zip(Shard._fields, index.transpose(1, 2, 0).copy()))

    @staticmethod
    def write(path: str, shards: Iterable[Shard]) -> int:
        """Write one or more shards, holding one in memory at a time, and return the file size."""
        index = []
        with task_files.atomic_write(path) as stream:
            for shard in shards:
                for array in shard:
                    index += stream.tell(), array.itemsize, array.size
                    stream.write(array.ravel())
                    stream.write(bytes(-array.nbytes % LANE_BYTES))
            n_shards = len(index) // (3 * len(shard))
            stream.write(np.array([*index, shard.rows.shape[1], n_shards], "<i8"))
            return stream.tell()

    def shard(self, shard_index: int) -> Shard:
        """Return a zero-copy view of one shard."""
        layouts = (self.index[name][:, shard_index] for name in Shard._fields)
        *arrays, rows = (
            np.frombuffer(self.content, f"<u{w}", n, start) for start, w, n in layouts
        )
        return Shard(*arrays, rows.reshape(-1, self.n_columns))

    def find(
        self, keys: np.ndarray, shards: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in their shards, returning the distinct rows and each key's row index."""
        entries, found = self._search(keys, shards)
        lanes = entries >> 6
        shifts = (63 - (entries & 63)).astype(np.uint8)
        # Shifting out the later entries' bits leaves this entry's bit as the sign bit.
        prefix_bits = self._reader("marks", shards)(lanes) << shifts
        positions = self._reader("marks_before", shards)(lanes).astype(np.intp)
        positions += np.bitwise_count(prefix_bits)
        ranks = (
            self._reader("ranks", shards)(positions * (prefix_bits.view(np.int64) < 0))
            * found
        )
        n_shards = self.index["rows"].shape[1]
        codes, distinct = pd.factorize(ranks.astype(np.intp) * n_shards + shards)
        row, shard = np.divmod(distinct[:, None], n_shards)
        flat_indices = row * self.n_columns + np.arange(self.n_columns)
        return self._reader("rows", shard)(flat_indices).astype(np.int64), codes

    def _search(
        self, keys: np.ndarray, shards: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each key's slot. Return entry indices (0 if missing) and a match mask."""
        slot_bits = np.bitwise_count(self.index["directory"][2] - 2).take(shards)
        slots, targets = _split_hashes(
            keys, slot_bits, self.index["fingerprints"][1, 0] == LANE_BYTES
        )
        directory, fingerprints = (
            self._reader(name, shards) for name in Shard._fields[:2]
        )
        first = directory(slots).astype(np.intp)
        last = directory(slots + 1).astype(np.intp) - 1
        positions = first
        for power in reversed(range(int((last - first).max()).bit_length())):
            probe = np.minimum(positions + 2**power, last)
            positions = np.where(fingerprints(probe) <= targets, probe, positions)
        found = (first <= last) & (fingerprints(positions) == targets)
        return positions * found, found

    def _reader(
        self, name: str, shards: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that reads one element of the named array from each given shard."""
        starts, widths, _ = self.index[name]
        if (widths == widths[0]).all():
            elements = np.frombuffer(self.content, f"<u{widths[0]}")
            base_offsets = (starts // widths).take(shards)
            return lambda positions: elements.take(base_offsets + positions)
        unaligned_lanes = np.ndarray(
            len(self.content) - LANE_BYTES, "<u8", self.content, strides=(1,)
        )
        starts, widths = starts.take(shards), widths.take(shards)
        masks = ~np.uint64(0) >> (8 * (LANE_BYTES - widths)).astype(np.uint8)
        return lambda positions: unaligned_lanes[starts + widths * positions] & masks


class HashArrays:
    """A task-side reader for a bundled table. Applies `decode` to the distinct rows of a lookup."""

    def __init__(
        self,
        folder: str,
        n_shards: int,
        decode: Callable[[np.ndarray], np.ndarray] = np.asarray,
        cache_bytes: int = task_files.CACHE_BYTES,
    ):
        self.folder = folder
        self.n_shards = n_shards
        self.decode = decode
        self.cache_bytes, self._opened = cache_bytes, {}

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Look up the row for each key. `keys` must not be empty."""
        shards, file_ids = np.divmod(get_shard_ids(keys, self.n_shards), MAX_FILES)
        order = np.argsort(file_ids.astype(np.uint8), kind="stable")
        row_indices = np.empty(len(keys), np.intp)
        tables = []
        n_rows = 0
        for key_indices in np.split(
            order, np.flatnonzero(is_run_start(file_ids[order]))[1:]
        ):
            bundle = self._bundle(int(file_ids[key_indices[0]]))
            rows, codes = bundle.find(
                keys[key_indices], shards[key_indices].astype(np.intp)
            )
            row_indices[key_indices] = n_rows + codes
            tables.append(rows)
            n_rows += len(rows)
        return self.decode(np.concatenate(tables)).take(row_indices, axis=0)

    def find_repetitive(self, keys: np.ndarray) -> np.ndarray:
        """Like `find`, but deduplicates keys first, which is faster when most repeat many times."""
        codes, distinct = pd.factorize(keys)
        return self.find(distinct).take(codes, axis=0)

    def _bundle(self, file_id: int) -> ShardBundle:
        if file_id not in self._opened:
            content = task_files.memory_map(
                _path(self.folder, file_id), self.cache_bytes
            )
            self._opened[file_id] = ShardBundle(content)
        return self._opened[file_id]


def bundle_shards(spark: SparkSession, staging: str, folder: str, n_shards: int) -> int:
    """Bundle staged shards round-robin into files, one task per file. Return the total bytes."""

    def write_bundles(batches: Batches) -> Batches:
        for file_id in (
            file_id for batch in batches for file_id in batch["id"].to_pylist()
        ):
            shards = (
                Shard.load(staging, shard_id)
                for shard_id in range(file_id, n_shards, MAX_FILES)
            )
            yield pa.record_batch(
                {"n_bytes": [ShardBundle.write(_path(folder, file_id), shards)]}
            )

    n_files = min(n_shards, MAX_FILES)
    file_sizes = map_batches(
        spark.range(n_files, numPartitions=n_files), write_bundles, "n_bytes long"
    )
    return sum(row.n_bytes for row in file_sizes.collect())


def _dictionary_encode_rows(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row dictionary (zeros, then by descending frequency) and each entry's index."""
    codes, distinct = pd.factorize(hash_rows(columns))
    representatives = np.empty(len(distinct), np.intp)
    representatives[codes] = np.arange(len(codes))
    by_frequency = np.argsort(-np.bincount(codes), kind="stable")
    rows = np.pad(
        columns[:, representatives[by_frequency]].T, ((MOST_COMMON_ROW, 0), (0, 0))
    )
    return rows, MOST_COMMON_ROW + np.argsort(by_frequency).take(codes)


def _split_hashes(
    keys: np.ndarray, slot_bits: np.ndarray | int, exact: bool
) -> tuple[np.ndarray, np.ndarray]:
    suffix_bits = 64 - slot_bits
    fingerprints = (
        keys if exact else (keys >> (suffix_bits - FINGERPRINT_BITS)).astype(np.uint32)
    )
    return (keys >> suffix_bits).view(np.int64), fingerprints


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _path(folder: str, file_id: int) -> str:
    return f"{folder}/shards-{file_id:06d}.bin"

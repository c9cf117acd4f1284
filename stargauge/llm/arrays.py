"""Ragged data inside a task: flat NumPy values with offsets, and their Arrow counterparts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator: its increment, shifts and multipliers.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
MIX_LAST_SHIFT = 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces of these lengths, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`range(start, start + length)` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sliding_windows(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Every run of `width` consecutive values, as `width` columns."""
    n_runs = max(len(values) - width + 1, 0)
    return [values[start : start + n_runs] for start in range(width)]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column. The first row does."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64 evenly spread bits, one to one."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in MIX_STEPS:
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> MIX_LAST_SHIFT)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of some equally long integer columns."""
    hashes = np.uint64(GOLDEN_RATIO)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64, copy=False))
    return hashes


def as_binary(texts: pa.Array) -> pa.LargeBinaryArray:
    """The UTF-8 bytes of each text. Null becomes empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and their offsets. Null is empty."""
    binary = as_binary(texts)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The inverse of `flat_bytes`. The bytes are not copied."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Flat values as one list per pair of neighbouring offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as the fields of one struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

"""Unsigned LEB128 varint encoding and decoding.

Each byte holds seven bits, least significant first. All but the last set the continuation bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stargauge.llm.arrays import build_binary_array, flatten_bytes, lengths_to_offsets

DIGIT_BITS = 7
CONTINUATION_BIT = 2**DIGIT_BITS


def encode(values: np.ndarray, run_offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each run `values[run_offsets[i] : run_offsets[i + 1]]` as one byte string."""
    lengths = np.ones(len(values), np.uint8)
    for bits in range(DIGIT_BITS, int(values.max(initial=0)).bit_length(), DIGIT_BITS):
        lengths += values >= 2**bits
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        pending = np.flatnonzero(values >= CONTINUATION_BIT)
        digits = values.astype(np.uint8)
        digits[pending] |= CONTINUATION_BIT
        data[positions] = digits
        values = values.take(pending) >> DIGIT_BITS
        positions = positions.take(pending) + 1
    return build_binary_array(data, offsets[run_offsets]).cast(pa.binary())


def decode(runs: pa.Array) -> np.ndarray:
    """Decode all byte strings into one flat integer array."""
    data, _ = flatten_bytes(runs)
    has_continuation = data >= CONTINUATION_BIT
    ends = np.flatnonzero(~has_continuation)
    values = data.take(ends).astype(np.int64)
    pending = np.flatnonzero(has_continuation.take(ends - 1))
    positions = ends.take(pending) - 1
    while len(pending):
        values[pending] = (
            values.take(pending) << DIGIT_BITS | data.take(positions) - CONTINUATION_BIT
        )
        remaining = np.flatnonzero(has_continuation.take(positions - 1))
        pending = pending.take(remaining)
        positions = positions.take(remaining) - 1
    return values

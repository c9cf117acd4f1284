"""Count pairs of frequency ranks within a task using a tiled matrix.

The matrix of all pairs is split into tiles. Frequent words have low ranks, so a few dense tiles near
the origin contain many of the pairs. These are counted by indexing directly into a counter array.
The remaining tiles are sparse, so their pairs are sorted into a coordinate (COO) list instead.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

# A tile spans 2**SIDE_BITS ranks per side. It is dense if it has at least one pair per
# CELLS_PER_PAIR cells.
SIDE_BITS = 8
CELLS_PER_PAIR = 16
RANK_BITS = 32


class PairCounts(NamedTuple):
    """Distinct pairs and their `counts`. `which` maps each input pair to its index among them."""

    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray
    which: np.ndarray


def count_pairs(left: np.ndarray, right: np.ndarray) -> PairCounts:
    """Count pairs of 64-bit integers in [0, 2**31). Memory use is linear in the number of pairs."""
    tile_ids, _ = pd.factorize(left >> SIDE_BITS << RANK_BITS | right >> SIDE_BITS)
    is_dense = np.bincount(tile_ids) * CELLS_PER_PAIR >= 4**SIDE_BITS
    dense = np.flatnonzero(is_dense[tile_ids])
    sparse = np.flatnonzero(~is_dense[tile_ids])

    tile_slots = (np.cumsum(is_dense) - 1)[tile_ids[dense]]
    dense_inverse, dense_counts = _count_by_address(
        tile_slots, left[dense], right[dense]
    )
    coordinates = left[sparse] << RANK_BITS | right[sparse]
    _, sparse_inverse, sparse_counts = np.unique(
        coordinates, return_inverse=True, return_counts=True
    )

    inverse = np.empty(len(left), np.int64)
    counts = np.append(dense_counts, sparse_counts)
    inverse[dense], inverse[sparse] = dense_inverse, len(dense_counts) + sparse_inverse
    unique_indices = np.empty(len(counts), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return PairCounts(left[unique_indices], right[unique_indices], counts, inverse)


def _count_by_address(
    tile_slots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's index among the nonzero cells, and the counts of those cells.

    Tiles are laid out contiguously in slot order.
    """
    offset_mask = 2**SIDE_BITS - 1
    addresses = (
        tile_slots << SIDE_BITS | left & offset_mask
    ) << SIDE_BITS | right & offset_mask
    counters = np.bincount(addresses)
    return (np.cumsum(counters > 0) - 1)[addresses], counters[counters > 0]

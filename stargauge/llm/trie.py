"""Hamming-distance self-join by pairwise traversal of binary tries.

A node pair represents all pairs of fingerprints from its two subtrees. The distance between the
nodes' prefixes is a lower bound for every such pair, so the node pair is pruned once that exceeds
the maximum distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

N_BITS = 64
# Maximum node pairs expanded per step. The traversal is depth-first, so this bounds memory use.
STEP_PAIRS = 2**16


@dataclass(frozen=True)
class Tries:
    """Path-compressed binary tries. Leaves are stored first, in input order.

    The fingerprints in a node's subtree match `bits` in all but their lowest `height` bits.
    """

    bits: np.ndarray
    height: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, groups: np.ndarray, fingerprints: np.ndarray) -> Tries:
        """Build one trie per group from distinct unsigned fingerprints sorted by group and value.

        Each split between adjacent leaves becomes an internal node. Nodes are built bottom-up by
        merging the subtrees on either side of the split.
        """
        n_leaves = len(groups)
        splits = np.flatnonzero(groups[1:] == groups[:-1])
        powers = np.uint64(1) << np.arange(N_BITS, dtype=np.uint64)
        heights = np.searchsorted(
            powers, fingerprints[splits] ^ fingerprints[splits + 1], side="right"
        )
        children = np.zeros((2, n_leaves + len(splits)), np.intp)
        # Map the first and last leaf of each completed subtree to its root and its opposite end.
        roots = np.arange(n_leaves)
        other_end = np.arange(n_leaves)
        for height in np.unique(heights):
            level = np.flatnonzero(heights == height)
            left = splits[level]
            right = splits[level] + 1
            nodes = n_leaves + level
            children[:, nodes] = roots[left], roots[right]
            first, last = other_end[left], other_end[right]
            roots[first] = roots[last] = nodes
            other_end[first], other_end[last] = last, first
        all_heights = np.concatenate([np.zeros(n_leaves), heights]).astype(np.uint8)
        return cls(
            np.concatenate([fingerprints, fingerprints[splits]]), all_heights, children
        )

    def close_pairs(self, max_distance: int) -> Iterator[np.ndarray]:
        """Yield each trie's leaf pairs within Hamming distance `max_distance`, as (2, n) arrays."""
        # A node paired with itself expands to its children's self-pairs and their cross pair, so
        # starting from all sibling pairs covers the self-join.
        stack = [self.children[:, self.height > 0]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > STEP_PAIRS:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            heights = self.height[pairs]
            suffix_bits = heights.max(axis=0)
            distances = np.bitwise_count(
                (self.bits[pairs[0]] ^ self.bits[pairs[1]]) >> suffix_bits
            )
            within_distance = distances <= max_distance
            if (is_match := within_distance & (suffix_bits == 0)).any():
                yield pairs[:, is_match]
            if (should_expand := within_distance & (suffix_bits > 0)).any():
                higher, lower = np.where(heights[0] >= heights[1], pairs, pairs[::-1])[
                    :, should_expand
                ]
                stack.append(
                    np.stack([self.children[:, higher].ravel(), np.tile(lower, 2)])
                )

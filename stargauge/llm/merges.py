"""Vectorized byte-pair encoding (BPE): tokenize greedily, validate, and re-encode invalid words.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, 2023), so a cheap guess can be validated pairwise.

Token arrays are aligned with the input bytes: a token's id is stored at the position of its first
byte, and its remaining positions hold NONE.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from stargauge.llm.arrays import flatten_bytes, concat_ranges

NONE = -1
# Words are processed in lockstep, so the longest determines the iteration count. Greedy matching
# therefore restarts after this many bytes, and longer words are merged individually.
LOCKSTEP_BYTES = 64
PLACE_BITS = 32


class MergeRules:
    """A BPE vocabulary and its merges in rank order. Rank `len(merges)` means no merge applies."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        triples = [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        self.left, self.right, self.merged = (
            np.array(triples, np.int64).reshape(-1, 3).T.copy()
        )
        self.n_ids = max(ids.values()) + 1
        self.no_merge = len(merges)
        self.pairs = pd.Index(self.left * self.n_ids + self.right)
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        ranks = np.arange(len(merges))
        self.made_by = np.full(self.n_ids, NONE)
        self.made_by[self.merged] = ranks
        max_part_ranks = np.maximum(self.made_by[self.left], self.made_by[self.right])
        if (self.made_by[self.merged] != ranks).any() or (
            max_part_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, after those of its parts"
            )
        self.trie = _Trie(self._reachable(ids))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode the words `data[offsets[i] : offsets[i + 1]]`, which must be non-empty."""
        tokens = self.trie.longest_matches(data, offsets)
        invalid_words = self.failing_words(tokens, offsets)
        self.merge(data, offsets[invalid_words], offsets[invalid_words + 1], tokens)
        return tokens

    def failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        positions = np.flatnonzero(tokens != NONE)
        is_inner = np.ones(len(tokens), bool)
        is_inner[offsets[:-1]] = False
        boundaries = np.flatnonzero(is_inner[positions])
        invalid = boundaries[
            ~self.compatible(
                tokens[positions[boundaries - 1]], tokens[positions[boundaries]]
            )
        ]
        return np.unique(np.searchsorted(offsets, positions[invalid], side="right") - 1)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair is the BPE encoding of its own bytes.

        Merges next to the token boundary are undone in reverse order. A pair is incompatible if a
        merge across the boundary would have preceded the one just undone. Ties go to the leftmost.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), self.no_merge)
        while len(pending):
            merges_across = self._ranks(left, right) < rank_limit
            is_compatible[pending[merges_across]] = False
            left_rank = self.made_by[left]
            right_rank = self.made_by[right]
            undo_rank = np.maximum(left_rank, right_rank)
            remaining = np.flatnonzero(~merges_across & (undo_rank != NONE))
            pending = pending[remaining]
            undo_rank = undo_rank[remaining]
            undo_left = (left_rank > right_rank)[remaining]
            left = np.where(undo_left, self.right[undo_rank], left[remaining])
            right = np.where(undo_left, right[remaining], self.left[undo_rank])
            rank_limit = undo_rank + ~undo_left
        return is_compatible

    def merge(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Encode the byte ranges into `tokens` by repeatedly merging the lowest-ranked pair."""
        is_long = ends - starts > LOCKSTEP_BYTES
        self._merge_in_lockstep(data, starts[~is_long], ends[~is_long], tokens)
        if is_long.any():
            pair_ranks = dict(
                zip(zip(self.left.tolist(), self.right.tolist()), range(self.no_merge))
            )
            merged_ids = self.merged.tolist()
            for start, end in zip(starts[is_long], ends[is_long]):
                word = self.byte_ids[data[start:end]].tolist()
                tokens[start:end] = _merge_by_heap(word, pair_ranks, merged_ids)

    def _merge_in_lockstep(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Apply one merge per unfinished word in each iteration, using a doubly linked list."""
        positions = concat_ranges(starts, ends - starts)
        no_merge_key = self.no_merge << PLACE_BITS
        tokens[positions] = self.byte_ids[data[positions]]
        prev_pos = np.arange(-1, len(data))
        next_pos = np.arange(1, len(data) + 1)
        merge_keys = np.full(len(data) + 1, no_merge_key)

        def update_keys(pos: np.ndarray) -> None:
            merge_keys[pos] = (
                self._ranks(tokens[pos], tokens[next_pos[pos]]) << PLACE_BITS | pos
            )

        update_keys(concat_ranges(starts, ends - starts - 1))
        while len(starts):
            min_keys = np.minimum.reduceat(
                merge_keys, np.column_stack([starts, ends]).ravel()
            )[::2]
            unfinished = np.flatnonzero(min_keys < no_merge_key)
            starts = starts[unfinished]
            ends = ends[unfinished]
            min_keys = min_keys[unfinished]
            pos = min_keys & (2**PLACE_BITS - 1)
            right_pos = next_pos[pos]
            following = next_pos[right_pos]
            tokens[pos], tokens[right_pos] = self.merged[min_keys >> PLACE_BITS], NONE
            next_pos[pos], prev_pos[following] = following, pos
            merge_keys[pos] = merge_keys[right_pos] = no_merge_key
            update_keys(
                np.concatenate([prev_pos[pos[pos > starts]], pos[following < ends]])
            )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left * self.n_ids + right)
        return np.where(ranks < 0, self.no_merge, ranks)

    def _reachable(self, ids: Mapping[bytes, int]) -> dict[bytes, int]:
        """Return the tokens that encode to themselves. Only these can occur in an encoding."""
        data, offsets = flatten_bytes(pa.array(list(ids)))
        tokens = np.full(len(data), NONE)
        self.merge(data, offsets[:-1], offsets[1:], tokens)
        first_ids = tokens[offsets[:-1]].tolist()
        return {
            token: first_id
            for token, first_id in zip(ids, first_ids)
            if first_id == ids[token]
        }


class _Trie:
    """A byte-level trie of tokens. Node 0 is the root, and edge i leads to node i + 1."""

    def __init__(self, ids: Mapping[bytes, int]):
        children: dict[int, int] = {}
        terminal_nodes = []
        for token in ids:
            node = 0
            for byte in token:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self.edges = pd.Index(list(children))
        self.token_at = np.full(len(children) + 1, NONE)
        self.token_at[terminal_nodes] = list(ids.values())

    def longest_matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a candidate tokenization of all words using greedy longest matching."""
        n_chunks = -(-np.diff(offsets) // LOCKSTEP_BYTES)
        starts = np.repeat(offsets[:-1], n_chunks) + LOCKSTEP_BYTES * concat_ranges(
            0, n_chunks
        )
        is_inner = np.ones(len(data) + 1, bool)
        is_inner[starts] = is_inner[-1] = False
        tokens = np.full(len(data), NONE)
        while len(starts):
            ends = starts.copy()
            active = np.arange(len(starts))
            nodes, cursors = np.zeros_like(starts), starts
            while len(active):
                nodes = self.edges.get_indexer(nodes << 8 | data[cursors]) + 1
                cursors = cursors + 1
                token_ids = self.token_at[nodes]
                hits = np.flatnonzero(token_ids != NONE)
                tokens[starts[active[hits]]], ends[active[hits]] = (
                    token_ids[hits],
                    cursors[hits],
                )
                remaining = np.flatnonzero((nodes > 0) & is_inner[cursors])
                active = active[remaining]
                nodes = nodes[remaining]
                cursors = cursors[remaining]
            starts = ends[is_inner[ends]]
        return tokens


def _merge_by_heap(
    word: list[int], pair_ranks: Mapping[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges to a single word of any length in O(n log n) time."""
    tokens, heap = [*word, NONE], []
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 1))

    def get_rank(pos: int) -> int | None:
        return pair_ranks.get((tokens[pos], tokens[next_pos[pos]]))

    def push_pair(pos: int) -> None:
        if (rank := get_rank(pos)) is not None:
            heapq.heappush(heap, rank << PLACE_BITS | pos)

    for pos in range(len(word)):
        push_pair(pos)
    while heap:
        min_rank, pos = divmod(heapq.heappop(heap), 2**PLACE_BITS)
        if get_rank(pos) == min_rank:
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = merged_ids[min_rank], NONE
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            push_pair(prev_pos[pos])
            push_pair(pos)
    return tokens[:-1]

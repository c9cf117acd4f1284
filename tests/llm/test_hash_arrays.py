"""Tests for the sorted hash arrays that store the n-gram model."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from stargauge.llm.arrays import mix64
from stargauge.llm.hash_arrays import HashArrays, Shard


def entries(n_entries: int, usual_share: float) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and two count columns, with about `usual_share` of rows set to (7, 7)."""
    rng = np.random.default_rng(n_entries)
    is_common = rng.random(n_entries) < usual_share
    counts = np.where(is_common, 7, rng.integers(1, 30, (2, n_entries)))
    return np.sort(mix64(np.arange(n_entries))), counts


@pytest.mark.parametrize("usual_share", [0, 0.8, 1])
@pytest.mark.parametrize("n_entries", [0, 1, 63, 64, 65, 257, 5000])
def test_saved_shard_round_trips_and_returns_zeros_for_missing_keys(
    tmp_path, n_entries, usual_share
):
    keys, counts = entries(n_entries, usual_share)
    Shard.build(keys, counts).save(str(tmp_path), 0)
    missing_keys = mix64(np.arange(n_entries, n_entries + 500))
    actual = HashArrays(str(tmp_path), 1).find(np.append(keys, missing_keys))
    assert actual.tolist() == counts.T.tolist() + [[0, 0]] * len(missing_keys)

    shard = Shard.load(str(tmp_path), 0)
    row_frequencies = Counter(dict(zip(map(tuple, shard.rows.tolist()), shard.uses())))
    assert row_frequencies == Counter(map(tuple, counts.T.tolist()))


def test_entries_with_most_common_counts_use_little_memory_beyond_fingerprints():
    keys, counts = entries(100_000, 0.9)
    assert sum(array.nbytes for array in Shard.build(keys, counts)) < 4.8 * len(keys)

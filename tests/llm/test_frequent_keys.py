"""Tests for direct and relayed key counting across blocks, using a Counter as the reference."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from stargauge.llm import frequent_keys, varints
from stargauge.llm.frequent_keys import (
    FAN_OUT,
    KEYS_SCHEMA,
    pack_keys,
    plan_relay_spans,
    count_keys,
)
from stargauge.sources.scratch import materialize
from tests.measures import capture_stages

N_BLOCKS, N_SHARDS, MIN_COUNT = 120, 7, 12


def make_random_blocks() -> dict[int, Counter]:
    """Return key counts for random blocks that share a hot key, plus one with no frequent keys."""
    rng = np.random.default_rng(0)
    block_counts = (
        Counter(b"%d" % n for n in [0, *rng.integers(900, size=80)])
        for _ in range(N_BLOCKS)
    )
    return {
        index << 33: key_counts for index, key_counts in enumerate(block_counts)
    } | {1: Counter([b"alone"])}


def pack_key_counts(key_counts: Counter) -> list:
    counts = np.array([*key_counts.values()])
    offsets = np.array([0, len(key_counts)])
    return [
        column[0].as_py()
        for column in pack_keys(pa.array([*key_counts]), counts, offsets).values()
    ]


def unpack_field(parts: list, field: str) -> list[int]:
    return varints.decode(pa.array([bytes(part[field]) for part in parts])).tolist()


@pytest.mark.parametrize(
    "fan_out", [N_SHARDS, 3, 2], ids=["direct", "one relay", "two relays"]
)
def test_count_keys_returns_frequent_key_ranks_per_block(
    spark, frame, tmp_path, monkeypatch, fan_out
):
    blocks = make_random_blocks()
    n_keys = sum(map(len, blocks.values()))
    totals = sum(blocks.values(), Counter())
    monkeypatch.setattr(frequent_keys, "FAN_OUT", fan_out)
    monkeypatch.setattr(frequent_keys, "SHARD_KEYS", n_keys // (N_SHARDS - 1))
    rows = [
        (block_id, *pack_key_counts(key_counts))
        for block_id, key_counts in blocks.items()
    ]
    blocks_df = materialize(frame(rows, f"block long, {KEYS_SCHEMA}").coalesce(2))
    with capture_stages(spark, tmp_path) as stages:
        result = count_keys(blocks_df, n_keys, 0, MIN_COUNT)
    assert max(stage.rows_shuffled for stage in stages) <= fan_out * len(blocks)

    frequent = {row.rank: (bytes(row.key), row.n) for row in result.frequent.collect()}
    assert sorted(frequent.values()) == sorted(
        item for item in totals.items() if item[1] >= MIN_COUNT
    )
    matches_by_block = dict(result.answers.collect())
    assert len(matches_by_block) == N_BLOCKS
    for block_id, matches in matches_by_block.items():
        position_ranks = zip(
            unpack_field(matches, "places"), unpack_field(matches, "ranks")
        )
        expected = [
            (position, key)
            for position, key in enumerate(blocks[block_id])
            if totals[key] >= MIN_COUNT
        ]
        assert (
            sorted((position, frequent[rank][0]) for position, rank in position_ranks)
            == expected
        )


@pytest.mark.parametrize(
    "n_shards, n_relays",
    [(1, 0), (FAN_OUT, 0), (FAN_OUT + 1, 1), (FAN_OUT**2, 1), (10**7, 2)],
)
def test_relay_spans_respect_fan_out_limit(n_shards, n_relays):
    spans = plan_relay_spans(n_shards)
    assert len(spans) == n_relays
    assert all(
        span <= FAN_OUT * next_span
        for span, next_span in pairwise([n_shards, *spans, 1])
    )
    assert all(span % next_span == 0 for span, next_span in pairwise(spans))

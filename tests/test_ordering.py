"""Tests for exact order statistics and top-N rows per group."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge.operators import ordering
from stargauge.operators.ordering import RankSearch, find_ranks, top_per_group
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("guess", [(-3.0, 3.0), (100.0, 101.0)])
def test_ranks_match_full_sort_regardless_of_initial_bounds(frame, monkeypatch, guess):
    monkeypatch.setattr(ordering, "N_BUCKETS", 16)
    rng = np.random.default_rng(3)
    groups = [
        np.concatenate(
            [rng.normal(size=400), np.full(300, 0.25), [np.nextafter(0.25, 1)]]
        ),
        rng.integers(0, 5, 50).astype(float),
        np.array([]),
    ]
    df = frame(
        [(g, v) for g, values in enumerate(groups) for v in values], "g int, v double"
    )

    def get_target_ranks(n: int) -> list[int]:
        return [1, n // 7, n // 2, n - 1, n]

    results = find_ranks(
        df, "v", [RankSearch(f"g = {g}", get_target_ranks, *guess) for g in range(3)]
    )
    for values, by_rank in zip(map(np.sort, groups), results):
        target_ranks = get_target_ranks(len(values)) if len(values) else []
        assert by_rank == {
            r: (values[r - 1], (values <= values[r - 1]).sum()) for r in target_ranks
        }


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS side", "id")
    top_df = top_per_group(df, "side", [F.desc("id")], 2)
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)

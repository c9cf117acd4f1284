"""Tests for job read costs, and for correctness with broadcast joins disabled."""

from __future__ import annotations

import pytest
from stargauge.queries import preparation
from tests.measures import capture_stages
from tests.split_rules import assert_valid_three_way_split
from tests.support import to_pandas


@pytest.mark.usefixtures("no_broadcast")
def test_three_way_split_is_valid_without_broadcast(spark, odd_dir):
    assert_valid_three_way_split(to_pandas(preparation.three_way_split(spark, odd_dir)))


def test_three_way_split_scans_ratings_fewer_than_nine_times(
    spark, sample_dir, tmp_path
):
    with capture_stages(spark, tmp_path) as stages:
        n_rows = len(to_pandas(preparation.three_way_split(spark, sample_dir)))
    assert sum(stage.rows_read for stage in stages) < 9 * n_rows

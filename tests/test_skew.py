"""Tests that a hot key (a third of all rows) is split across tasks without changing results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators import skew
from stargauge.operators.lookup import (
    BROADCAST_SETTING,
    Lookup,
    aggregate_by_each,
    attach,
)
from stargauge.operators.ordering import number_rows
from stargauge.operators.skew import HotKeys, repeat_rows
from stargauge.operators.sparse import SparseMatrix
from stargauge.sources.scratch import materialize
from tests.support import assert_same_rows, get_physical_plan

N_ROWS = 120_000


@pytest.fixture(autouse=True)
def small_partitions_stay_apart(spark):
    """Disable AQE coalescing, which would merge these small shuffle partitions and hide skew."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_skewed_df(spark, hot_key: str = "7") -> DataFrame:
    """Build `key`/`value` rows, a third of which are exact duplicates keyed by `hot_key`."""
    return spark.range(N_ROWS, numPartitions=24).selectExpr(
        f"if(id % 3 = 0, {hot_key}, 10 + id % 1000) AS key",
        "if(id % 3 = 0, 1, id) AS value",
    )


def max_partition_share(df: DataFrame, partition_col=None) -> float:
    partition_col = F.spark_partition_id() if partition_col is None else partition_col
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


def totals(df: DataFrame) -> DataFrame:
    return df.groupBy("key").agg(
        F.count("*"), *(F.sum(name) for name in df.columns[1:])
    )


def test_detects_only_frequent_keys_as_hot(spark):
    assert [
        row.key for row in HotKeys.find(make_skewed_df(spark), "key").pieces.collect()
    ] == [7]
    assert HotKeys.find(make_skewed_df(spark).filter("key != 7"), "key").pieces is None
    assert HotKeys.find(make_skewed_df(spark).filter("key < 0"), "key").pieces is None


@pytest.mark.parametrize(
    ("hot", "listed"), [("7", "7"), ("NULL", "NULL"), ("NULL", "7")]
)
def test_salted_join_is_balanced_and_matches_broadcast_join(
    request, spark, hot, listed
):
    lookup_df = spark.range(10, 900).selectExpr(
        f"if(id = 10, {listed}, id) AS key", "id AS extra"
    )
    df = make_skewed_df(spark, hot)
    lookup = Lookup.measure(lookup_df, "key")
    broadcast_df = attach(df, lookup)
    request.getfixturevalue("no_broadcast")
    salted_df = attach(df, lookup)
    assert (
        "SortMergeJoin" in get_physical_plan(salted_df)
        and salted_df.columns == broadcast_df.columns
    )
    assert_same_rows(totals(salted_df), totals(broadcast_df))
    assert salted_df.filter("extra = 10").count() == (
        N_ROWS // 3 if hot == listed else 0
    )
    assert max_partition_share(salted_df.filter("extra IS NULL OR extra > 0")) < 0.25


def test_lookups_on_same_join_key_shuffle_input_once(spark, no_broadcast):
    tables = [
        spark.range(900).selectExpr("id AS key", f"id AS {name}") for name in ("a", "b")
    ]
    joined_df = attach(
        make_skewed_df(spark), *(Lookup.measure(table, "key") for table in tables)
    )
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 1 + len(
        tables
    )
    assert joined_df.filter("a = 7 AND b = 7").count() == N_ROWS // 3


def test_salt_is_independent_of_row_order_within_partition(spark):
    df = spark.range(N_ROWS, numPartitions=4).selectExpr(
        "id % 2 AS key", "id AS user_id"
    )
    hot_keys = HotKeys.find(df, "key")
    reordered_df = df.sortWithinPartitions(F.desc("user_id"))
    assert hot_keys.salt(df).exceptAll(hot_keys.salt(reordered_df)).isEmpty()


def test_join_strategy_depends_on_measured_lookup_size(spark, no_broadcast):
    lookup_df = spark.range(100).selectExpr("id AS key", "repeat('x', 10000) AS text")
    lookup = Lookup.materialize(lookup_df, "key")
    assert 1_000_000 < lookup.n_bytes < 1_100_000
    strategies = {
        2_000_000: "BroadcastHashJoin",
        500_000: "ShuffledHashJoin",
        1: "SortMergeJoin",
    }
    for threshold, strategy in strategies.items():
        spark.conf.set(BROADCAST_SETTING, threshold)
        plan = get_physical_plan(attach(spark.range(10).toDF("key"), lookup))
        assert re.search(f"{strategy} .* LeftOuter", plan)


def test_small_input_prefilters_large_lookup_with_semi_join(spark, frame, no_broadcast):
    spark.conf.set(BROADCAST_SETTING, 100_000)
    lookup_df = spark.range(100_000).selectExpr("nullif(id, 3) AS key", "-id AS extra")
    df = frame([(5,), (5,), (None,), (-1,)], "key bigint")
    joined_df = attach(df, Lookup.materialize(lookup_df, "key"))
    assert re.search("BroadcastHashJoin .* LeftSemi", get_physical_plan(joined_df))
    assert_same_rows(joined_df, [(5, -5), (5, -5), (None, -3), (-1, None)])


def test_wide_aggregation_matches_group_by(spark):
    df = make_skewed_df(spark)
    aggregations = {"key": {"n": "count(*)", "total": "sum(value)"}}
    result = aggregate_by_each(
        df, aggregations, wide=HotKeys.find(df, "key"), n_rows="n"
    )
    assert_same_rows(result.lookups["key"].frame, totals(df))
    assert result.grand_totals == {"n_rows": N_ROWS}


def test_sparse_matrix_distributes_hot_row_and_unpersists_on_exit(spark):
    cells_df = materialize(make_skewed_df(spark))
    with SparseMatrix(cells_df, "key") as matrix:
        assert "InMemoryTableScan" in get_physical_plan(matrix.cells)
        assert max_partition_share(matrix.cells) < 0.25
        counts_df = matrix.cells.groupBy("key").count()
        expected_df = cells_df.join(cells_df.groupBy("key").count(), "key")
        assert_same_rows(
            totals(matrix.with_values(by_row=counts_df)), totals(expected_df)
        )
    assert "InMemoryTableScan" not in get_physical_plan(matrix.cells)


def test_repeat_rows_distributes_large_counts_across_partitions(frame, monkeypatch):
    monkeypatch.setattr(skew, "REPEAT_CHUNK", 10)
    counts = {"one": 1, "chunk": 10, "more": 11, "block": 100, "many": 2345}
    repeated_df = repeat_rows(
        frame(counts.items(), "name string, n bigint"), "n", "index"
    )
    assert_same_rows(
        repeated_df, [(name, i + 1) for name in counts for i in range(counts[name])]
    )
    assert max_partition_share(repeated_df) < 0.25


def test_number_rows_splits_duplicates_across_range_partitions(spark):
    numbered_df = number_rows(
        make_skewed_df(spark), [F.col("key"), F.col("value")], "number"
    )
    table = numbered_df.toArrow().sort_by("number")
    assert table["number"].to_pylist() == list(range(1, N_ROWS + 1))
    assert table.equals(table.sort_by([("key", "ascending"), ("value", "ascending")]))
    assert max_partition_share(numbered_df, F.input_file_name()) < 0.25

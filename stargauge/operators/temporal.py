"""Running totals and as-of (point-in-time) joins.

Both use windows partitioned by key. A hot key, even one that holds all rows, is split into time
slices, each initialized with the state carried over from earlier slices. Timestamps are whole
seconds and a history has one row per key and second, so a slice holds at most 131,072 history rows
per key, and three centuries span fewer than 131,072 slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stargauge.operators.skew import SALT, HotKeys
from stargauge.session import run_concurrently

CHANGED_AT = "changed_at"
SLICE_BITS = 17

SLICE = "_slice"
CELL = "_cell"
STATE = "_state"
ASKS = "_asks"


@dataclass(frozen=True)
class History:
    """One row per `key` and `changed_at` second, with the values in effect after that second."""

    frame: DataFrame
    key: str

    @property
    def values(self) -> list[str]:
        """The columns that change over time."""
        return [
            name for name in self.frame.columns if name not in (self.key, CHANGED_AT)
        ]


def running_totals(events: DataFrame, key: str, at: str, **sum_exprs: str) -> DataFrame:
    """Return `History` rows with the cumulative sum per key of each SQL expression in `sum_exprs`.

    Events with a null timestamp in `at` are dropped. `events` is scanned more than once, so it
    should be materialized.
    """

    def sum_by(rows: DataFrame, *group_cols: str) -> DataFrame:
        return rows.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in sum_exprs)
        )

    def with_cumulative_sums(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumns({name: F.sum(name).over(window) for name in sum_exprs})

    aliased_exprs = (f"{expr} AS {name}" for name, expr in sum_exprs.items())
    rows = events.filter(F.isnotnull(at)).selectExpr(
        key, f"{at} AS {CHANGED_AT}", *aliased_exprs
    )
    is_hot = HotKeys.find(rows, key).is_hot()
    # Non-hot keys rarely repeat within a second, so their aggregation and window share one shuffle.
    non_hot_sums = sum_by(rows.filter(~is_hot).repartition(key), key, CHANGED_AT)
    non_hot_totals = with_cumulative_sums(
        non_hot_sums, _cumulative_window([key], CHANGED_AT)
    )

    hot_sums = _with_time_slice(
        sum_by(rows.filter(is_hot), key, CHANGED_AT), is_hot, CHANGED_AT
    )
    slice_offsets = with_cumulative_sums(
        sum_by(hot_sums, key, SLICE), _cumulative_window([key], SLICE, end=-1)
    )
    with_offsets = hot_sums.unionByName(slice_offsets, allowMissingColumns=True)
    hot_totals = with_cumulative_sums(
        with_offsets, _cumulative_window([key, SLICE], F.asc_nulls_first(CHANGED_AT))
    )
    return non_hot_totals.unionByName(
        hot_totals.filter(F.isnotnull(CHANGED_AT)).drop(SLICE)
    )


def join_as_of(rows: DataFrame, at: str, *histories: History) -> DataFrame:
    """Join each row with the latest values of each history strictly before its timestamp in `at`.

    The values are null if the key has no earlier history or the timestamp is null. Key matching is
    null-safe. Every row is preserved and shuffled once per history. The key and timestamp columns
    need additional scans, so `rows` should be materialized.
    """
    joins = run_concurrently(
        rows.sparkSession,
        (partial(_plan_as_of_join, rows, at, history) for history in histories),
    )
    return reduce(DataFrame.transform, joins, rows)


def _plan_as_of_join(
    rows: DataFrame, at: str, history: History
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that joins one history to `rows`, or to the same rows with extra columns.

    Keys with a long history are split into time slices. When too many rows look up the same key
    and slice, e.g. because they share a timestamp, they are salted and that part of the history is
    replicated to each salt bucket.
    """
    key, value_cols = history.key, history.values
    has_long_history = HotKeys.find(history.frame, key).is_hot()
    key_slice_hash = F.xxhash64(key, SLICE)
    probe_keys = _with_time_slice(rows.select(key, at), has_long_history, at)
    hot_slices = HotKeys.find(probe_keys.withColumn(CELL, key_slice_hash), CELL)

    changes = _with_time_slice(history.frame, has_long_history, CHANGED_AT)
    last_values = F.struct(
        *(F.max_by(name, CHANGED_AT).alias(name) for name in value_cols)
    )
    slice_end_states = (
        changes.filter(has_long_history)
        .groupBy(key, SLICE)
        .agg(last_values.alias(STATE))
    )
    probe_slices = probe_keys.filter(has_long_history).select(key, SLICE).distinct()
    slice_start_states = _forward_fill_states(
        probe_slices, slice_end_states, [key], SLICE
    )
    states = changes.select(
        key, SLICE, F.col(CHANGED_AT).alias(at), F.struct(*value_cols).alias(STATE)
    ).unionByName(slice_start_states.withColumn(at, F.shiftleft(SLICE, SLICE_BITS) - 1))
    replicated_states = hot_slices.replicate(
        states.withColumn(CELL, key_slice_hash)
    ).drop(CELL)
    partition_cols = [
        name for name in (key, SLICE, SALT) if name in replicated_states.columns
    ]

    def join(df: DataFrame) -> DataFrame:
        salted = hot_slices.salt(
            _with_time_slice(df, has_long_history, at).withColumn(CELL, key_slice_hash)
        ).drop(CELL)
        return _forward_fill_states(
            salted, replicated_states, partition_cols, at
        ).select(*df.columns, f"{STATE}.*")

    return join


def _forward_fill_states(
    rows: DataFrame, states: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Fill each row with the latest state strictly before it in its window partition."""
    combined = rows.withColumn(ASKS, F.lit(True)).unionByName(
        states, allowMissingColumns=True
    )
    last_state = F.last(STATE, ignorenulls=True).over(
        _cumulative_window(partition_cols, order_col, F.asc_nulls_last(ASKS))
    )
    return combined.withColumn(STATE, last_state).filter(ASKS).drop(ASKS)


def _with_time_slice(rows: DataFrame, is_sliced: Column, at: str) -> DataFrame:
    return rows.withColumn(SLICE, F.when(is_sliced, F.shiftright(at, SLICE_BITS)))


def _cumulative_window(
    partition_cols: Sequence[str], *order_cols: Column | str, end: int = 0
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, end)
    )

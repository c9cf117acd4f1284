"""A sparse matrix in long format, partitioned for repeated multiplication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame

from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.skew import SALT, HotKeys


class NotConverged(ArithmeticError):
    """Raised when an iterative method does not converge to the requested tolerance."""


class SparseMatrix:
    """Matrix cells partitioned once by `row_key` and cached, with hot row keys salted.

    Joining per-row values then shuffles only those values. `cells` should be materialized, since
    partitions are recomputed from it after executor loss. Use the matrix as a context manager.
    """

    def __init__(self, cells: DataFrame, row_key: str, n_partitions: int | None = None):
        self.row_key = row_key
        n_cores = cells.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(n_cores, n_partitions or len(cells.inputFiles()))
        self._hot_columns = cache(partial(HotKeys.find, cells))
        self._hot_rows = HotKeys.find(cells, row_key, n_partitions)
        partition_keys = self._hot_rows.columns
        partitioned = self._hot_rows.salt(cells).repartition(
            n_partitions, *partition_keys
        )
        self._cached = partitioned.sortWithinPartitions(*partition_keys)

    def __enter__(self) -> SparseMatrix:
        # The planner only uses a cached table's partitioning once the cache is materialized.
        self._cached.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self._cached.unpersist()

    @property
    def cells(self) -> DataFrame:
        """The original cells, without the salt column."""
        return self._cached.drop(SALT)

    def with_values(
        self, *by_column: Lookup, by_row: DataFrame | None = None
    ) -> DataFrame:
        """Join the cells with tables that have one row per column key or per row key."""
        return self._joined([] if by_row is None else [by_row], by_column)

    def attach(self, *lookups: Lookup) -> DataFrame:
        """Join lookups like `lookup.attach`. Lookups on the row key do not shuffle the cells."""
        row_lookups = [
            lookup
            for lookup in lookups
            if lookup.key == self.row_key and not lookup.has_null_key
        ]
        other_lookups = [lookup for lookup in lookups if lookup not in row_lookups]
        return self._joined([lookup.frame for lookup in row_lookups], other_lookups)

    def _joined(
        self, by_row: Sequence[DataFrame], by_column: Sequence[Lookup]
    ) -> DataFrame:
        cells = self._cached
        for table in by_row:
            replicated = self._hot_rows.replicate(table).hint("merge")
            cells = cells.join(replicated, self._hot_rows.columns, "left")
        return attach(cells.drop(SALT), *by_column, hot_keys=self._hot_columns)

"""Row numbering, top-N per group and exact order statistics without single-partition sorts."""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stargauge.functions import sql
from stargauge.operators.lookup import Lookup, attach
from stargauge.session import get_shuffle_partitions
from stargauge.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
POSITION_BITS = 33

# Each pass of a rank search narrows the range of values by this factor.
N_BUCKETS = 16_384


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Prepend a column `name` with 1-based row numbers in the given sort order.

    Range partitions are sorted in parallel, then offset by the row counts of earlier partitions.
    The input partition ID breaks ties, so even a large group of equal rows spans several ranges.
    """
    # Fix the partition count: equal rows compress well, so Spark would coalesce their partitions.
    sorted_df = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *order_by, "_source"
        )
        .sortWithinPartitions(*order_by)
    )
    indexed_df = materialize(
        sorted_df.drop("_source").withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_id, {POSITION_BITS}))"
    row_counts = dict(indexed_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    row_number = F.expr(
        f"{sql.element_at_index(offsets, partition_id)} + (_id & {2**POSITION_BITS - 1})"
    )
    return indexed_df.select(row_number.alias(name), *df.columns)


def number_in_groups(
    df: DataFrame, group_key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's 0-based `position` within its group, plus `group_size` and `group_id`.

    Group IDs increase with the group key, nulls first. Unlike a window function, this distributes
    a large group across many tasks. `df` is read twice, so it should be materialized.
    """
    numbered_df = number_rows(df, [F.col(group_key), *order_by], "position")
    agg_exprs = F.min("position").alias("group_id"), F.count("*").alias("group_size")
    group_stats = Lookup.materialize(
        numbered_df.groupBy(group_key).agg(*agg_exprs), group_key
    )
    return attach(numbered_df, group_stats).withColumn(
        "position", F.col("position") - F.col("group_id")
    )


def top_per_group(
    df: DataFrame, group_key: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their `rank`. Spark limits each task to `n` rows
    per group before the shuffle, so a skewed group costs no more than any other."""
    rank = F.row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


@dataclass(frozen=True)
class RankSearch:
    """The ranks to find among the rows that match the SQL predicate `where`.

    `ranks` maps the matching row count to the 1-based target ranks. `low` and `high` estimate the
    value range: accurate bounds save passes, and inaccurate ones do not affect the result.
    """

    where: str
    ranks: Callable[[int], Iterable[int]]
    low: float
    high: float

    def within(
        self, column: str, low: float, high: float, ranks: Sequence[int]
    ) -> RankSearch:
        """Return a search for `ranks` among matching rows with `column` in [`low`, `high`]."""
        in_range = f"{column} BETWEEN {sql.literal(low)} AND {sql.literal(high)}"
        return RankSearch(f"({self.where}) AND {in_range}", lambda _: ranks, low, high)


class RankedValue(NamedTuple):
    """The value at a rank and the number of rows less than or equal to that value."""

    value: float
    n_up_to: int


def find_ranks(
    df: DataFrame, column: str, searches: Sequence[RankSearch]
) -> list[dict[int, RankedValue]]:
    """Compute exact order statistics of a finite numeric column for searches over disjoint rows.

    Each pass builds a bounded-size histogram per search. A rank that falls inside a bucket with
    multiple distinct values is resolved by recursing into it. No input rows are shuffled or sorted.
    """
    results: list[dict[int, RankedValue]] = [{} for _ in searches]
    unresolved: dict[tuple[int, int, float, float], list[int]] = defaultdict(list)
    for index, buckets in _build_histograms(df, column, searches).items():
        end_ranks = list(accumulate(bucket.n for bucket in buckets))
        for rank in searches[index].ranks(end_ranks[-1]):
            bucket_index = bisect.bisect_left(end_ranks, rank)
            bucket, end_rank = buckets[bucket_index], end_ranks[bucket_index]
            if rank == end_rank or bucket.low == bucket.high:
                results[index][rank] = RankedValue(bucket.high, end_rank)
            else:
                offset = end_rank - bucket.n
                unresolved[index, offset, bucket.low, bucket.high].append(rank - offset)
    if not unresolved:
        return results

    bucket_searches = [
        searches[index].within(column, low, high, ranks)
        for (index, _, low, high), ranks in unresolved.items()
    ]
    for (index, offset, _, _), bucket_results in zip(
        unresolved, find_ranks(df, column, bucket_searches)
    ):
        for rank, (value, n_up_to) in bucket_results.items():
            results[index][offset + rank] = RankedValue(value, offset + n_up_to)
    return results


def _build_histograms(
    df: DataFrame, column: str, searches: Sequence[RankSearch]
) -> dict[int, list[Row]]:
    """Return each search's non-empty buckets in ascending order, including underflow and overflow."""
    cases = " ".join(
        f"WHEN {search.where} THEN {index}" for index, search in enumerate(searches)
    )
    low = sql.element_at_index((search.low for search in searches), "search")
    span = sql.element_at_index(
        (search.high - search.low for search in searches), "search"
    )
    bucket_sql = f"floor(greatest(-1, least({N_BUCKETS}, (value - {low}) / {span} * {N_BUCKETS})))"
    buckets = (
        df.selectExpr(f"CASE {cases} END AS search", f"{column} AS value")
        .groupBy("search", F.expr(bucket_sql).alias("bucket"))
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .collect()
    )
    histograms = defaultdict(list)
    for row in sorted(row for row in buckets if row.search is not None):
        histograms[row.search].append(row)
    return histograms

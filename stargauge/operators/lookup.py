"""Scalable many-to-one lookup joins.

Catalogues and effect tables grow with the data, so the join strategy depends on their measured
size. Small lookups are broadcast. Large ones use a shuffle join that salts the hot keys of the
many side.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stargauge.operators.skew import SALT, HotKeys
from stargauge.session import run_concurrently, get_shuffle_partitions
from stargauge.sources.scratch import (
    WORD_BYTES,
    materialize,
    materialize_observing,
    row_size_sql,
)
from stargauge.sources.store import Version

BROADCAST_SETTING = "spark.stargauge.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Pruning a lookup is worthwhile if the required keys take less than this fraction of its size.
KEY_PRUNING_RATIO = 0.05


def can_broadcast(spark: SparkSession, n_bytes: float) -> bool:
    """Return whether a table of this in-memory size can be broadcast."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return not broadcast_disabled and _fits_in_memory(spark, n_bytes)


def _fits_in_memory(spark: SparkSession, n_bytes: float) -> bool:
    return n_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per `key` and an in-memory size of at most `n_bytes`.

    Null-safe joins are significantly slower, so they are only used when `has_null_key` is set.
    """

    frame: DataFrame
    key: str
    n_bytes: int
    has_null_key: bool

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> Lookup:
        """Build a lookup by scanning `df` for its statistics. It should be cheap to re-read."""
        return cls(
            df, key, *df.selectExpr(_lookup_stats_sql(df.schema, key)).first()[0]
        )

    @classmethod
    def materialize(cls, df: DataFrame, key: str) -> Lookup:
        """Materialize `df` as a lookup, collecting its statistics during the write."""
        materialized_df, metrics = materialize_observing(
            df, measures=_lookup_stats_sql(df.schema, key)
        )
        return cls(materialized_df, key, *metrics["measures"])

    @classmethod
    def stored(cls, version: Version, table_name: str, key: str) -> Lookup:
        """Load a lookup from a store version, using the statistics recorded at write time."""
        df = version.table(table_name)
        metadata = version.tables[table_name]
        return cls(df, key, metadata.n_bytes, key in metadata.null_columns)

    def narrow(self, *columns: str) -> Lookup:
        """Select the key and these SQL expressions, which must not increase the row size."""
        return replace(self, frame=self.frame.selectExpr(self.key, *columns))


def attach(
    rows: DataFrame,
    *lookups: Lookup,
    reused: bool = False,
    hot_keys: Callable[[str], HotKeys] | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join each lookup to `rows` on its key. Null keys match each other.

    Set `reused` if the result will be read multiple times, so that shuffle joins run only once.
    Callers that join the same rows repeatedly can supply precomputed `hot_keys`. If `rows` is
    expensive to compute, pass a cheaper DataFrame with the same keys as `keys_from` to scan instead.
    """
    keys_df = rows if keys_from is None else keys_from
    spark, hot_keys = rows.sparkSession, hot_keys or partial(HotKeys.find, keys_df)
    broadcast_lookups = [
        lookup for lookup in lookups if can_broadcast(spark, lookup.n_bytes)
    ]
    shuffle_lookups = [lookup for lookup in lookups if lookup not in broadcast_lookups]
    shuffle_keys = dict.fromkeys(lookup.key for lookup in shuffle_lookups)
    joined_df = rows
    for skew in run_concurrently(
        spark, (partial(hot_keys, key) for key in shuffle_keys)
    ):
        key_lookups = (lookup for lookup in shuffle_lookups if lookup.key == skew.key)
        pruned_lookups = [
            _prune_unused_keys(lookup, keys_df, skew.estimated_rows)
            for lookup in key_lookups
        ]
        joined_df = _salted_join(joined_df, pruned_lookups, skew)
    if shuffle_lookups and reused:
        joined_df = materialize(joined_df)
    for lookup in broadcast_lookups:
        joined_df = _left_join(
            joined_df, F.broadcast(lookup.frame), [lookup.key], lookup.has_null_key
        )
    return joined_df


class AggregationResult(NamedTuple):
    """One lookup per grouping key, plus grand totals computed over the first lookup."""

    lookups: dict[str, Lookup]
    grand_totals: dict[str, Any]


def aggregate_by_each(
    rows: DataFrame,
    aggregates: Mapping[str, Mapping[str, str]],
    having: str = "true",
    wide: HotKeys | None = None,
    **grand_totals: str,
) -> AggregationResult:
    """Aggregate `rows` by each key separately in one pass and materialize the results as lookups.

    `aggregates` maps each key to its output columns and their SQL expressions. `grand_totals` are
    SQL expressions summed over the first key's result. When grouping by a single key produces rows
    much wider than the input, pass that key's hot keys as `wide`.
    """
    keys = list(aggregates)
    agg_exprs = [
        F.expr(f"{sql} AS {name}")
        for key in keys
        for name, sql in aggregates[key].items()
    ]
    key_filters = {
        key: f"_grouped_by = {keys.index(key)}" if keys[1:] else "true" for key in keys
    }
    if len(keys) > 1:
        cases = " ".join(
            f"WHEN grouping({key}) = 0 THEN {keys.index(key)}" for key in keys
        )
        grouping_sets = rows.groupingSets([[key] for key in keys], *keys)
        aggregated_df = grouping_sets.agg(
            F.expr(f"CASE {cases} END AS _grouped_by"), *agg_exprs
        )
    elif wide:
        aggregated_df = wide.aggregate_wide(
            rows, lambda df: df.groupBy(*keys).agg(*agg_exprs)
        )
    else:
        aggregated_df = rows.groupBy(*keys).agg(*agg_exprs)

    first_key_filter = key_filters[keys[0]]
    metric_exprs = {
        name: f"sum(if({first_key_filter}, {sql}, NULL))"
        for name, sql in grand_totals.items()
    }
    for key in keys:
        schema = StructType(
            [aggregated_df.schema[name] for name in (key, *aggregates[key])]
        )
        metric_exprs[f"_{key}"] = _lookup_stats_sql(schema, key, key_filters[key])
    materialized_df, metrics = materialize_observing(
        aggregated_df.filter(having), **metric_exprs
    )
    lookup_dfs = {
        key: materialized_df.filter(key_filters[key]).select(key, *aggregates[key])
        for key in keys
    }
    lookups = {key: Lookup(lookup_dfs[key], key, *metrics[f"_{key}"]) for key in keys}
    return AggregationResult(lookups, {name: metrics[name] for name in grand_totals})


def _lookup_stats_sql(schema: StructType, key: str, condition: str = "true") -> str:
    """Build the SQL aggregate that computes a lookup's `n_bytes` and `has_null_key`."""
    size_sql = f"coalesce(sum(if({condition}, {row_size_sql(schema)}, 0)), 0)"
    return f"struct({size_sql}, count_if({condition} AND {key} IS NULL) > 0)"


def _prune_unused_keys(
    lookup: Lookup, rows: DataFrame, estimated_rows: float
) -> Lookup:
    """Drop unreferenced lookup keys before the shuffle if `rows` is small, e.g. a micro-batch."""
    spark = rows.sparkSession
    key = lookup.key
    estimated_bytes = 2 * WORD_BYTES * estimated_rows
    if estimated_bytes > KEY_PRUNING_RATIO * lookup.n_bytes or not can_broadcast(
        spark, estimated_bytes
    ):
        return lookup
    required_keys = Lookup.measure(rows.select(F.col(key).alias("_wanted")), "_wanted")
    if not can_broadcast(spark, required_keys.n_bytes):
        return lookup
    pruned_df = lookup.frame.join(
        F.broadcast(required_keys.frame), F.expr(f"{key} <=> _wanted"), "left_semi"
    )
    return replace(lookup, frame=pruned_df)


def _salted_join(
    rows: DataFrame, lookups: Sequence[Lookup], hot_keys: HotKeys
) -> DataFrame:
    """Join lookups that share a join key using a single salted shuffle of `rows`.

    A shuffle hash join avoids sorting the rows, but requires small lookup partitions.
    """
    spark = rows.sparkSession
    joined_df = hot_keys.salt(rows)
    for lookup in lookups:
        use_hash_join = _fits_in_memory(
            spark, lookup.n_bytes / get_shuffle_partitions(spark)
        )
        lookup_df = hot_keys.replicate(lookup.frame).hint(
            "shuffle_hash" if use_hash_join else "merge"
        )
        joined_df = _left_join(
            joined_df, lookup_df, hot_keys.columns, lookup.has_null_key
        )
    return joined_df.drop(SALT)


def _left_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], null_safe: bool
) -> DataFrame:
    key_aliases = {key: f"_matched_{key}" for key in join_keys}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), "left"
    )
    return joined_df.drop(*key_aliases.values())

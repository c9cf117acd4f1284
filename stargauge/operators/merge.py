"""Incremental upserts into stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.lookup import can_broadcast
from stargauge.sources.store import Store, Version
from stargauge.sources.tables import RATING_COLUMNS

# Compact pending changes into the base table once they exceed this fraction of its row count.
COMPACTION_RATIO = 0.25


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `precedence` values for each key. Nulls sort lowest.

    Partial aggregation reduces each task's data to one row per key before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *precedence)]
    deduplicated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*precedence, *other_columns)).alias("_winner")
    )
    return deduplicated_df.select(*keys, "_winner.*").select(*df.columns)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the highest-precedence row ever merged for each key.

    Merges are therefore idempotent and independent of ordering and batching. Each merge writes only
    its own rows, and the base table is rewritten only once enough changes have accumulated, so the
    cost per batch scales with the batch size rather than the table size.
    """

    store: Store
    keys: Sequence[str]
    precedence: Sequence[str]

    def replace(self, df: DataFrame, **facts: Any) -> None:
        """Overwrite the table with the deduplicated rows of `df`."""
        with self.store.publish(**facts) as draft:
            draft.write("base", self._winners(df))

    def merge(self, changes_df: DataFrame, **facts: Any) -> None:
        """Atomically upsert a batch of changes and update the store's metadata with `facts`."""
        current = self.store.latest()
        if current is None:
            self.replace(changes_df, **facts)
            return
        with self.store.publish(**current.facts | facts) as draft:
            draft.tables["base"] = current.tables["base"]
            draft.append("pending", self._winners(changes_df), current)
        if (
            draft.tables["pending"].n_rows
            > COMPACTION_RATIO * draft.tables["base"].n_rows
        ):
            self._fold(draft)

    def settle(self) -> None:
        """Compact pending changes that cannot be broadcast, so reads do not shuffle the base."""
        current = self.store.load()
        pending_metadata = current.tables.get("pending")
        if pending_metadata and not can_broadcast(
            current.spark, pending_metadata.n_bytes
        ):
            self._fold(current)

    def read(self) -> DataFrame:
        """Return the table as of the last committed merge."""
        return self._resolve(self.store.load())

    def _fold(self, version: Version) -> None:
        with self.store.publish(**version.facts) as compacted:
            compacted.write("base", self._resolve(version))

    def _resolve(self, version: Version) -> DataFrame:
        base_df = version.table("base")
        if "pending" not in version.tables:
            return base_df
        pending_df = version.table("pending")
        if not can_broadcast(version.spark, version.tables["pending"].n_bytes):
            return self._winners(base_df.unionByName(pending_df))
        changed_keys_df = F.broadcast(pending_df.select(*self.keys))
        condition = [base_df[key].eqNullSafe(changed_keys_df[key]) for key in self.keys]
        candidates_df = base_df.join(
            changed_keys_df, condition, "left_semi"
        ).unionByName(pending_df)
        return base_df.join(changed_keys_df, condition, "left_anti").unionByName(
            self._winners(candidates_df)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_precedence(df, self.keys, self.precedence)


def latest_ratings_table(store: Store) -> KeyedTable:
    """Return the table of latest ratings per user and movie. `feed_id` breaks timestamp ties."""
    return KeyedTable(store, ("user_id", "movie_id"), ("rated_at", "feed_id", "rating"))


def merge_feed(
    store: Store, initial_df: DataFrame, initial_id: str, feed_df: DataFrame
) -> DataFrame:
    """Upsert valid feed ratings into the latest ratings table and return the updated table.

    The valid ratings in `initial_df` are also merged, unless `initial_id` matches the previous call.
    """
    table = latest_ratings_table(store)
    current = store.latest()
    changes_df = feed_df.select(*RATING_COLUMNS, "feed_id")
    if current is None or current.facts.get("starting") != initial_id:
        null_feed_id = F.lit(None).cast("bigint").alias("feed_id")
        changes_df = initial_df.select(*RATING_COLUMNS, null_feed_id).unionByName(
            changes_df
        )
    table.merge(changes_df, starting=initial_id)
    table.settle()
    return table.read()


def merge_delivery(
    store: Store, initial_df: DataFrame, initial_id: str, delivery_df: DataFrame
) -> DataFrame:
    """Upsert delivered movies into the stored catalogue and return it with an `outcome` column.

    The first call stores `initial_df` as the catalogue. If `initial_id` later changes, only entries
    added or modified in `initial_df` since then are applied, which preserves earlier deliveries.
    """
    current = store.latest()
    if current is None or current.facts.get("starting") != initial_id:
        with store.publish(starting=initial_id) as draft:
            draft.write("starting", initial_df)
            draft.tables["movies"] = draft.tables["starting"]
            if current and "starting" in current.tables:
                changes_df = draft.table("starting").subtract(current.table("starting"))
                draft.write(
                    "movies", merge_catalogue(current.table("movies"), changes_df)
                )
        current = draft
    with store.publish(starting=initial_id) as draft:
        draft.tables["starting"] = current.tables["starting"]
        draft.write("movies", merge_catalogue(current.table("movies"), delivery_df))
    return store.load().table("movies")


def merge_catalogue(catalogue_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert `changes_df` into `catalogue_df` and label each movie with its merge `outcome`."""

    def nest_attributes(movies_df: DataFrame, alias: str) -> DataFrame:
        return movies_df.select("movie_id", F.struct("title", "genres").alias(alias))

    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        nest_attributes(catalogue_df, "old")
        .join(nest_attributes(changes_df, "new"), "movie_id", "full")
        .select(
            "movie_id", F.coalesce(new, old).alias("entry"), outcome.alias("outcome")
        )
        .select("movie_id", "entry.*", "outcome")
    )

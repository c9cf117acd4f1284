"""Incremental updates to the movie and user model without a full refit."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions import sql
from stargauge.functions.stats import shrunk_mean
from stargauge.models.additive import AdditiveModel, Term
from stargauge.models.effects import DEFAULT_LAMBDA
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.prepare import valid_messages
from stargauge.session import run_concurrently
from stargauge.sources.scratch import materialize_observing, release
from stargauge.sources.store import DraftVersion, Store, Version

# Stored sums are sorted by movie hash bucket so Parquet reads can skip unaffected buckets.
N_BUCKETS = 2**14
BUCKET_EXPR = f"int(pmod(xxhash64(movie_id), {N_BUCKETS})) AS bucket"
TABLE_KEYS = {
    "pairs": ["bucket", "movie_id", "user_id"],
    "movies": ["bucket", "movie_id"],
    "users": ["user_id"],
    "messages": ["feed_id"],
}


@dataclass(frozen=True)
class IncrementalModel:
    """Persisted, regularized movie and user effects that match a full refit after every batch.

    Every effect depends on the global mean, so the mean is factored out of the stored state. A
    movie with n ratings that sum to s has the effect `(s - n * mean) / (n + lam)`, so each of its
    ratings has the residual

        (rating - s / (n + lam)) - mean * lam / (n + lam)  =  offset - mean * weight.

    User rows store sums of these offsets and weights. Each batch adds its own ratings and corrects
    the sums only for existing ratings of the affected movies. It reads only those movies' buckets
    and appends only deltas, which are summed on read.
    """

    store: Store

    def start(self, ratings: DataFrame, lam: float = DEFAULT_LAMBDA) -> None:
        """Fit a model on the given valid ratings, replacing the stored one."""
        self._absorb(
            ratings.withColumn("feed_id", F.lit(None).cast("bigint")), None, lam
        )

    def add(self, messages: DataFrame) -> None:
        """Apply a batch of feed messages atomically. Redelivered messages are counted only once."""
        current = self.store.load()
        min_id, max_id = messages.agg(F.min("feed_id"), F.max("feed_id")).first()
        processed = current.table("messages").filter(
            F.col("feed_id").between(min_id, max_id)
        )
        new_messages = valid_messages(messages).join(processed, "feed_id", "left_anti")
        self._absorb(new_messages, current, current.facts["lam"])

    def load(self) -> AdditiveModel:
        """Load the model as of the last committed batch."""
        version = self.store.load()
        lam, total, n_ratings = (
            version.facts[name] for name in ("lam", "total", "n_ratings")
        )
        mean = total / n_ratings if n_ratings else None

        def load_term(
            name: str, table: str, key: str, offset_col: str, weight_col: str
        ) -> Term:
            residual_sum = F.col(offset_col) - F.lit(mean).cast("double") * F.col(
                weight_col
            )
            estimate = shrunk_mean(residual_sum, F.col("n"), lam).alias(name)
            stored = Lookup.stored(version, table, key)
            sums = _sum_by_keys(TABLE_KEYS[table], stored.frame)
            return Term(
                name, lam, replace(stored, frame=sums.select(key, "n", estimate))
            )

        movie_term = load_term("bi", "movies", "movie_id", "total", "n")
        user_term = load_term("bu", "users", "user_id", "offset", "weight")
        return AdditiveModel(mean, n_ratings, (movie_term, user_term))

    def _absorb(self, ratings: DataFrame, previous: Version | None, lam: float) -> None:
        columns = (
            "user_id",
            "movie_id",
            "feed_id",
            BUCKET_EXPR,
            "1L AS n",
            "rating AS total",
        )
        batch, metrics = materialize_observing(
            ratings.selectExpr(*columns),
            n_ratings="count(*)",
            total="coalesce(sum(total), 0)",
            buckets="collect_set(bucket)",
        )
        bucket_filter = sql.is_in("bucket", metrics.pop("buckets"))
        if metrics["n_ratings"] or previous is None:
            movie_totals = Lookup.materialize(
                _aggregate_affected_movies(batch, previous, bucket_filter), "movie_id"
            )
            existing_pairs = (
                previous.table("pairs").filter(bucket_filter) if previous else None
            )
            deltas = {
                "pairs": batch.select(*TABLE_KEYS["pairs"], "n"),
                "movies": batch.select(*TABLE_KEYS["movies"], "n", "total"),
                "users": _user_sums(batch, existing_pairs, movie_totals, lam),
                "messages": batch.filter("feed_id IS NOT NULL").select("feed_id", "n"),
            }
            if previous:
                metrics = {
                    name: metrics[name] + previous.facts[name] for name in metrics
                }
            with self.store.publish(lam=lam, **metrics) as draft:
                jobs = (
                    partial(_append, draft, previous, *delta)
                    for delta in deltas.items()
                )
                run_concurrently(draft.spark, jobs)
            release(movie_totals.frame)
        release(batch)


def _append(
    draft: DraftVersion, previous: Version | None, table: str, rows: DataFrame
) -> None:
    keys = TABLE_KEYS[table]

    def aggregate_and_sort(df: DataFrame) -> DataFrame:
        return (
            _sum_by_keys(keys, df).repartitionByRange(*keys).sortWithinPartitions(keys)
        )

    draft.append(table, rows, previous, aggregate_and_sort)


def _aggregate_affected_movies(
    batch: DataFrame, previous: Version | None, bucket_filter: str
) -> DataFrame:
    """Return cumulative and batch-only rating counts and sums for each movie in the batch."""
    rows = batch.selectExpr(
        "movie_id", "n", "total", "n AS new_n", "total AS new_total"
    )
    if previous:
        stored = previous.table("movies").filter(bucket_filter).drop("bucket")
        rows = rows.unionByName(stored, allowMissingColumns=True)
    sums = _sum_by_keys(["movie_id"], rows).filter("new_n > 0")
    return sums.withColumnsRenamed({"n": "movie_n", "total": "movie_total"})


def _user_sums(
    batch: DataFrame, existing_pairs: DataFrame | None, movie_totals: Lookup, lam: float
) -> DataFrame:
    """Return deltas to the user sums: the batch's ratings plus corrections for `existing_pairs`."""

    def compute_contributions(count_sql: str, total_sql: str) -> tuple[Column, Column]:
        """Return a movie's contribution to the offset and weight of each of its ratings."""
        return -shrunk_mean(F.expr(total_sql), F.expr(count_sql), lam), lam / (
            F.expr(count_sql) + lam
        )

    def select_deltas(
        rows: DataFrame, n: Column, offset: Column, weight: Column
    ) -> DataFrame:
        return rows.select(
            "user_id", n.alias("n"), offset.alias("offset"), weight.alias("weight")
        )

    n, (offset, weight) = F.col("n"), compute_contributions("movie_n", "movie_total")
    additions = select_deltas(
        attach(batch, movie_totals), n, F.col("total") + offset, weight
    )
    if existing_pairs is None:
        return additions
    old_offset, old_weight = compute_contributions(
        "movie_n - new_n", "movie_total - new_total"
    )
    affected = attach(existing_pairs, movie_totals).filter("movie_n IS NOT NULL")
    corrections = select_deltas(
        affected, F.lit(0), n * (offset - old_offset), n * (weight - old_weight)
    )
    return additions.unionByName(corrections)


def _sum_by_keys(keys: list[str], rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in rows.columns if name not in keys)
    return rows.groupBy(keys).agg(*sums)


def split_by_arrival_time(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a feed into consecutive arrival-time windows of equal length."""
    arrival = F.unix_seconds("received_at")
    min_ts, max_ts = feed.agg(
        F.zeroifnull(F.min(arrival)), F.zeroifnull(F.max(arrival))
    ).first()
    interval = (max_ts - min_ts) // n_batches + 1
    bounds = [
        F.timestamp_seconds(F.lit(min_ts + i * interval)) for i in range(n_batches + 1)
    ]
    received_at = F.col("received_at")
    return [
        feed.filter((received_at >= a) & (received_at < b))
        for a, b in zip(bounds, bounds[1:])
    ]


def fold_in_users(
    movies: AdditiveModel,
    known_users: DataFrame,
    ratings: DataFrame,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Estimate `bu` for users in `ratings` but not in `known_users`, holding the movie model
    fixed. `n_new_movie` counts their ratings of unseen movies, whose effect is treated as zero.
    """
    n = F.count("*")
    return (
        movies.predict(ratings, missing_as_zero=True)
        .groupBy("user_id")
        .agg(
            n.alias("n"),
            F.count_if(F.isnull("bi")).alias("n_new_movie"),
            shrunk_mean(F.sum(F.col("rating") - F.col("pred")), n, lam).alias("bu"),
        )
        .join(known_users.select("user_id").distinct(), "user_id", "left_anti")
    )

"""Prepare model training data from a rating log and a movie catalogue."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.calendar import utc_year
from stargauge.functions.stats import is_valid_rating
from stargauge.functions.text import split_tags, release_year
from stargauge.operators.blocks import count_blocks
from stargauge.operators.lookup import Lookup, attach, can_broadcast
from stargauge.operators.packed import PackedRows, should_pack
from stargauge.operators.skew import HotKeys
from stargauge.operators.sparse import SparseMatrix

# Matches ratings given in or after the movie's release year. Excludes ratings with a null age.
RELEASED = "age_rating >= 0"


def is_valid() -> Column:
    """Return a predicate for rows with a valid rating value and a non-null timestamp."""
    return is_valid_rating(F.col("rating")) & F.col("rated_at").isNotNull()


def valid_ratings(ratings_df: DataFrame) -> DataFrame:
    """Filter to valid ratings, keeping duplicates."""
    return ratings_df.filter(is_valid())


def valid_messages(feed_df: DataFrame) -> DataFrame:
    """Return a batch or streaming feed's valid rows, dropping duplicates however late they arrive."""
    return valid_ratings(feed_df).dropDuplicates(["feed_id"])


def union_sets(
    datasets: Mapping[str | int, DataFrame], label_column: str = "split"
) -> DataFrame:
    """Union the datasets, keeping duplicates, with each row's dataset name in `label_column`."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_column), "*") for name, df in datasets.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def movie_catalogue(movies_df: DataFrame, *text_columns: str) -> Lookup:
    """Build a lookup of `text_columns` and `release_year`, parsed per movie rather than per rating."""
    year = release_year(F.col("title")).alias("release_year")
    return Lookup.measure(movies_df.select("movie_id", *text_columns, year), "movie_id")


def age_at(epoch_seconds: Column, release_year_col: Column) -> Column:
    """Return a movie's age in calendar years at a timestamp, negative before the release year."""
    return utc_year(epoch_seconds) - release_year_col


def enrich_ratings(ratings_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Add title, genres, rating year, release year and movie age, keeping unmatched ratings."""
    rated_at = F.col("rated_at")
    release_year_col = F.col("release_year")
    return attach(ratings_df, movie_catalogue(movies_df, "title", "genres")).select(
        *ratings_df.columns,
        "title",
        "genres",
        utc_year(rated_at).alias("rating_year"),
        release_year_col,
        age_at(rated_at, release_year_col).alias("age_rating"),
    )


def with_movie_features(
    df: DataFrame, catalogue: Lookup, at: str = "rated_at", reused: bool = False
) -> DataFrame:
    """Join the catalogue, replacing `release_year` with `age_rating` as of timestamp column `at`."""
    return _with_age(attach(df, catalogue, reused=reused), at)


def attach_with_features(
    df: DataFrame,
    catalogue: Lookup,
    *lookups: Lookup,
    at: str = "rated_at",
    hot_keys: Callable[[str], HotKeys] | None = None,
) -> DataFrame:
    """Combine `with_movie_features` and `attach` so that rows are shuffled by movie only once.

    The year is extracted first, so the full timestamp is shuffled only if the caller reads it.
    """
    direct_lookups = [lookup for lookup in lookups if lookup.key in df.columns]
    feature_lookups = [lookup for lookup in lookups if lookup.key not in df.columns]
    with_year_df = df.withColumn("_year", utc_year(F.col(at)))
    return attach(
        _with_age_from_years(
            attach(with_year_df, catalogue, *direct_lookups, hot_keys=hot_keys)
        ),
        *feature_lookups,
    )


@dataclass(frozen=True)
class TrainingSet:
    """Valid training ratings and an optional catalogue still to be joined for genres and age.

    Joining a large catalogue is deferred so that it can share a shuffle with the per-movie totals.
    """

    ratings: DataFrame
    catalogue: Lookup | None = None
    layout: PackedRows | SparseMatrix | None = None

    @classmethod
    def of(cls, train: TrainingData, catalogue: Lookup | None = None) -> TrainingSet:
        """Wrap ratings in a training set, joining the catalogue up front if it can be broadcast."""
        if isinstance(train, TrainingSet):
            return train
        if catalogue and can_broadcast(train.sparkSession, catalogue.n_bytes):
            return cls(with_movie_features(train, catalogue))
        return cls(train, catalogue)

    @contextmanager
    def laid_out(self, unused_columns: Collection[str] = ()) -> Iterator[TrainingSet]:
        """Yield the set partitioned by movie for reuse across passes, without `unused_columns`.

        Rows are clustered by movie, so columns joined on the movie ID compress well.
        A set that has no catalogue or is already partitioned is yielded unchanged.
        """
        if self.catalogue is None or self.layout:
            yield self
            return
        df = self.ratings.withColumn("_year", utc_year(F.col("rated_at"))).drop(
            *unused_columns
        )
        n_rows = df.count()
        n_blocks = count_blocks(df.sparkSession, n_rows)
        if should_pack(n_rows):
            hot_keys = HotKeys.find(df, "movie_id", n_blocks)
            layout = PackedRows(df, hot_keys, n_blocks, runs="movie_id")
        else:
            layout = SparseMatrix(df, "movie_id", n_blocks)
        catalogue = replace(
            self.catalogue, frame=self.catalogue.frame.drop(*unused_columns)
        )
        with layout:
            yield replace(self, catalogue=catalogue, layout=layout)

    def prepared(
        self, *lookups: Lookup, hot_keys: Callable[[str], HotKeys] | None = None
    ) -> DataFrame:
        """Return the ratings joined with movie features and the given lookups."""
        if self.catalogue is None:
            return attach(self.ratings, *lookups, hot_keys=hot_keys)
        if self.layout is None:
            return attach_with_features(
                self.ratings, self.catalogue, *lookups, hot_keys=hot_keys
            )
        direct_lookups = [
            lookup for lookup in lookups if lookup.key in self.ratings.columns
        ]
        feature_lookups = [
            lookup for lookup in lookups if lookup.key not in self.ratings.columns
        ]
        return attach(
            _with_age_from_years(self.layout.attach(self.catalogue, *direct_lookups)),
            *feature_lookups,
        )

    def by_movie(self) -> DataFrame:
        """Return rows with movie features, a rating count in `_n` and a rating sum in `rating`."""
        if self.catalogue is None or self.layout:
            return self.prepared().withColumn("_n", F.lit(1).cast("bigint"))
        yearly_df = self.ratings.groupBy(
            "movie_id", utc_year(F.col("rated_at")).alias("_year")
        ).agg(
            *map(
                F.expr,
                [
                    "count(*) AS _n",
                    "sum(rating) AS rating",
                    "min(rated_at) AS rated_at",
                ],
            )
        )
        # Each movie has one row per year, so there are no hot keys.
        joined_df = attach(
            yearly_df, self.catalogue, hot_keys=lambda key: HotKeys(key, None, math.inf)
        )
        return _with_age(joined_df, "rated_at")


TrainingData = DataFrame | TrainingSet


def _with_age(df: DataFrame, at: str) -> DataFrame:
    age = age_at(F.col(at), F.col("release_year"))
    return df.withColumn("age_rating", age).drop("release_year")


def _with_age_from_years(df: DataFrame) -> DataFrame:
    age = F.col("_year") - F.col("release_year")
    return df.withColumn("age_rating", age).drop("_year", "release_year")


def explode_tags(df: DataFrame) -> DataFrame:
    """Explode `genres` into `tag` rows with a 1-based `tag_index`. Null genres yield a null tag."""
    tags = F.posexplode_outer(split_tags(F.col("genres"))).alias("tag_index", "tag")
    return (
        df.select("*", tags)
        .withColumn("tag_index", F.col("tag_index") + 1)
        .drop("genres")
    )

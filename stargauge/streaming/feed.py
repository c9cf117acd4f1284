"""Streaming jobs that incrementally maintain tables from the rating feed.

None of them sets a watermark, so late-arriving ratings are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.calendar import SECONDS_PER_WEEK, round_time
from stargauge.functions.stats import shrunk_mean
from stargauge.models.effects import MOVIE_LAMBDA
from stargauge.operators.merge import KeyedTable, latest_ratings_table
from stargauge.operators.prepare import valid_messages, valid_ratings
from stargauge.sources.tables import RATING_COLUMNS
from stargauge.streaming.job import MergingJob

# A rating is late if it arrives more than this many seconds after its event time.
LATENESS_THRESHOLD = SECONDS_PER_WEEK


class LatestRatings(MergingJob):
    """Upserts the latest rating per user and movie. Upserts are idempotent and need no state."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return valid_ratings(stream_df).select(*RATING_COLUMNS, "feed_id")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_ratings_table(self.store).merge(batch_df)

    def read(self) -> DataFrame:
        return latest_ratings_table(self.store).read()


class RunningTotals(MergingJob):
    """Base class for streaming aggregations that upsert updated rows into a stored table.

    A group's count `n` increases monotonically, so the row with the highest `n` is the latest.
    """

    output_mode = "update"
    key: str

    @property
    def totals(self) -> KeyedTable:
        """The keyed table that stores the aggregates."""
        return KeyedTable(self.store, [self.key], ["n"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.merge(batch_df)


class MovieEffects(RunningTotals):
    """Tracks the global mean rating and each movie's regularized effect.

    Only counts and sums are stored. Effects are computed on read, since each new rating changes
    all of them.
    """

    key = "movie_id"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        by_movie = valid_messages(stream_df).groupBy(self.key)
        return by_movie.agg(F.count("*").alias("n"), F.sum("rating").alias("total"))

    def read(self, lam: float = MOVIE_LAMBDA) -> DataFrame:
        totals_df = self.totals.read()
        n = F.col("n")
        total = F.col("total")
        mu = F.lit(totals_df.agg(F.sum(total) / F.sum(n)).first()[0]).cast("double")
        return totals_df.select(
            self.key,
            n,
            (total / n).alias("mean_rating"),
            mu.alias("mu"),
            shrunk_mean(total - n * mu, n, lam).alias("bi"),
        )


class WeeklyTrend(RunningTotals):
    """Averages ratings by event time rounded to the nearest Sunday. Late data updates past weeks."""

    key = "week_start"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        rated_at = F.col("rated_at")
        is_late = F.col("received_at") > F.timestamp_seconds(
            rated_at + LATENESS_THRESHOLD
        )
        return (
            valid_messages(stream_df)
            .groupBy(round_time(rated_at, "week").alias(self.key))
            .agg(
                F.count("*").alias("n"),
                F.count_if(is_late).alias("n_late"),
                F.avg("rating").alias("mean_rating"),
            )
        )

    def read(self) -> DataFrame:
        return self.totals.read()

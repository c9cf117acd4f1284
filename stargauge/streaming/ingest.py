"""Incremental ingestion of rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.operators.lookup import Lookup
from stargauge.operators.prepare import movie_catalogue, with_movie_features
from stargauge.sources import archive
from stargauge.sources.scratch import materialize
from stargauge.sources.tables import RATING_COLUMNS
from stargauge.streaming.job import AppendingJob


class RatingIngest(AppendingJob):
    """Parses a stream of archive lines into enriched ratings and quarantines invalid lines.

    Accepted and quarantined rows are partitions of one table, so they are committed atomically and
    every line ends up in exactly one partition.
    """

    partition_columns = ("status",)

    def __init__(self, spark: SparkSession, folder: str, catalogue: Lookup):
        super().__init__(spark, folder)
        self.catalogue = catalogue

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_accepted = F.col("status") == archive.ACCEPTED
        rating_cols = (
            F.when(is_accepted, F.col(name)).alias(name) for name in RATING_COLUMNS
        )
        line_col = F.when(~is_accepted, F.struct(*stream_df.columns)).alias("line")
        parsed_df = archive.parse_rating_lines(stream_df).select(
            *rating_cols, line_col, "status"
        )
        return with_movie_features(parsed_df, self.catalogue)

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .filter(F.col("status") == archive.ACCEPTED)
            .drop("line", "status")
        )

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines with their source file and rejection reason."""
        return (
            super()
            .read()
            .filter(F.col("status") != archive.ACCEPTED)
            .select("line.*", "status")
        )


def ingest_archive(spark: SparkSession, archive_dir: str, folder: str) -> RatingIngest:
    """Ingest the rating files added to `archive_dir` since the last run."""
    movie_lines = archive.read_lines(spark, f"{archive_dir}/{archive.MOVIE_FILES}")
    rating_lines = archive.stream_lines(spark, f"{archive_dir}/{archive.RATING_FILES}")
    return ingest_lines(rating_lines, movie_lines, folder)


def ingest_lines(
    rating_lines: DataFrame, movie_lines: DataFrame, folder: str
) -> RatingIngest:
    """Ingest new rating lines from a stream, enriched from the full catalogue in `movie_lines`."""
    catalogue = movie_catalogue(
        materialize(archive.parse_valid_movies(movie_lines)), "genres"
    )
    job = RatingIngest(rating_lines.sparkSession, folder, catalogue)
    job.catch_up(rating_lines)
    return job

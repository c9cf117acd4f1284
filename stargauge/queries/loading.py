"""Jobs for archive ingestion, data quality checks and upserts into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.text import release_year
from stargauge.operators.merge import merge_delivery
from stargauge.operators.profiles import count_issues
from stargauge.queries.inputs import SET_TABLES, JobInputs
from stargauge.sources import archive


def read_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the archive's rating files into a typed table, quarantining invalid lines."""
    inputs = JobInputs(spark, data_dir, output_dir)
    archive_dir = inputs.unpack_archive("rating_lines").data_folder
    return archive.read_ratings(spark, archive_dir, inputs.store("quarantine"))


def read_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the archive's catalogue into one row per movie with its release year."""
    inputs = JobInputs(spark, data_dir, output_dir)
    archive_dir = inputs.unpack_archive("movie_lines").data_folder
    movies = archive.read_movies(spark, archive_dir, inputs.store("quarantine"))
    return movies.withColumn("release_year", release_year(F.col("title")))


def audit_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each rating file by parse status: `ok` or the rejection reason."""
    lines = archive.parse_rating_lines(JobInputs(spark, data_dir).table("rating_lines"))
    return lines.groupBy("file_name", "status").agg(F.count("*").alias("n_lines"))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values, unknown movies, impossible ages and duplicates in each rating log."""
    inputs = JobInputs(spark, data_dir)
    logs = {name: inputs.table(name) for name in SET_TABLES.values()}
    return count_issues(logs, inputs.catalogue)


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the latest rating per user and movie, then upsert the feed's ratings and edits."""
    return JobInputs(spark, data_dir, output_dir).merged_ratings()


def upsert_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the catalogue, upsert the archive's movies into it, and report each movie's outcome."""
    inputs = JobInputs(spark, data_dir, output_dir)
    initial_snapshot = inputs.table("movies"), inputs.fingerprint("movies")
    updates = archive.parse_valid_movies(inputs.table("movie_lines"))
    return merge_delivery(inputs.store("catalogue"), *initial_snapshot, updates)

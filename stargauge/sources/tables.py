"""Schemas and readers for the Parquet input tables.

Each table is stored in the data directory as `<name>.parquet`, either a single file or a directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"

SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": RATING_SCHEMA,
    "probe_ratings": RATING_SCHEMA,
    "audit_ratings": RATING_SCHEMA,
    "rating_feed": f"feed_id bigint, {RATING_SCHEMA}, received_at timestamp",
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, asked_at bigint",
    "rating_lines": "file_name string, raw_line string",
    "movie_lines": "raw_line string",
}

STREAM_OPTIONS = {
    # Process a backlog in micro-batches of this many files, each committed separately.
    "maxFilesPerTrigger": "1000",
    # By default Spark silently skips late-arriving files over a week older than the newest file.
    "maxFileAge": "36500d",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**STREAM_OPTIONS | options)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")

"""Read and write rating archives: headerless, `::`-delimited text files.

An archive directory contains `ratings*` (lines of `user::movie::rating::seconds`) and `movies*`
(lines of `movie::title::genres`), each as files or as a directory of files. Quotes are literal
characters, so the lines are read as text rather than CSV.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.stats import is_valid_rating
from stargauge.functions.text import split_fixed, split_literal
from stargauge.sources.store import Store
from stargauge.sources.tables import RATING_COLUMNS, STREAM_OPTIONS

logger = logging.getLogger(__name__)

RATING_FILES = "ratings*"
MOVIE_FILES = "movies*"
LINE_SCHEMA = "raw_line string"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Archive format: the field delimiter and the patterns that trimmed fields must match.
SEPARATOR = "::"
ID_PATTERN = r"\A[0-9]{1,18}\z"
RATING_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
TIME_PATTERN = r"\A[0-9]{1,10}\z"

ACCEPTED = "ok"


def read_ratings(spark: SparkSession, archive_dir: str, quarantine: Store) -> DataFrame:
    """Read an archive's ratings. Rejected lines are counted and written to `quarantine`."""
    lines = read_lines(spark, f"{archive_dir}/{RATING_FILES}")
    _quarantine_lines(get_rejected_rating_lines(lines), quarantine)
    return parse_valid_ratings(lines)


def read_movies(spark: SparkSession, archive_dir: str, quarantine: Store) -> DataFrame:
    """Read an archive's movie catalogue. Rejected lines are counted and written to `quarantine`."""
    lines = read_lines(spark, f"{archive_dir}/{MOVIE_FILES}")
    _quarantine_lines(get_rejected_movie_lines(lines), quarantine)
    return parse_valid_movies(lines)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into `file_name` and `raw_line` columns, one row per line."""
    return _with_file_name(spark.read.schema(LINE_SCHEMA).text(path))


def stream_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Like `read_lines`, but return a streaming DataFrame that picks up files as they arrive."""
    reader = spark.readStream.schema(LINE_SCHEMA).options(**STREAM_OPTIONS | options)
    return _with_file_name(reader.text(path))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the `raw_line` column as text files that round-trip through `read_lines`."""
    line = F.col("raw_line")
    # Readers strip one byte order mark (BOM) at the start of a file, so double a leading BOM there.
    is_first_row = F.monotonically_increasing_id() == F.spark_partition_id() * 2**33
    bom = F.when(
        is_first_row & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    lines.select(F.concat(bom, line)).write.text(path)


def write_line_stream(lines: DataFrame, path: str) -> None:
    """Append new `raw_line` rows from a stream to a text file sink, exactly once.

    Readers strip a byte order mark (BOM) at the start of a file, which could make a malformed line
    pass validation. To prevent this, any line that starts with a BOM is prefixed with a second one.
    """
    line = F.col("raw_line")
    bom = F.when(line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK).otherwise("")
    writer = lines.select(F.concat(bom, line)).writeStream.trigger(availableNow=True)
    writer.start(
        path, "text", checkpointLocation=f"{path}/_checkpoint"
    ).awaitTermination()


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and a `status`: 'ok' or the first validation failure."""
    line, fields = F.col("raw_line"), F.col("fields")
    # Exploding a one-element array makes Spark split each line once, not once per field reference.
    split_lines = lines.withColumn(
        "fields", F.explode(F.array(split_literal(line, SEPARATOR)))
    )
    user_id, movie_id, rating, rated_at = (
        F.trim(F.get(fields, index)) for index in range(4)
    )
    rating_value = rating.try_cast("double")
    status = (
        F.when(F.trim(line) == "", "blank")
        .when(F.size(fields) != len(RATING_COLUMNS), "field_count")
        .when(~(user_id.rlike(ID_PATTERN) & movie_id.rlike(ID_PATTERN)), "bad_id")
        .when(~rating.rlike(RATING_PATTERN), "bad_rating")
        .when(~is_valid_rating(rating_value), "off_scale")
        .when(~rated_at.rlike(TIME_PATTERN), "bad_time")
        .otherwise(ACCEPTED)
    )
    return split_lines.select(
        *lines.columns,
        status.alias("status"),
        user_id.try_cast("bigint").alias("user_id"),
        movie_id.try_cast("bigint").alias("movie_id"),
        rating_value.alias("rating"),
        rated_at.try_cast("bigint").alias("rated_at"),
    )


def parse_valid_ratings(lines: DataFrame) -> DataFrame:
    """Return one typed row per valid rating line, including duplicates."""
    return (
        parse_rating_lines(lines)
        .filter(F.col("status") == ACCEPTED)
        .select(*RATING_COLUMNS)
    )


def get_rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid rating lines unchanged, with the rejection reason in `status`."""
    parsed = parse_rating_lines(lines)
    return parsed.filter(F.col("status") != ACCEPTED).select(*lines.columns, "status")


def parse_valid_movies(lines: DataFrame) -> DataFrame:
    """Parse valid movie lines and deduplicate by ID, keeping the greatest (title, genres) pair."""
    movie_id, title, genres = split_fixed(F.col("raw_line"), SEPARATOR, 3)
    return (
        lines.filter(_has_movie_id())
        .groupBy(F.trim(movie_id).try_cast("bigint").alias("movie_id"))
        .agg(
            F.max(F.struct(title.alias("title"), genres.alias("genres"))).alias(
                "winner"
            )
        )
        .select("movie_id", "winner.*")
    )


def get_rejected_movie_lines(lines: DataFrame) -> DataFrame:
    """Return the catalogue lines without a valid movie ID, unchanged."""
    return lines.filter(~_has_movie_id())


def _quarantine_lines(rejected_lines: DataFrame, quarantine: Store) -> None:
    with quarantine.publish() as draft:
        draft.write("lines", rejected_lines)
    logger.info(
        "%d lines set aside in %s", draft.tables["lines"].n_rows, quarantine.folder
    )


def _has_movie_id() -> Column:
    return F.trim(F.substring_index("raw_line", SEPARATOR, 1)).rlike(ID_PATTERN)


def _with_file_name(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("_metadata.file_name").alias("file_name"), "raw_line")

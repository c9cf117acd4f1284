"""Profiling jobs for the rating datasets: sizes, distributions, trends and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stargauge.operators import profiles, trends
from stargauge.queries.inputs import SET_TABLES, JobInputs


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, users, movies and genre combinations in each split and in their unions."""
    inputs = JobInputs(spark, data_dir)
    splits = {split: inputs.valid(split) for split in SET_TABLES}
    unions = {"usable": ("train", "test"), "all": tuple(splits)}
    return profiles.describe_sets(splits, inputs.catalogue, unions)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rating distributions of the test and validation sets with the training set."""
    inputs = JobInputs(spark, data_dir)
    splits = {split: inputs.valid(split) for split in SET_TABLES}
    return profiles.compare_distributions(splits, baseline="train")


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the ratings by nearest day, week and month to check for a date effect."""
    return trends.mean_rating_by_time(JobInputs(spark, data_dir).valid())


def smoothed_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the ratings by week and smooth the means with local regression."""
    return trends.weekly_trend(JobInputs(spark, data_dir).valid())


def weekly_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence band for the weekly trend to distinguish drift from noise."""
    return trends.weekly_band(JobInputs(spark, data_dir).valid())


def smoothed_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each genre tag's monthly mean rating to show which genres trend up or down."""
    return trends.genre_trends(JobInputs(spark, data_dir).prepared(reused=False))


def age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating by movie age at rating time, along with the global mean."""
    return trends.mean_rating_by_age(JobInputs(spark, data_dir).training())


def approx_audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts for each genre, per year and overall."""
    return profiles.estimate_audiences(
        JobInputs(spark, data_dir).prepared(reused=False)
    )


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: movies and users that each account for at least 0.5% of all ratings."""
    key_columns = {"movie": "movie_id", "user": "user_id"}
    return profiles.find_dominant_keys(JobInputs(spark, data_dir).valid(), key_columns)

"""Jobs that enrich, number, curate and split ratings, and check training set coverage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.models.effects import BASELINE
from stargauge.models.fitting import fit_effects
from stargauge.operators import splits
from stargauge.operators.coverage import filter_seen_rows, filter_unseen_rows
from stargauge.operators.lookup import attach
from stargauge.operators.ordering import number_rows
from stargauge.operators.prepare import RELEASED, enrich_ratings, explode_tags
from stargauge.operators.splits import DEFAULT_SEED
from stargauge.plans import curation
from stargauge.queries.inputs import JobInputs


def prepare_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw rating with the movie's title, genres and age at rating time."""
    inputs = JobInputs(spark, data_dir)
    return enrich_ratings(inputs.table("ratings"), inputs.table("movies"))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each rating into one row per genre tag, for per-genre analysis."""
    inputs = JobInputs(spark, data_dir)
    return explode_tags(attach(inputs.valid(), inputs.catalogue.narrow("genres")))


def number_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every raw rating a consecutive, deterministic `row_id` in timestamp order."""
    sort_keys = [
        F.asc_nulls_last(name) for name in ("rated_at", "user_id", "movie_id", "rating")
    ]
    return number_rows(JobInputs(spark, data_dir).table("ratings"), sort_keys, "row_id")


def ratings_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-movie and per-user rating counts and residual sums to each rating."""
    ratings = JobInputs(spark, data_dir).valid()
    model = fit_effects(ratings, BASELINE)
    total_exprs = []
    for name, effect in zip(("movie", "user"), BASELINE):
        total_exprs.append(f"{model.support(effect)} AS {name}_n")
        total_exprs.append(f"{model.residual_sum(effect)} AS {name}_sum")
    return model.attach_to(ratings).selectExpr(*ratings.columns, *total_exprs)


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out an exact 10% of the ratings using reproducible stratified sampling."""
    return splits.stratified_split(JobInputs(spark, data_dir).valid(), seed=seed)


def holdout_with_repair(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out a validation set with no unseen users or movies, without dropping any rows."""
    return splits.holdout_with_repair(JobInputs(spark, data_dir).valid(), seed=seed)


def three_way_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split ratings about 72/18/10 into train/test/validation, with no unseen held-out keys."""
    ratings = JobInputs(spark, data_dir).prepared(reused=False).drop("genres")
    return splits.three_way_split(ratings, seed=seed)


def restrict_to_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the test ratings whose movie, user and age each occur in the training set."""
    inputs = JobInputs(spark, data_dir)
    return filter_seen_rows(
        inputs.prepared("test").drop("genres"), inputs.prepared(reused=False)
    )


def removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation ratings that the final model cannot score, with reason flags."""
    inputs = JobInputs(spark, data_dir)
    flags = {
        "movie_id": "unseen_movie",
        "user_id": "unseen_user",
        "age_rating": "unseen_age",
    }
    train = inputs.prepared(reused=False).filter(RELEASED)
    return filter_unseen_rows(
        inputs.prepared("validation").drop("genres"), train, flags
    )


def curate_dense_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_user_ratings: int = curation.MIN_USER_RATINGS,
    min_movie_ratings: int = curation.MIN_MOVIE_RATINGS,
) -> DataFrame:
    """Write a cleaned dataset in which every user and movie meets its minimum rating count.

    Return an audit log of every input row, whose `status` is either `kept` or the reason it was
    quarantined. A rerun on unchanged inputs reuses the stored output.
    """
    inputs = JobInputs(spark, data_dir, output_dir)
    tables = {name: inputs.table(name) for name in ("ratings", "movies")}
    minimums = {
        "min_user_ratings": min_user_ratings,
        "min_movie_ratings": min_movie_ratings,
    }
    state = {"tables": inputs.fingerprint(*tables), **minimums}
    curated = inputs.store("curated").ensure(
        state, partial(curation.curate, **tables, **minimums)
    )
    return curation.read_audit_log(curated)

"""Curate a raw rating log into a clean, dense dataset, with a reason for every rejected row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.operators.dense_core import core_counts
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.prepare import is_valid, valid_ratings
from stargauge.operators.skew import SALT, HotKeys
from stargauge.sources.scratch import materialize, workspace
from stargauge.sources.store import DraftVersion, Version
from stargauge.sources.tables import RATING_COLUMNS

MIN_USER_RATINGS = 20
MIN_MOVIE_RATINGS = 5

PAIR_KEYS = ("user_id", "movie_id")
COUNT_COLUMNS = {"user_id": "user_n", "movie_id": "movie_n"}
AUDIT_COLUMNS = (*RATING_COLUMNS, "status", *COUNT_COLUMNS.values())


def curate(
    draft: DraftVersion,
    ratings: DataFrame,
    movies: DataFrame,
    min_user_ratings: int = MIN_USER_RATINGS,
    min_movie_ratings: int = MIN_MOVIE_RATINGS,
) -> None:
    """Write the kept `ratings`, their `movies`, and a `quarantine` table of all rejected rows.

    The `status` of a quarantined row is the first rejection reason that applies:

    - `invalid`: the rating is missing or out of range, or the timestamp is missing;
    - `unknown_movie`: the movie is not in the catalogue;
    - `superseded`: the user rated the movie later, or higher in the same second. Among exact
      duplicates, all but one are superseded;
    - `sparse`: the row is outside the dense core, the largest subset of the remaining rows in
      which every user and every movie has at least the minimum number of ratings.

    Both `ratings` and `quarantine` include `user_n` and `movie_n`, the number of kept ratings for
    the row's user and movie. Curation is idempotent: rerunning it on the kept ratings drops none.
    """
    ratings = ratings.select(*RATING_COLUMNS)
    min_counts = {"user_id": min_user_ratings, "movie_id": min_movie_ratings}
    with workspace():
        validated = materialize(_with_rejection_status(ratings, movies))
        counts_by_key = core_counts(validated.filter("status IS NULL"), min_counts)
        user_counts, movie_counts = (
            Lookup.measure(counts_by_key[key].withColumnRenamed("n", name), key)
            for key, name in COUNT_COLUMNS.items()
        )
        classified = attach(validated, user_counts, movie_counts, reused=True).select(
            *RATING_COLUMNS,
            F.expr(
                "coalesce(status, if(user_n > 0 AND movie_n > 0, 'kept', 'sparse')) AS status"
            ),
            *(F.zeroifnull(name).alias(name) for name in COUNT_COLUMNS.values()),
        )
        tables = {
            "ratings": classified.filter("status = 'kept'").drop("status"),
            "quarantine": classified.filter("status != 'kept'"),
            "movies": attach(movies, movie_counts)
            .filter("movie_n > 0")
            .select(*movies.columns),
        }
        draft.write_all(tables)


def read_audit_log(curated: Version) -> DataFrame:
    """Return every row of a curated log with its `status`, which is `kept` unless quarantined."""
    kept = curated.table("ratings").withColumn("status", F.lit("kept"))
    return kept.unionByName(curated.table("quarantine")).select(*AUDIT_COLUMNS)


def _with_rejection_status(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `status` from all checks except the density check. It is null for rows that pass."""
    catalogue = Lookup.measure(
        movies.selectExpr("movie_id", "true AS listed"), "movie_id"
    )
    status_expr = "CASE WHEN listed IS NULL THEN 'unknown_movie' WHEN NOT latest THEN 'superseded' END"
    valid = _mark_latest(valid_ratings(ratings), catalogue)
    invalid = ratings.filter(~is_valid().eqNullSafe(True)).withColumn(
        "status", F.lit("invalid")
    )
    return valid.selectExpr(*RATING_COLUMNS, f"{status_expr} AS status").unionByName(
        invalid
    )


def _mark_latest(ratings: DataFrame, catalogue: Lookup) -> DataFrame:
    """Join the catalogue and flag exactly one row per user-movie pair as `latest`.

    Hot pairs are ranked in two stages: within each salt bucket, then across the buckets' top rows.
    """

    def flag_latest(df: DataFrame, *partition_cols: str) -> DataFrame:
        newest_first = Window.partitionBy(*partition_cols).orderBy(
            F.desc("rated_at"), F.desc("rating")
        )
        return df.withColumn("latest", F.row_number().over(newest_first) == 1)

    pair_hash = F.xxhash64(*PAIR_KEYS)
    hot_pairs = HotKeys.find(ratings.select(pair_hash.alias("pair")), "pair")
    enriched = attach(ratings, catalogue)
    if hot_pairs.pieces is None:
        return flag_latest(enriched, *PAIR_KEYS)
    flagged = materialize(
        flag_latest(
            hot_pairs.salt(enriched.withColumn("pair", pair_hash)), *PAIR_KEYS, SALT
        )
    )
    needs_rerank = F.col("latest") & hot_pairs.is_hot()
    return flagged.filter(~needs_rerank).unionByName(
        flag_latest(flagged.filter(needs_rerank), *PAIR_KEYS)
    )

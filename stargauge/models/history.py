"""Point-in-time global mean, movie effects and user effects.

An effect fitted on the full log leaks future data for most ratings, overstating the accuracy of any
model that uses it as a feature. Here, features use only ratings from strictly earlier seconds. Each
rating's residual is computed against the mean and movie effect as of that time and never updated.

Every rating changes the mean, and therefore every movie effect, so counts and sums are stored
instead of effects. A rating adds at most one row to each of three tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.stats import shrunk_mean
from stargauge.models.effects import DEFAULT_LAMBDA
from stargauge.operators.temporal import History, join_as_of, running_totals
from stargauge.sources.scratch import materialize, workspace
from stargauge.sources.store import DraftVersion, Version
from stargauge.sources.tables import RATING_COLUMNS

# Key column of each stored table. The `mean` table uses a constant key covering the entire log.
KEYS = {"mean": "_scope", "movies": "movie_id", "users": "user_id"}
GLOBAL_SCOPE = 0
FEATURES = ("mu", "movie_n", "bi", "user_n", "bu", "pred")


def record_history(
    draft: DraftVersion, ratings: DataFrame, lam: float = DEFAULT_LAMBDA
) -> None:
    """Write running totals of valid ratings to the `mean`, `movies` and `users` tables."""
    draft.facts["lam"] = float(lam)
    ratings = ratings.select(*RATING_COLUMNS)

    def build_totals(table: str, events: DataFrame, **measures: str) -> DataFrame:
        return running_totals(events, KEYS[table], "rated_at", **measures)

    with workspace():
        aggregates = F.count("*").alias("n"), F.sum("rating").alias("stars")
        per_second = materialize(
            _with_global_scope(ratings.groupBy("rated_at").agg(*aggregates))
        )
        global_totals = build_totals("mean", per_second, log_n="n", log_stars="stars")
        movie_totals = build_totals(
            "movies", ratings, movie_n="1", movie_stars="rating"
        )
        draft.write_all({"mean": global_totals, "movies": movie_totals})

        joined = _join_totals_as_of(draft, ratings, "rated_at", "mean", "movies")
        residual = F.zeroifnull(F.expr("rating - mu - bi")).alias("residual")
        residuals = materialize(joined.select("user_id", "rated_at", residual))
        draft.write(
            "users",
            build_totals("users", residuals, user_n="1", user_residual="residual"),
        )


def with_effects_as_of(
    history: Version, df: DataFrame, time_col: str = "rated_at"
) -> DataFrame:
    """Add point-in-time user and movie features, using ratings before the second in `time_col`.

    Adds the mean `mu`, the effects `bi` and `bu`, their rating counts `movie_n` and `user_n`, and
    the unclamped prediction `pred`. An effect with no ratings is 0. `mu` and `pred` are null if the
    log has no earlier rating or the row's timestamp is null.
    """
    joined = _join_totals_as_of(history, df, time_col, *KEYS)
    bu = shrunk_mean(F.col("user_residual"), F.col("user_n"), history.facts["lam"])
    counts = {name: F.zeroifnull(name) for name in ("movie_n", "user_n")}
    effects = joined.withColumns({"bu": F.zeroifnull(bu), **counts})
    return effects.withColumn("pred", F.expr("mu + bi + bu")).select(
        *df.columns, *FEATURES
    )


def _join_totals_as_of(
    history: Version, df: DataFrame, time_col: str, *tables: str
) -> DataFrame:
    """As-of join the running totals in `tables` and derive `mu` and `bi` from them."""
    joined = join_as_of(
        _with_global_scope(df),
        time_col,
        *(History(history.table(t), KEYS[t]) for t in tables),
    )
    mu = F.col("log_stars") / F.col("log_n")
    residual_sum = F.col("movie_stars") - F.col("movie_n") * mu
    bi = shrunk_mean(residual_sum, F.col("movie_n"), history.facts["lam"])
    return joined.withColumns({"mu": mu, "bi": F.zeroifnull(bi)})


def _with_global_scope(df: DataFrame) -> DataFrame:
    return df.withColumn(KEYS["mean"], F.lit(GLOBAL_SCOPE))

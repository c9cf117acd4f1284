"""Cross-validation and backtesting of the movie and user effects model.

Both run several trials, each evaluating one period's ratings with a model fitted on other periods.
All trials are computed together. A user's test errors are the movie-effect residuals minus a single
user effect, so the squared errors can be derived from a few aggregates per user and trial. User
effects are never materialized or joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions import sql
from stargauge.functions.calendar import utc_year
from stargauge.models.effects import DEFAULT_LAMBDA
from stargauge.models.tuning import GRID
from stargauge.operators.lookup import Lookup, aggregate_by_each, attach
from stargauge.operators.skew import HotKeys
from stargauge.sources.scratch import materialize


def cross_validate(
    ratings: DataFrame, n_folds: int = 5, grid: Sequence[float] = GRID
) -> DataFrame:
    """Return `n_scored` and `rmse` per `fold` and `lam`, with each lam's `mean_rmse` across folds.

    Folds are assigned by rating timestamp, so duplicates always fall in the same fold. A rating
    is scored only if both its movie and its user appear in the other folds.
    """
    rows = ratings.selectExpr(
        "user_id", "movie_id", "rating", f"pmod(rated_at, {n_folds}) AS fold"
    )
    movie_totals, mean_sql = _compute_out_of_fold_totals(rows, n_folds)
    joined = attach(rows, movie_totals, reused=True)
    hot_users = HotKeys.find(rows, "user_id")

    def explode_trials(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "posexplode(counts) AS (trial, movie_n)").selectExpr(
            "*",
            "fold = trial AS tested",
            "sums[trial] AS movie_total",
            f"{mean_sql} AS mean",
        )

    def compute_errors(lams: Sequence[float]) -> DataFrame:
        sums = hot_users.aggregate_wide(
            joined, lambda df: _user_sums(explode_trials(df), lams)
        )
        return _compute_trial_errors(sums, lams)

    # Each lam needs three sums. A large grid is split into batches that reuse the same shuffle.
    batch_size = sql.MAX_SUMS // 3
    errors = (
        compute_errors(grid[i : i + batch_size])
        for i in range(0, len(grid), batch_size)
    )
    folds = ratings.sparkSession.range(n_folds, numPartitions=1)
    fold_grid = folds.selectExpr(
        "int(id) AS trial", f"explode({sql.array(_lambda_literals(grid))}) AS lam"
    )
    return fold_grid.join(
        reduce(DataFrame.unionByName, errors), ["trial", "lam"], "left"
    ).select(
        F.col("trial").alias("fold"),
        "lam",
        F.zeroifnull("n_warm").alias("n_scored"),
        F.col("rmse_warm").alias("rmse"),
        F.avg("rmse_warm").over(Window.partitionBy("lam")).alias("mean_rmse"),
    )


def backtest_by_year(ratings: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Evaluate each year after the first with a model trained on all earlier years.

    `rmse` covers all of a year's ratings, treating missing effects as zero. `rmse_warm` covers
    only the ratings whose movie and user were both seen in training.

    A rating is replicated only for the later years in which its user needs an effect, so a few
    outlier timestamps spanning centuries add little work.
    """
    year = utc_year(F.col("rated_at")).alias("year")
    rows = ratings.select("user_id", "movie_id", "rating", year)
    aggregates = F.count("*").alias("n"), F.sum("rating").alias("total")
    movie_year_totals = materialize(rows.groupBy("movie_id", "year").agg(*aggregates))
    years_sql, n_train_sql, mean_sql = _prior_year_totals_sql(movie_year_totals)

    # Years that are 64 apart collide in the bitmask. A collision only adds some unused sums.
    active_years = rows.groupBy("user_id").agg(
        F.expr("bit_or(shiftleft(1L, year % 64))").alias("active")
    )
    trial_years_sql = f"filter({years_sql}, later -> later >= year AND getbit(active, later % 64) = 1)"
    trial_rows = (
        attach(
            rows,
            Lookup.materialize(active_years, "user_id"),
            _compute_prior_movie_totals(movie_year_totals, years_sql),
        )
        .selectExpr("*", f"explode({trial_years_sql}) AS trial_year")
        .selectExpr("*", f"int(array_position({years_sql}, trial_year)) - 1 AS trial")
        .selectExpr(
            "*",
            "trial_year = year AS tested",
            "nullif(counts[trial], 0) AS movie_n",
            "sums[trial] AS movie_total",
            f"{mean_sql} AS mean",
        )
    )
    metrics = ("n_test", "n_warm", "rmse", "rmse_warm")
    return (
        _compute_trial_errors(_user_sums(trial_rows, [lam]), [lam])
        .selectExpr(
            f"get({years_sql}, trial) AS rating_year",
            f"{n_train_sql} AS n_train",
            *metrics,
        )
        .filter("n_train > 0")
    )


def _compute_out_of_fold_totals(rows: DataFrame, n_folds: int) -> tuple[Lookup, str]:
    """Return out-of-fold `counts` and rating `sums` per movie, and SQL for each `trial`'s mean."""
    fold_filters = [f"FILTER (WHERE fold != {fold})" for fold in range(n_folds)]
    columns = {
        "counts": sql.array(f"sum(1L) {fold_filter}" for fold_filter in fold_filters),
        "sums": sql.array(f"sum(rating) {fold_filter}" for fold_filter in fold_filters),
    }
    overall_exprs = {
        f"{name}{fold}": f"{name}[{fold}]"
        for name in columns
        for fold in range(n_folds)
    }
    lookups, overall = aggregate_by_each(rows, {"movie_id": columns}, **overall_exprs)
    totals = (
        (overall[f"sums{fold}"], overall[f"counts{fold}"]) for fold in range(n_folds)
    )
    return lookups["movie_id"], sql.element_at_index(
        (total / n if n else None for total, n in totals), "trial"
    )


def _prior_year_totals_sql(movie_year_totals: DataFrame) -> tuple[str, str, str]:
    """Return SQL for the array of years with ratings, and for the count and mean of all ratings
    before the year at index `trial`."""
    yearly_totals = sorted(
        movie_year_totals.groupBy("year").agg(F.sum("n"), F.sum("total")).collect()
    )
    counts = list(accumulate((n for _, n, _ in yearly_totals), initial=0))
    totals = accumulate((total for _, _, total in yearly_totals), initial=0)
    means = (total / n if n else None for total, n in zip(totals, counts))
    years_sql = (
        f"CAST({sql.array(str(year) for year, _, _ in yearly_totals)} AS array<int>)"
    )
    return (
        years_sql,
        f"bigint({sql.element_at_index(counts, 'trial')})",
        sql.element_at_index(means, "trial"),
    )


def _compute_prior_movie_totals(movie_year_totals: DataFrame, years_sql: str) -> Lookup:
    """Return each movie's cumulative `counts` and rating `sums` before each year."""

    def prior_sums_sql(field: str, zero: str) -> str:
        merge_sql = f"(so_far, cell) -> so_far + if(cell.year < limit_year, cell.{field}, {zero})"
        return f"transform({years_sql}, limit_year -> aggregate(cells, {zero}, {merge_sql}))"

    movies = movie_year_totals.groupBy("movie_id").agg(
        F.expr("collect_list(struct(year, n, total)) AS cells")
    )
    array_exprs = (
        f"{prior_sums_sql('n', '0L')} AS counts",
        f"{prior_sums_sql('total', '0D')} AS sums",
    )
    return Lookup.materialize(movies.selectExpr("movie_id", *array_exprs), "movie_id")


def _user_sums(rows: DataFrame, grid: Sequence[float]) -> DataFrame:
    """Aggregate the movie-effect residuals per user and trial, for each lam.

    `rows` has one row per rating and `trial` in which it is used for training or is `tested`, with
    that trial's `mean`, `movie_n` and `movie_total`. Test ratings are aggregated separately for
    movies seen in training (`known`) and unseen movies (`new`).
    """
    residuals = [
        f"(centered - movie_sum / (movie_n + {lam}))" for lam in _lambda_literals(grid)
    ]
    train_filter = "FILTER (WHERE NOT tested)"
    known_filter = "FILTER (WHERE tested AND movie_n IS NOT NULL)"
    new_filter = "FILTER (WHERE tested AND movie_n IS NULL)"
    aggregates = {
        "train_n": f"count(*) {train_filter}",
        "train_sums": sql.array(
            f"sum({residual}) {train_filter}" for residual in residuals
        ),
        "known_n": f"count(*) {known_filter}",
        "known_sums": sql.array(
            f"sum({residual}) {known_filter}" for residual in residuals
        ),
        "known_squares": sql.array(
            f"sum(pow({residual}, 2)) {known_filter}" for residual in residuals
        ),
        "new_n": f"count(*) {new_filter}",
        "new_sum": f"sum(centered) {new_filter}",
        "new_squares": f"sum(pow(centered, 2)) {new_filter}",
    }
    columns = (F.expr(aggregate).alias(name) for name, aggregate in aggregates.items())
    return (
        rows.selectExpr("*", "rating - mean AS centered")
        .selectExpr("*", "movie_total - movie_n * mean AS movie_sum")
        .groupBy("user_id", "trial")
        .agg(*columns)
        .filter("known_n + new_n > 0")
    )


def _compute_trial_errors(user_sums: DataFrame, grid: Sequence[float]) -> DataFrame:
    def sum_squared_errors(n: str, total: str, squares: str) -> Column:
        return F.expr(f"greatest({squares} - 2 * bu * {total} + {n} * bu * bu, 0)")

    known_sse = sum_squared_errors("known_n", "known_sums[step]", "known_squares[step]")
    new_sse = sum_squared_errors("new_n", "new_sum", "new_squares")
    is_known_user = F.col("train_n") > 0
    n_test = F.sum(F.col("known_n") + F.col("new_n"))
    n_warm = F.sum(F.when(is_known_user, F.col("known_n")).otherwise(0))
    return (
        user_sums.selectExpr(
            "*", f"posexplode({sql.array(_lambda_literals(grid))}) AS (step, lam)"
        )
        .withColumn(
            "bu", F.expr("if(train_n > 0, train_sums[step] / (train_n + lam), 0)")
        )
        .groupBy("trial", "step")
        .agg(
            F.max("lam").alias("lam"),
            n_test.alias("n_test"),
            n_warm.alias("n_warm"),
            F.sqrt(F.sum(known_sse + new_sse) / n_test).alias("rmse"),
            F.sqrt(F.try_divide(F.sum(F.when(is_known_user, known_sse)), n_warm)).alias(
                "rmse_warm"
            ),
        )
    )


def _lambda_literals(grid: Sequence[float]) -> list[str]:
    return [sql.literal(float(lam)) for lam in grid]

"""Exact per-user top-n recommendations from a factor model, without scoring every user-movie pair.

A movie contributes at most `bias + |user factors| * |movie factors|` to a user's score. Movies with
the highest upper bounds are scanned first, and a user's search terminates as soon as no remaining
movie could enter their top n. Movies are broadcast in fixed-size pages. Nearly all users finish
early on the first page, and only the rest continue to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions import sql
from stargauge.functions.vectors import from_matrix, to_matrix
from stargauge.models.factors import FactorModel
from stargauge.models.recommend import LIST_LENGTH, PAIR, rated_pairs
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.ordering import number_rows
from stargauge.operators.skew import salted_join
from stargauge.sources.scratch import WriteResult, materialize, materialize_observing

PAGE_SIZE = 8192
# Number of movies scored between early-termination checks.
STEP_SIZE = 64
# The score upper bound is precomputed at this many user norms, mostly small ones to match typical
# users. The bound is convex in the norm, so interpolation can only overestimate it.
N_NORMS = 33

Page = dict[str, np.ndarray]


def recommend_top_n_per_user(
    model: FactorModel,
    history: DataFrame,
    n: int = LIST_LENGTH,
    page_size: int = PAGE_SIZE,
    holdout: DataFrame | None = None,
) -> DataFrame:
    """Return `rank`, `movie_id` and unclamped `score` of the top `n` movies for each user in the
    model, excluding their `history`. A user gets fewer rows if there are too few candidates.

    If `holdout` ratings are given, `later_rating` is the user's mean holdout rating for the
    recommended movie, if any. Holdout ratings never affect the recommendations.
    """
    rank = model.settings.rank
    max_norm = (
        model.users.frame.selectExpr(f"max({_norm_sql('user_vector', rank)})").first()[
            0
        ]
        or 1.0
    )
    norm_grid = max_norm * np.linspace(0, 1, N_NORMS) ** 2
    movies = model.movies.frame.selectExpr(
        "*", f"{_norm_sql('movie_vector', rank)} AS length"
    )
    ranking = _rank_by_upper_bound(movies, norm_grid[::4])

    pending_users = model.users.frame.selectExpr(
        "*",
        f"array_repeat(0L, {n}) AS ids",
        f"array_repeat(double('-inf'), {n}) AS scores",
        "false AS settled",
    )
    finished = []
    for start in count(1, page_size):
        remaining = ranking.withColumn("offset", F.col("place") - start).filter(
            "offset >= 0"
        )
        page_movies = remaining.filter(F.col("offset") < page_size)
        page = _load_page(
            page_movies, remaining.filter(F.col("offset") >= page_size), norm_grid, rank
        )
        state, counts = _search_page(
            pending_users, _get_rated_offsets(history, page_movies), page
        )
        finished.append(state.filter("settled"))
        if counts["n_searching"] == 0:
            break
        pending_users = state.filter("NOT settled")
        history = rated_pairs(history, pending_users)
    recommendations = reduce(DataFrame.unionByName, finished)
    extra_columns = []
    if holdout is not None:
        recommendations = attach(
            recommendations, _get_holdout_ratings(recommendations, holdout)
        )
        extra_columns = ["try_element_at(later_ratings, ids[i]) AS later_rating"]
    return (
        recommendations.selectExpr(
            "*", "user_vector[0] AS bias", "posexplode(scores) AS (i, score)"
        )
        .filter("score > double('-inf')")
        .selectExpr(
            "user_id",
            "i + 1 AS rank",
            "ids[i] AS movie_id",
            f"{sql.literal(model.baseline.mean)} + bias + score AS score",
            *extra_columns,
        )
    )


def _get_holdout_ratings(recommendations: DataFrame, holdout: DataFrame) -> Lookup:
    """Return each user's `later_ratings`, a map from recommended movie to mean holdout rating.
    Only the ids of the recommendations are shuffled."""
    ratings = holdout.selectExpr("user_id", "bigint(movie_id) AS movie_id", "rating")
    means = (
        salted_join(
            ratings, recommendations.select("user_id", "ids"), "user_id", "inner"
        )
        .filter("array_contains(ids, movie_id)")
        .groupBy(PAIR)
        .agg(F.avg("rating").alias("rating"))
    )
    rating_by_movie = F.map_from_entries(F.collect_list(F.struct("movie_id", "rating")))
    user_ratings = means.groupBy("user_id").agg(rating_by_movie.alias("later_ratings"))
    return Lookup.measure(materialize(user_ratings), "user_id")


def _norm_sql(vector: str, rank: int) -> str:
    return f"sqrt({' + '.join(f'pow({vector}[{index}], 2)' for index in range(1, rank + 1))})"


def _score_upper_bound_sql(user_length: float) -> str:
    """Return SQL for a movie's maximum score contribution, given the norm of a user's factors."""
    return f"movie_vector[0] + {sql.literal(user_length)} * length"


def _rank_by_upper_bound(movies: DataFrame, norm_grid: np.ndarray) -> DataFrame:
    """Assign each movie a `place`, ordered by its best upper-bound rank at any of the user norms.

    Users with small norms need high-bias movies first, while users with large norms need movies
    with large factor norms. Interleaving the rankings keeps the search short for all users.
    """
    bounds_sql = f"posexplode({sql.array(map(_score_upper_bound_sql, norm_grid))}) AS (at, promise)"
    order = [F.col("at"), F.desc("promise"), F.col("movie_id")]
    numbered = number_rows(movies.selectExpr("movie_id", bounds_sql), order, "number")
    rank = F.col("number") - F.col("at").cast("bigint") * movies.count()
    ranked = movies.join(
        numbered.groupBy("movie_id").agg(F.min(rank).alias("best")), "movie_id"
    )
    return number_rows(ranked, [F.col("best"), F.col("movie_id")], "place")


def _load_page(
    page_movies: DataFrame, remaining: DataFrame, norm_grid: np.ndarray, rank: int
) -> Page:
    """Collect a page of movies, with `ceilings`: the score upper bound over all subsequent movies,
    per step and user norm."""
    movies = page_movies.toArrow().sort_by("offset")
    vectors = to_matrix(movies["movie_vector"], rank + 1)
    page_bounds = vectors[:, [0]] + np.outer(movies["length"].to_numpy(), norm_grid)
    bound_exprs = (
        f"coalesce(max({_score_upper_bound_sql(norm)}), double('-inf'))"
        for norm in norm_grid
    )
    remaining_bounds = remaining.selectExpr(sql.array(bound_exprs)).first()[0]
    suffix_max = np.maximum.accumulate(
        np.vstack([page_bounds, remaining_bounds])[::-1]
    )[::-1]
    upper_bounds = suffix_max[
        [*range(STEP_SIZE, len(vectors), STEP_SIZE), len(vectors)]
    ]
    ids = movies["movie_id"].to_numpy()
    return {
        "ids": ids,
        "vectors": vectors,
        "lengths": norm_grid,
        "ceilings": upper_bounds,
    }


def _get_rated_offsets(history: DataFrame, page_movies: DataFrame) -> DataFrame:
    """Return the page offsets of each user's rated movies. The page size bounds both the broadcast
    table and each user's set of offsets."""
    offsets = F.broadcast(page_movies.selectExpr("movie_id", "int(offset) AS offset"))
    rated = history.join(offsets, "movie_id").groupBy("user_id")
    return rated.agg(F.collect_set("offset").alias("rated"))


def _search_page(users: DataFrame, rated_offsets: DataFrame, page: Page) -> WriteResult:
    """Update each user's `ids` and `scores` from one page, and flag finished users as `settled`."""
    broadcast_page = users.sparkSession.sparkContext.broadcast(page)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_search_batch(batch, broadcast_page.value) for batch in batches)

    try:
        searched = users.join(rated_offsets, "user_id", "left").mapInArrow(
            search, users.schema
        )
        # Drop the factors of finished users, since only their bias is still needed.
        trimmed_vector = F.expr("if(settled, array(user_vector[0]), user_vector)")
        state = searched.withColumn("user_vector", trimmed_vector)
        return materialize_observing(state, n_searching="count_if(NOT settled)")
    finally:
        broadcast_page.destroy()


def _search_batch(batch: pa.RecordBatch, page: Page) -> pa.RecordBatch:
    n = len(batch["ids"][0])
    ids = to_matrix(batch["ids"], n).copy()
    scores = to_matrix(batch["scores"], n).copy()
    weights = to_matrix(batch["user_vector"], page["vectors"].shape[1]).copy()
    user_norms = np.linalg.norm(weights[:, 1:], axis=1)
    # The movie bias has weight 1 for every user. The user's own bias does not affect their ranking.
    weights[:, 0] = 1
    rated_by = batch["rated"].value_parent_indices().to_numpy()
    rated_step, rated_row = np.divmod(batch["rated"].flatten().to_numpy(), STEP_SIZE)

    is_finished = np.zeros(len(batch), dtype=bool)
    for step, upper_bounds in enumerate(page["ceilings"]):
        users = np.flatnonzero(~is_finished)
        movies = slice(step * STEP_SIZE, (step + 1) * STEP_SIZE)
        candidate_scores = page["vectors"][movies] @ weights[users].T
        is_excluded = (rated_step == step) & ~is_finished[rated_by]
        candidate_scores[
            rated_row[is_excluded], np.searchsorted(users, rated_by[is_excluded])
        ] = -np.inf

        needs_update = candidate_scores.max(axis=0) > scores[users, -1]
        to_update = users[needs_update]
        ids[to_update], scores[to_update] = _merge_top_n(
            ids[to_update],
            scores[to_update],
            page["ids"][movies],
            candidate_scores.T[needs_update],
        )
        is_finished[users] = scores[users, -1] >= np.interp(
            user_norms[users], page["lengths"], upper_bounds
        )
        if is_finished.all():
            break
    results = {
        "ids": from_matrix(ids),
        "scores": from_matrix(scores),
        "settled": is_finished,
    }
    return pa.record_batch(
        {name: batch[name] for name in ("user_id", "user_vector")} | results
    )


def _merge_top_n(
    ids: np.ndarray, scores: np.ndarray, new_ids: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the same candidate movies into each row's list and keep the top n by score."""
    all_ids = np.hstack([ids, np.broadcast_to(new_ids, new_scores.shape)])
    all_scores = np.hstack([scores, new_scores])
    top_indices = np.argsort(-all_scores, axis=1)[:, : ids.shape[1]]
    return np.take_along_axis(all_ids, top_indices, axis=1), np.take_along_axis(
        all_scores, top_indices, axis=1
    )

"""Tests for running totals, as-of joins and the point-in-time effects built from them."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
from stargauge.operators.temporal import SLICE_BITS, History, join_as_of, running_totals
from stargauge.sources.scratch import materialize
from tests.measures import capture_stages
from tests.support import assert_same_rows, stop, to_pandas

LAM = 4.75
SLICE_SECONDS = 2**SLICE_BITS


def compute_reference_effects(
    ratings: list[tuple], user: int | None, movie: int, as_of: int
) -> tuple:
    """Refit on ratings before `as_of`, computing each user residual as of its own timestamp."""

    def fit_baseline(movie: int, as_of: int) -> tuple:
        prior_ratings = [row for row in ratings if row[3] < as_of]
        mu = (
            sum(row[2] for row in prior_ratings) / len(prior_ratings)
            if prior_ratings
            else None
        )
        deviations = [row[2] - mu for row in prior_ratings if row[1] == movie]
        return mu, len(deviations), sum(deviations) / (len(deviations) + LAM)

    def compute_residual(_: int, movie: int, rating: float, rated_at: int) -> float:
        mu, _, bi = fit_baseline(movie, rated_at)
        return 0.0 if mu is None else rating - mu - bi

    mu, movie_n, bi = fit_baseline(movie, as_of)
    residuals = [
        compute_residual(*row) for row in ratings if row[0] == user and row[3] < as_of
    ]
    bu = sum(residuals) / (len(residuals) + LAM)
    return mu, movie_n, bi, len(residuals), bu, None if mu is None else mu + bi + bu


def test_as_of_join_matches_null_keys_but_not_null_timestamps(frame):
    events = [("a", 1, 2), ("a", 1, 3), ("a", 4, 1), ("a", None, 9), (None, 2, 7)]
    totals_df = running_totals(
        frame(events, "k string, t bigint, x bigint"), "k", "t", total="x"
    )
    assert_same_rows(totals_df, [("a", 1, 5), ("a", 4, 6), (None, 2, 7)])

    expected = [
        ("a", 1, None),
        ("a", 4, 5),
        ("a", 4, 5),
        ("a", 5, 6),
        ("a", None, None),
    ]
    expected += [("b", 9, None), (None, 3, 7)]
    requests_df = frame([row[:2] for row in expected], "k string, t bigint")
    assert_same_rows(join_as_of(requests_df, "t", History(totals_df, "k")), expected)


def test_skewed_key_and_timestamp_are_distributed_across_tasks(spark, tmp_path):
    n_rows, step = 60_000, SLICE_SECONDS // 256
    df = spark.range(n_rows, numPartitions=16)
    key_expr = "if(id % 2 = 0, 0, id % 499) AS movie_id"
    # Include events on time slice boundaries, with empty slices between bursts.
    event_time_expr = f"(id + id div 5000 * 2000) * {step} AS t"
    request_time_expr = (
        f"if(id % 4 = 0, {9000 * step}, (id - 100) * {2 * step} + id % 3 - 1) AS t"
    )
    events_df = materialize(df.selectExpr(key_expr, event_time_expr, "id % 7 AS x"))
    requests_df = materialize(
        df.selectExpr(key_expr, request_time_expr, "id AS question")
    )
    with capture_stages(spark, tmp_path, spread=True) as stages:
        totals_df = materialize(
            running_totals(events_df, "movie_id", "t", n="1", total="x")
        )
        result_pdf = to_pandas(
            join_as_of(requests_df, "t", History(totals_df, "movie_id"))
        ).fillna(0)
    assert max(stage.most_rows_received for stage in stages) < n_rows / 2

    assert sorted(result_pdf.question) == list(range(n_rows))
    events_by_movie = to_pandas(events_df).sort_values("t").groupby("movie_id")
    for movie, movie_results in result_pdf.groupby("movie_id"):
        movie_events = events_by_movie.get_group(movie)
        n_prior_events = np.searchsorted(movie_events.t, movie_results.t)
        assert np.array_equal(movie_results.n, n_prior_events)
        assert np.array_equal(
            movie_results.total, np.cumsum([0, *movie_events.x])[n_prior_events]
        )

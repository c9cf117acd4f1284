"""Tests for the additive models on a dataset small enough to verify by hand."""

from __future__ import annotations

import pytest
from stargauge.models.effects import AGE, MOVIE, USER, Effect, movie_user_model
from stargauge.models.fitting import fit_model
from tests.support import assert_same_rows

GENRES = {10: "Action|Comedy", 20: "Comedy", 30: "Drama", 40: "Action|Comedy"}
# Each row is (user_id, movie_id, rating, age_rating).
TRAIN = [
    *[(1, 10, 5.0, 1), (1, 20, 3.5, 5), (1, 30, 4.0, 70)],
    *[(2, 10, 4.0, 1), (2, 20, 2.0, 5), (2, 40, 3.0, 1)],
    *[(3, 10, 4.5, 5), (3, 30, 5.0, 70), (3, 40, 1.0, -1), (3, 20, 3.0, 1)],
]
TEST = [(1, 40, 3.5, 1), (2, 30, 3.5, 70), (3, 20, 4.0, 5), (2, 40, 2.0, -1)]
VALIDATION = [(1, 40, 3.0, 5), (2, 30, 4.0, 70), (9, 10, 4.0, 1), (1, 20, 3.0, 2)]
TOLERANCE = 1e-6


@pytest.fixture(scope="module")
def ratings(frame):
    schema = (
        "user_id bigint, movie_id bigint, rating double, age_rating int, genres string"
    )
    return lambda rows: frame([(*row, GENRES[row[1]]) for row in rows], schema)


def test_predictions_are_unclamped_and_null_for_unseen_keys(ratings):
    train_df = ratings([(1, 10, 5.0, 1), (1, 20, 1.0, 1), (2, 20, 5.0, 1)])
    model = fit_model(train_df, (MOVIE, USER))
    test_df = ratings([(2, 10, 3.0, 1), (9, 10, 3.0, 1)])
    assert_same_rows(
        model.predict(test_df).select("user_id", "pred"), [(2, 7.0), (9, None)]
    )
    zero_filled_df = model.predict(test_df, missing_as_zero=True)
    assert_same_rows(zero_filled_df.select("user_id", "pred"), [(2, 7.0), (9, 5.0)])


def test_model_without_effects_predicts_global_mean(ratings):
    predictions_df = fit_model(ratings(TRAIN), ()).predict(ratings(TEST))
    assert_same_rows(predictions_df.select("pred"), [(3.5,)] * 4)


def test_effects_can_be_declared_on_any_column(frame):
    ratings_df = frame(
        [("tv", 5.0), ("tv", 4.0), (None, 0.0)], "device string, rating double"
    )
    model = fit_model(ratings_df, (Effect("by_device", "device", lam=1),))
    assert_same_rows(model.predict(ratings_df).select("pred"), [(4.0,), (4.0,), (1.5,)])


def test_rejects_invalid_effects():
    with pytest.raises(ValueError, match="negative"):
        movie_user_model(-1)
    with pytest.raises(ValueError, match="missing"):
        Effect("bg", "genres", after=(AGE,))

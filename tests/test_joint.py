"""Tests for joint fits, with a dense ridge regression solver as the reference."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from stargauge.models import joint
from stargauge.operators.sparse import NotConverged
from stargauge.queries.inputs import JobInputs
from stargauge.sources.tables import RATING_SCHEMA
from tests.dense import LAM
from tests.support import assert_same_rows, to_pandas

KEYS = {"movie": "movie_id", "user": "user_id", "age": "age_rating", "genres": "genres"}


def solve_dense_problem(
    ratings_pdf: pd.DataFrame, mean: float, fitted_pdf: pd.DataFrame
) -> tuple[np.ndarray, ...]:
    """Return the design matrix (one column per coefficient), targets and exact ridge solution."""
    levels = {
        effect: ratings_pdf[key].convert_dtypes().astype("string")
        for effect, key in KEYS.items()
    }
    columns = [
        (
            levels[effect].isna()
            if level is None
            else (levels[effect] == str(level)).fillna(False)
        )
        for effect, level in fitted_pdf.iloc[:, :2].itertuples(index=False)
    ]
    design = np.array(columns, dtype=float).T
    targets = (ratings_pdf.rating - mean).to_numpy()
    assert design.sum(axis=0).tolist() == fitted_pdf.n.tolist()
    assert set(design.sum(axis=1)) == {fitted_pdf.effect.nunique()}
    solution = np.linalg.solve(
        design.T @ design + LAM * np.eye(len(fitted_pdf)), design.T @ targets
    )
    return design, targets, solution


def test_constant_ratings_produce_zero_effects(frame):
    ratings_df = frame([(1, 1, 3.0, 0), (2, 1, 3.0, 0)], RATING_SCHEMA)
    expected = [("movie", "1", 2, 0.0), ("user", "1", 1, 0.0), ("user", "2", 1, 0.0)]
    assert_same_rows(joint.fit_joint_movie_user(ratings_df).coefficients(), expected)


def test_raises_when_fit_does_not_converge(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(joint, "MAX_ITERATIONS", 1)
    with pytest.raises(NotConverged):
        joint.fit_joint_movie_user(JobInputs(spark, odd_dir).valid())

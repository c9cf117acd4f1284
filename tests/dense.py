"""Helpers that load ratings into pandas for checks based on dense linear algebra."""

from __future__ import annotations

import pandas as pd

from stargauge.queries.common_sql import SETS, build_statement
from tests.support import run_sql

LAM = 4.75


def load_prepared_split(data_dir: str, split: str = "train") -> pd.DataFrame:
    """Load the valid ratings of a dataset split, with genre and age features."""
    return run_sql(
        data_dir, build_statement(SETS, f"SELECT * FROM {split}")
    ).to_pandas()


def predict_baseline(train_df: pd.DataFrame, eval_df: pd.DataFrame) -> pd.Series:
    """Predict the global mean plus regularized movie and user effects (zero when missing)."""
    residual = train_df.rating - train_df.rating.mean()
    predictions = train_df.rating.mean()
    for key in ("movie_id", "user_id"):
        groups = residual.groupby(train_df[key])
        effects = groups.sum() / (groups.size() + LAM)
        residual = residual - train_df[key].map(effects)
        predictions = predictions + eval_df[key].map(effects).fillna(0)
    return predictions


def compute_baseline_residuals(data_dir: str) -> pd.DataFrame:
    """Return the training set with a `residual` column from the baseline model."""
    train_df = load_prepared_split(data_dir)
    return train_df.assign(
        residual=train_df.rating - predict_baseline(train_df, train_df)
    )

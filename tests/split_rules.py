"""Reference implementation of the random split rules in pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def assign_quartile_bins(ratings: pd.Series) -> np.ndarray:
    """Bin each rating by the number of distinct quartiles strictly between the minimum and it."""
    bin_edges = np.unique(np.quantile(ratings, [0.25, 0.5, 0.75]))
    return np.searchsorted(bin_edges[bin_edges > ratings.min()], ratings, side="left")


def is_covered_by_train(
    pdf: pd.DataFrame, train_pdf: pd.DataFrame, keys: list[str]
) -> pd.Series:
    """Return a mask of rows whose key values each occur in `train_pdf`. Nulls match nulls."""
    return pd.concat([pdf[key].isin(train_pdf[key]) for key in keys], axis=1).all(
        axis=1
    )


def assert_valid_three_way_split(pdf: pd.DataFrame) -> None:
    """Assert that both stratified samples have exact sizes and are assigned by key coverage."""
    train_test_pdf = pdf[pdf.split != "validation"]
    in_test_sample = train_test_pdf.split != "train"
    for population, is_sampled, divisor in [
        (pdf, pdf.first_draw, 10),
        (train_test_pdf, in_test_sample, 5),
    ]:
        for _, flags in is_sampled.groupby(assign_quartile_bins(population.rating)):
            assert flags.sum() == math.ceil(len(flags) / divisor)

    is_validation = pdf.first_draw & is_covered_by_train(
        pdf, pdf[~pdf.first_draw], ["movie_id", "user_id"]
    )
    assert is_validation.equals(pdf.split == "validation")
    keys = ["movie_id", "user_id", "age_rating"]
    is_test = is_covered_by_train(
        train_test_pdf[in_test_sample], train_test_pdf[~in_test_sample], keys
    )
    assert (
        train_test_pdf.split[in_test_sample].tolist()
        == np.where(is_test, "test", "discarded").tolist()
    )

"""Tests validating random splits against a pandas implementation of the split rules."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from stargauge.queries import preparation
from stargauge.queries.inputs import JobInputs
from stargauge.sources.tables import RATING_COLUMNS
from tests.split_rules import (
    assert_valid_three_way_split,
    is_covered_by_train,
    assign_quartile_bins,
)
from tests.support import assert_same_rows, to_pandas


def assert_stratified_sample_sizes(pdf: pd.DataFrame, flag_col: str) -> None:
    assert pdf["bin"].tolist() == assign_quartile_bins(pdf.rating).tolist()
    for _, stratum in pdf.groupby("bin"):
        assert stratum[flag_col].sum() == math.ceil(len(stratum) / 10)


def test_holdout_returns_cold_start_rows_to_train_without_data_loss(spark, sample_dir):
    result_df = preparation.holdout_with_repair(spark, sample_dir)
    assert_same_rows(
        result_df.select(*RATING_COLUMNS), JobInputs(spark, sample_dir).valid()
    )
    pdf = to_pandas(result_df)
    assert_stratified_sample_sizes(pdf, "drawn")
    is_validation = pdf.drawn & is_covered_by_train(
        pdf, pdf[~pdf.drawn], ["movie_id", "user_id"]
    )
    assert (
        pdf.split.tolist() == np.where(is_validation, "validation", "usable").tolist()
    )
    assert 0 < is_validation.sum() < pdf.drawn.sum()


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_three_way_split(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = preparation.three_way_split(spark, data_dir)
    prepared_df = JobInputs(spark, data_dir).prepared().drop("genres")
    assert_same_rows(result_df.select(prepared_df.columns), prepared_df)
    assert_valid_three_way_split(to_pandas(result_df))

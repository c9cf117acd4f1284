"""Tests comparing local regression (LOESS) with a direct polynomial fit at each point."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import settings
from stargauge.queries.profiles import weekly_trend_band
from stargauge.queries.profiles_sql import SMOOTHED_WEEKLY_TREND
from tests.support import assert_matches_sql, to_pandas


def fit_reference_smoother(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return LOESS fitted values, smoothing each column of `y` independently."""
    fitted = np.full(y.shape, np.nan)
    for index, point in enumerate(x):
        distances = np.abs(x - point)
        radius = np.sort(distances)[max(len(x) * 3 // 4 - 1, 0)]
        in_window = distances < radius
        if in_window.sum() >= 3:
            weights = np.sqrt((1 - (distances[in_window] / radius) ** 3) ** 3)
            fitted[index] = np.polyfit(
                (x[in_window] - point) / radius, y[in_window], 2, w=weights
            )[-1]
    return fitted


def test_confidence_band_matches_smoother_matrix_reference(spark, odd_dir):
    result_df = weekly_trend_band(spark, odd_dir)
    assert_matches_sql(
        result_df.drop("se", "low", "high"), odd_dir, SMOOTHED_WEEKLY_TREND
    )
    weekly_pdf = to_pandas(result_df)
    identity = np.eye(len(weekly_pdf))
    smoother = fit_reference_smoother(weekly_pdf.week_start.to_numpy(float), identity)
    variance = ((weekly_pdf.mean_rating - weekly_pdf.smooth) ** 2).sum() / (
        (identity - smoother) ** 2
    ).sum()
    std_errors = np.sqrt(variance * (smoother**2).sum(axis=1))
    assert weekly_pdf.se.to_numpy() == pytest.approx(std_errors)
    assert (weekly_pdf.high - weekly_pdf.smooth).to_numpy() == pytest.approx(
        1.959964 * std_errors
    )
    assert (weekly_pdf.smooth - weekly_pdf.low).to_numpy() == pytest.approx(
        1.959964 * std_errors
    )

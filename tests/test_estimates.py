"""Tests comparing approximate results with exact results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge.models.bootstrap import bootstrap_errors
from stargauge.operators.profiles import estimate_audiences, find_dominant_keys
from stargauge.queries import profiles
from stargauge.queries.profiles_sql import EXACT_AUDIENCES
from stargauge.sources.tables import RATING_SCHEMA
from tests.support import assert_same_rows, run_sql, to_pandas


def assert_matches_row_bootstrap(
    result_df, model_names: list[str], errors: np.ndarray
) -> None:
    """Compare with a row-level bootstrap of `errors`, which has one column per model."""

    def compute_metrics(sample: np.ndarray) -> list[float]:
        rmse_a, rmse_b = np.sqrt((sample**2).mean(axis=0))
        return [rmse_a, rmse_b, rmse_b - rmse_a]

    rng = np.random.default_rng(0)
    replicates = [compute_metrics(rng.choice(errors, len(errors))) for _ in range(2000)]
    lower_bounds, upper_bounds = np.quantile(replicates, [0.025, 0.975], axis=0)
    actual = {row.measure: row for row in result_df.collect()}
    for name, estimate, low, high in zip(
        [*model_names, "gap"], compute_metrics(errors), lower_bounds, upper_bounds
    ):
        assert actual[name].estimate == pytest.approx(estimate, abs=1e-9)
        interval = (actual[name].ci_low, actual[name].ci_high)
        assert interval == pytest.approx((low, high), abs=(high - low) / 8 + 1e-12)


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_audience_estimates_are_within_tolerance(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    estimated_pdf = to_pandas(profiles.approx_audience_profile(spark, data_dir))
    exact_pdf = run_sql(data_dir, EXACT_AUDIENCES).to_pandas()
    joined_pdf = estimated_pdf.merge(exact_pdf, on=["tag", "rating_year", "n_ratings"])
    assert len(joined_pdf) == len(estimated_pdf) == len(exact_pdf)
    for entity in ("users", "movies"):
        tolerance = np.maximum(2, 0.05 * joined_pdf[f"n_{entity}"])
        assert (
            (joined_pdf[f"approx_{entity}"] - joined_pdf[f"n_{entity}"]).abs()
            <= tolerance
        ).all()


def test_large_overlapping_audiences_are_not_double_counted(spark):
    ratings_df = spark.range(400_000).selectExpr(
        "id % 150001 AS user_id",
        "id % 3001 AS movie_id",
        "id * 150 AS rated_at",
        "if(id % 2 = 0, 'A', 'A|B') AS genres",
    )
    overall = (
        estimate_audiences(ratings_df)
        .where("tag = 'A' AND rating_year IS NULL")
        .first()
    )
    assert (overall.approx_users, overall.approx_movies) == pytest.approx(
        (150_001, 3001), rel=0.03
    )


def test_finds_dominant_keys_in_long_tail_distribution(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 200 = 1 AND id > 200 THEN -2 ELSE id END"
    df = spark.range(100_000, numPartitions=5).selectExpr(f"{key_expr} AS key")
    assert_same_rows(
        find_dominant_keys(df, {"kind": "key"}), [("kind", -1, 500, 100_000)]
    )


@pytest.mark.parametrize(("n_different", "n_copies"), [(1, 0), (8000, 4000)])
def test_bucketed_bootstrap_matches_row_bootstrap(frame, n_different, n_copies):
    rng = np.random.default_rng(8)
    distinct_errors = rng.standard_t(5, (n_different, 1)) + rng.normal(
        0, 0.2, (n_different, 2)
    )
    rows = [
        (user, 1, 3.0, 0, *(3 + error_pair))
        for user, error_pair in enumerate(distinct_errors)
    ]
    rows += rows[:1] * n_copies
    scored_df = frame(rows, f"{RATING_SCHEMA}, a double, b double")
    result_df = bootstrap_errors(scored_df, {"a": F.col("a"), "b": F.col("b")})
    assert_matches_row_bootstrap(result_df, ["a", "b"], np.array(rows)[:, 4:] - 3)

"""DuckDB reference queries for the jobs in `errors`."""

from stargauge.queries.common_sql import (
    COMPARED_MODELS,
    PLAIN_EFFECTS,
    RMSE,
    SETS,
    all_effects,
    lambda_table,
    full_predictions,
    shrunk_effects,
    build_statement,
    year_of,
)

# Predictions used to compute the final model's metrics, including the approximate ones.
VALIDATION_PREDICTIONS = build_statement(
    SETS,
    full_predictions(lambda_table(5.25), "validation"),
    "SELECT * FROM scored WHERE pred IS NOT NULL",
)

_PREDICTIONS = ", ".join(
    f"CASE WHEN {row_filter} THEN {prediction} END AS pred_{method.lower().replace(' ', '_')}"
    for method, prediction, row_filter in COMPARED_MODELS
)

MODEL_PREDICTIONS = build_statement(
    SETS,
    all_effects("seen_test"),
    f"""
SELECT user_id, movie_id, rating, rated_at, genres, age_rating, {_PREDICTIONS} FROM with_effects
UNION ALL BY NAME (SELECT * FROM test EXCEPT ALL SELECT * FROM seen_test)""",
)

RMSE_PER_MOVIE = build_statement(
    SETS,
    PLAIN_EFFECTS,
    f"""
SELECT movie_id, count(*) AS n, count(*) - count(pred) AS n_missing,
       CASE WHEN count(*) = count(pred) THEN {RMSE} END AS rmse, {RMSE} AS rmse_scored
FROM (SELECT movie_id, rating, mu + bi + bu AS pred
      FROM test LEFT JOIN by_movie USING (movie_id) LEFT JOIN by_user USING (user_id), overall)
GROUP BY movie_id""",
)

ERROR_BY_SUPPORT = build_statement(
    SETS,
    shrunk_effects(lambda_table(0, 4.75), "train"),
    """
banded AS (
    SELECT lam, pow(mu + coalesce(bi, 0) + coalesce(bu, 0) - rating, 2) AS square,
           coalesce(pow(10, floor(log10(movie_reg.n))), 0)::BIGINT AS movie_band,
           coalesce(pow(10, floor(log10(user_reg.n))), 0)::BIGINT AS user_band
    FROM (SELECT * FROM test, lams)
    LEFT JOIN movie_reg USING (lam, movie_id) LEFT JOIN user_reg USING (lam, user_id), overall)""",
    """
SELECT movie_band, user_band, count(*) FILTER (lam = 0) AS n,
       sqrt(avg(square) FILTER (lam = 0)) AS rmse_plain,
       sqrt(avg(square) FILTER (lam > 0)) AS rmse_shrunk
FROM banded GROUP BY ALL""",
)

ERROR_BY_SEGMENT = f"""
SELECT dimension, segment, count(*) AS n, avg(pred - rating) AS bias, {RMSE} AS rmse
FROM (SELECT pred, rating, unnest(['genres', 'age', 'year']) AS dimension,
             unnest([genres, age_rating::VARCHAR, {year_of("rated_at")}::VARCHAR]) AS segment
      FROM ({VALIDATION_PREDICTIONS}))
GROUP BY ALL"""

PREDICTION_CALIBRATION = f"""
SELECT floor(2 * pred) / 2 AS band, count(*) AS n, avg(pred) AS mean_pred,
       avg(rating) AS mean_rating, {RMSE} AS rmse,
       sqrt(avg(pow(least(greatest(pred, 0.5), 5) - rating, 2))) AS rmse_clamped
FROM ({VALIDATION_PREDICTIONS}) GROUP BY band"""

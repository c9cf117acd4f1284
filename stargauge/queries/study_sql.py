"""DuckDB statements for the jobs in `study`, excluding those that use a random split."""

from stargauge.queries.common_sql import (
    COMPARED_MODELS,
    PLAIN_EFFECTS,
    RMSE,
    SETS,
    all_effects,
    lambda_table,
    shrunk_effects,
    build_statement,
)
from stargauge.queries.profiles_sql import AGE_PROFILE, SMOOTHED_WEEKLY_TREND
from stargauge.queries.tuning_sql import (
    SWEEP_FULL,
    SWEEP_MOVIE,
    SWEEP_MOVIE_USER,
    SWEEP_VALIDATION,
)

COMPARE_MODELS = build_statement(
    SETS,
    all_effects("seen_test"),
    " UNION ALL ".join(
        f"""
SELECT {ordinal} AS ordinal, '{method}' AS method, count(pred) AS n_scored,
       count(*) - count(pred) AS n_unscored, {RMSE} AS rmse
FROM (SELECT rating, {prediction_sql} AS pred FROM with_effects WHERE {predicate})"""
        for ordinal, (method, prediction_sql, predicate) in enumerate(
            COMPARED_MODELS, start=1
        )
    ),
)

TUNE_REGULARIZATION = " UNION ALL ".join(
    f"""
(SELECT '{method}' AS method, CASE WHEN rmse IS NOT NULL THEN lam END AS best_lam, n_scored, rmse
 FROM ({sweep_sql}) ORDER BY rmse, lam LIMIT 1)"""
    for method, sweep_sql in (
        ("M reg", SWEEP_MOVIE),
        ("MU reg", SWEEP_MOVIE_USER),
        ("MUG2A reg", SWEEP_FULL),
    )
)

VALIDATE_FINAL_MODEL = build_statement(
    SETS,
    f"""
SELECT max(n_scored) AS n_scored, (SELECT count(*) FROM validation) - max(n_scored) AS n_dropped,
       max(rmse) FILTER (lam = 5.25) AS rmse,
       max(lam) FILTER (is_best) AS best_lam, max(rmse) FILTER (is_best) AS best_rmse
FROM ({SWEEP_VALIDATION})""",
)

PUBLISH_REPORT_TABLES = build_statement(
    SETS,
    f"weeks AS ({SMOOTHED_WEEKLY_TREND})",
    f"""
SELECT 'weekly' AS section, week_start::DOUBLE AS x, NULL AS label, mean_rating AS y FROM weeks
UNION ALL SELECT 'weekly_smooth', week_start, NULL, smooth FROM weeks
UNION ALL SELECT 'age', age_rating, NULL, mean_rating FROM ({AGE_PROFILE})
UNION ALL SELECT 'lambda', lam, NULL, rmse FROM ({SWEEP_FULL})
UNION ALL SELECT 'models', ordinal, method, rmse FROM ({COMPARE_MODELS})
UNION ALL SELECT 'final', 5.25, NULL, rmse FROM ({VALIDATE_FINAL_MODEL})
UNION ALL SELECT 'mean', 0, NULL, mu FROM overall""",
)

SNAPSHOT_SPLITS = build_statement(SETS, "SELECT * FROM all_sets")

SNAPSHOT_MODEL = build_statement(
    SETS,
    PLAIN_EFFECTS,
    shrunk_effects(lambda_table(5.25)),
    """
SELECT 'movie' AS effect, movie_id::VARCHAR AS level, n, bi AS estimate FROM movie_reg
UNION ALL SELECT 'user', user_id::VARCHAR, n, bu FROM user_reg
UNION ALL SELECT 'genres', genres, n, bg FROM genres_reg
UNION ALL SELECT 'age', age_rating::VARCHAR, n, ba FROM by_age
UNION ALL SELECT 'mean', NULL, count(*), avg(rating) FROM train""",
)

"""DuckDB statements for the jobs in `tuning`."""

from stargauge.queries.common_sql import (
    GRID,
    PLAIN_EFFECTS,
    RMSE,
    SETS,
    lambda_table,
    full_predictions,
    nearest_boundary,
    shrunk_effects,
    build_statement,
    year_of,
)
from stargauge.queries.effects_sql import DATE_EFFECT


def _rmse_curve_sql(eval_table: str, prediction_sql: str) -> str:
    return build_statement(
        SETS,
        full_predictions(GRID, eval_table),
        f"""
SELECT lam, count(pred) AS n_scored, {RMSE} AS rmse
FROM lams LEFT JOIN (SELECT lam, rating, {prediction_sql} AS pred FROM scored) USING (lam)
GROUP BY lam""",
    )


SWEEP_MOVIE = _rmse_curve_sql(
    "(SELECT * FROM seen_test WHERE age_rating >= 0)", "mu + bi"
)

SWEEP_MOVIE_USER = _rmse_curve_sql(
    "(SELECT * FROM seen_test WHERE age_rating >= 0)", "mu + bi + bu"
)

SWEEP_FULL = _rmse_curve_sql("test", "pred")

SWEEP_VALIDATION = f"""
SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, lam) = 1 AS is_best
FROM ({_rmse_curve_sql("validation", "pred")})"""

SWEEP_SEPARATE_LAMBDAS = build_statement(
    SETS,
    shrunk_effects(lambda_table(*range(11))),
    """
pairs AS (SELECT m.lam AS lam_movie, u.lam AS lam_user FROM lams m, lams u),
scored AS (
    SELECT lam_movie, lam_user, rating, mu + bi + bu_sum / (user_reg.n + lam_user) AS pred
    FROM seen_test JOIN movie_reg USING (movie_id) JOIN user_reg USING (lam, user_id)
    JOIN pairs ON lam = lam_movie, overall
    WHERE age_rating >= 0)""",
    f"""
SELECT lam_movie, lam_user, count(pred) AS n_scored, {RMSE} AS rmse
FROM pairs LEFT JOIN scored USING (lam_movie, lam_user) GROUP BY ALL""",
)

SWEEP_AGE_SHRINKAGE = build_statement(
    SETS,
    full_predictions(lambda_table(4.75), "test"),
    f"""
grid AS ({GRID}),
rescored AS (
    SELECT grid.lam, rating, mu + bi + bu + bg + ba * age_n / (age_n + grid.lam) AS pred
    FROM scored, grid)""",
    f"""
SELECT lam, count(pred) AS n_scored, {RMSE} AS rmse
FROM grid LEFT JOIN rescored USING (lam) GROUP BY lam""",
)

_BEST_LAMBDA_SQL = "SELECT lam FROM chosen"

TUNE_REFIT_VALIDATE = build_statement(
    SETS,
    f"""
chosen AS (SELECT lam FROM ({SWEEP_FULL}) WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1),
usable AS (SELECT * FROM train UNION ALL SELECT * FROM test),
first_scores AS (
    WITH {full_predictions(_BEST_LAMBDA_SQL, "validation")}
    SELECT user_id, movie_id, rating, genres, age_rating, pred FROM scored WHERE pred IS NOT NULL),
second_scores AS (
    WITH train AS (SELECT * FROM usable),
    released AS (SELECT * FROM usable WHERE age_rating >= 0),
    overall AS (SELECT avg(rating) AS mu FROM usable),
    {full_predictions(_BEST_LAMBDA_SQL, "(SELECT * EXCLUDE (pred) FROM first_scores)")}
    SELECT rating, pred FROM scored)""",
    f"""
SELECT fitted_on, lam, n_scored, rmse
FROM chosen, (
    SELECT 'train' AS fitted_on, count(pred) AS n_scored, {RMSE} AS rmse FROM first_scores
    UNION ALL SELECT 'usable', count(pred), {RMSE} FROM second_scores)""",
)


def _out_of_sample_ctes(period_sql: str, train_predicate: str, lambdas_sql: str) -> str:
    """Build the `scored` CTE: ratings with effects fitted on periods matching `train_predicate`."""
    return f"""
lams AS ({lambdas_sql}),
periods AS (SELECT *, {period_sql} AS period FROM train),
training AS (
    SELECT * FROM periods JOIN (SELECT DISTINCT period AS tested FROM periods) ON {train_predicate}),
means AS (SELECT tested, count(*) AS n_train, avg(rating) AS mu FROM training GROUP BY tested),
movies_then AS (
    SELECT tested, lam, movie_id, sum(rating - mu) / (count(*) + lam) AS bi
    FROM training JOIN means USING (tested), lams GROUP BY tested, lam, movie_id),
users_then AS (
    SELECT tested, lam, user_id, sum(rating - mu - bi) / (count(*) + lam) AS bu
    FROM training JOIN means USING (tested) JOIN movies_then USING (tested, movie_id)
    GROUP BY tested, lam, user_id),
scored AS (
    SELECT * FROM (SELECT *, period AS tested FROM periods, lams) JOIN means USING (tested)
    LEFT JOIN movies_then USING (tested, lam, movie_id)
    LEFT JOIN users_then USING (tested, lam, user_id))"""


CROSS_VALIDATE_LAMBDA = build_statement(
    SETS,
    _out_of_sample_ctes("rated_at % 5", "period <> tested", GRID),
    f"""
SELECT tested::INTEGER AS fold, lam, count(pred) AS n_scored, {RMSE} AS rmse,
       avg({RMSE}) OVER (PARTITION BY lam) AS mean_rmse
FROM (SELECT range AS tested, lam FROM range(5), lams)
LEFT JOIN (SELECT *, mu + bi + bu AS pred FROM scored) USING (tested, lam)
GROUP BY tested, lam""",
)

YEARLY_BACKTEST = build_statement(
    SETS,
    _out_of_sample_ctes(year_of("rated_at"), "period < tested", lambda_table(4.75)),
    """
SELECT tested AS rating_year, n_train, count(*) AS n_test, count(bi + bu) AS n_warm,
       sqrt(avg(pow(mu + coalesce(bi, 0) + coalesce(bu, 0) - rating, 2))) AS rmse,
       sqrt(avg(pow(mu + bi + bu - rating, 2))) AS rmse_warm
FROM scored GROUP BY ALL""",
)

DATE_MODEL_RMSE = build_statement(
    SETS,
    PLAIN_EFFECTS,
    f"""
dated AS (
    SELECT rating, mu + bi + bu AS pred, bd
    FROM seen_test JOIN by_movie USING (movie_id) JOIN by_user USING (user_id)
    JOIN ({DATE_EFFECT}) ON month_start = {nearest_boundary("month")}, overall
    WHERE bd IS NOT NULL)""",
    f"""
SELECT 'MU' AS method, count(*) AS n_scored, {RMSE} AS rmse FROM dated
UNION ALL SELECT 'MUD', count(*), {RMSE} FROM (SELECT rating, pred + bd AS pred FROM dated)""",
)

"""DuckDB reference queries for the jobs in `effects`, except the iterative joint fits."""

from stargauge.queries.common_sql import (
    MESSAGES,
    MOVIE_AND_USER_EFFECTS,
    PLAIN_EFFECTS,
    SETS,
    SMOOTHED,
    VALID,
    lambda_table,
    nearest_boundary,
    shrunk_effects,
    build_statement,
)

MOVIE_EFFECT = build_statement(
    SETS, PLAIN_EFFECTS, "SELECT movie_id, n, mu, bi FROM by_movie, overall"
)

USER_EFFECT = build_statement(SETS, PLAIN_EFFECTS, "SELECT * FROM by_user")

AGE_EFFECT = build_statement(SETS, PLAIN_EFFECTS, "SELECT * FROM by_age")

GENRE_TAG_EFFECT = build_statement(SETS, PLAIN_EFFECTS, "SELECT * FROM by_tag")

GENRE_SUM_EFFECT = build_statement(SETS, PLAIN_EFFECTS, "SELECT * FROM tag_sums")

GENRE_MIX_EFFECT = build_statement(SETS, PLAIN_EFFECTS, "SELECT * FROM by_mix")

MOVIE_EFFECT_REG = build_statement(
    SETS,
    shrunk_effects(lambda_table(1.75)),
    "SELECT movie_id, n, bi_sum, bi FROM movie_reg",
)

MOVIE_USER_REG = build_statement(
    SETS, shrunk_effects(lambda_table(4.75)), MOVIE_AND_USER_EFFECTS
)

DATE_EFFECT = build_statement(
    SETS,
    PLAIN_EFFECTS,
    f"""
points AS (
    SELECT 1 AS series, {nearest_boundary("month")} AS x, count(*) AS n, avg(residual) AS y
    FROM after_users GROUP BY x)""",
    SMOOTHED,
    "SELECT x AS month_start, n, y AS bd_raw, smooth AS bd FROM smoothed",
)

REFRESH_MODEL_INCREMENTALLY = build_statement(
    MESSAGES,
    f"""
combined AS (
    SELECT user_id, movie_id, rating, NULL AS genres FROM ratings WHERE {VALID}
    UNION ALL SELECT user_id, movie_id, rating, NULL FROM messages),
overall AS (SELECT avg(rating) AS mu FROM combined)""",
    shrunk_effects(lambda_table(4.75), "combined"),
    MOVIE_AND_USER_EFFECTS,
)

FOLD_IN_NEW_USERS = build_statement(
    SETS,
    MESSAGES,
    shrunk_effects(lambda_table(4.75), "train"),
    """
SELECT user_id, count(*) AS n, count(*) - count(bi) AS n_new_movie,
       sum(rating - mu - coalesce(bi, 0)) / (count(*) + 4.75) AS bu
FROM messages LEFT JOIN movie_reg USING (movie_id), overall
WHERE user_id NOT IN (SELECT user_id FROM train)
GROUP BY user_id""",
)


def _running_totals_sql(source: str, key: str, sum_expr: str) -> str:
    """Build a query for the inclusive running count `n` and sum `total` per key and second."""
    return f"""
    SELECT DISTINCT {key} AS id, rated_at AS changed_at,
           count(*) OVER so_far AS n, sum({sum_expr}) OVER so_far AS total
    FROM {source} WINDOW so_far AS (PARTITION BY {key} ORDER BY rated_at)"""


def _with_prior_movie_effect(source: str) -> str:
    """Build a query that adds the global mean and movie effect from strictly before each rating."""
    return f"""
    SELECT user_id, movie_id, rating, rated_at, whole.total / whole.n AS mu,
           coalesce(movie.n, 0) AS movie_n,
           coalesce((movie.total - movie.n * mu) / (movie.n + 4.75), 0) AS bi
    FROM {source}
    ASOF LEFT JOIN log_totals whole ON rated_at > whole.changed_at
    ASOF LEFT JOIN movie_totals movie ON movie_id = movie.id AND rated_at > movie.changed_at"""


BACKFILL_EFFECT_HISTORY = build_statement(
    SETS,
    f"""
log_totals AS ({_running_totals_sql("train", "true", "rating")}),
movie_totals AS ({_running_totals_sql("train", "movie_id", "rating")}),
known_train AS ({_with_prior_movie_effect("train")}),
known_test AS ({_with_prior_movie_effect("test")}),
user_totals AS ({_running_totals_sql("known_train", "user_id", "coalesce(rating - mu - bi, 0)")})""",
    """
SELECT known_test.*, coalesce(n, 0) AS user_n, coalesce(total / (n + 4.75), 0) AS bu,
       mu + bi + bu AS pred
FROM known_test ASOF LEFT JOIN user_totals ON user_id = id AND rated_at > changed_at""",
)

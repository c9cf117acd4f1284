"""DuckDB statements for the jobs in `preparation`, excluding the random splits."""

from stargauge.queries.common_sql import (
    LISTED_TAGS,
    SETS,
    VALID,
    lambda_table,
    shrunk_effects,
    build_statement,
    year_of,
)

PREPARE_RATINGS = build_statement(
    SETS,
    f"""
SELECT ratings.*, title, genres, {year_of("rated_at")} AS rating_year, release_year,
       rating_year - release_year AS age_rating
FROM ratings LEFT JOIN catalogue USING (movie_id)""",
)

EXPLODE_GENRES = build_statement(
    SETS,
    f"""
SELECT user_id, movie_id, rating, rated_at,
       generate_subscripts(string_split(genres, '|'), 1)::INTEGER AS tag_index,
       unnest({LISTED_TAGS}) AS tag
FROM train""",
)

NUMBER_RATINGS = """
SELECT row_number() OVER (
           ORDER BY rated_at NULLS LAST, user_id, movie_id, rating NULLS LAST) AS row_id, *
FROM ratings"""

RATINGS_WITH_TOTALS = build_statement(
    SETS,
    shrunk_effects(lambda_table(4.75), "train"),
    """
SELECT user_id, movie_id, rating, rated_at,
       movie_reg.n AS movie_n, bi_sum AS movie_sum, user_reg.n AS user_n, bu_sum AS user_sum
FROM train JOIN movie_reg USING (movie_id) JOIN user_reg USING (user_id)""",
)

RESTRICT_TO_SEEN = build_statement(SETS, "SELECT * EXCLUDE (genres) FROM seen_test")

REMOVED_ROWS = build_statement(
    SETS,
    """
flagged AS (
    SELECT * EXCLUDE (genres),
           NOT EXISTS (SELECT 1 FROM released r WHERE r.movie_id = v.movie_id) AS unseen_movie,
           NOT EXISTS (SELECT 1 FROM released r WHERE r.user_id = v.user_id) AS unseen_user,
           NOT EXISTS (SELECT 1 FROM released r WHERE r.age_rating = v.age_rating) AS unseen_age
    FROM validation v)""",
    "SELECT * FROM flagged WHERE unseen_movie OR unseen_user OR unseen_age",
)

_IS_DENSE = """count(*) OVER (PARTITION BY user_id) >= 20
           AND count(*) OVER (PARTITION BY movie_id) >= 5"""

CURATE_DENSE_DATASET = f"""
WITH RECURSIVE screened AS (
    SELECT *, CASE
        WHEN NOT coalesce({VALID}, false) THEN 'invalid'
        WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
        WHEN row_number() OVER (PARTITION BY user_id, movie_id, {VALID}
                                ORDER BY rated_at DESC, rating DESC) > 1 THEN 'superseded'
        END AS fault
    FROM ratings),
peeled AS (
    SELECT 0 AS step, user_id, movie_id, {_IS_DENSE} AS stays
    FROM screened WHERE fault IS NULL
    UNION ALL
    SELECT step + 1, user_id, movie_id, {_IS_DENSE}
    FROM (SELECT *, bool_and(stays) OVER () AS settled FROM peeled) WHERE stays AND NOT settled),
core AS (SELECT * FROM peeled WHERE stays AND step = (SELECT max(step) FROM peeled)),
by_user AS (SELECT user_id, count(*) AS n FROM core GROUP BY ALL),
by_movie AS (SELECT movie_id, count(*) AS n FROM core GROUP BY ALL)
SELECT user_id, movie_id, rating, rated_at,
       coalesce(fault, if(by_user.n + by_movie.n IS NULL, 'sparse', 'kept')) AS status,
       coalesce(by_user.n, 0) AS user_n, coalesce(by_movie.n, 0) AS movie_n
FROM screened LEFT JOIN by_user USING (user_id) LEFT JOIN by_movie USING (movie_id)"""

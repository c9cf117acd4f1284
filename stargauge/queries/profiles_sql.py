"""DuckDB statements for the jobs in `profiles`."""

from stargauge.queries.common_sql import (
    DISTINCT_TAGS,
    SETS,
    SMOOTHED,
    nearest_boundary,
    build_statement,
    year_of,
)

DATASET_PROFILE = build_statement(
    SETS,
    """
members AS (
    SELECT * FROM all_sets
    UNION ALL SELECT * REPLACE ('usable' AS split) FROM all_sets WHERE split <> 'validation'
    UNION ALL SELECT * REPLACE ('all' AS split) FROM all_sets)""",
    """
SELECT split, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(DISTINCT genres) AS n_genre_mixes,
       min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating
FROM unnest(['train', 'test', 'validation', 'usable', 'all']) names(split)
LEFT JOIN members USING (split)
GROUP BY split""",
)

RATING_DISTRIBUTION = build_statement(
    SETS,
    """
shares AS (
    SELECT split, rating, count(user_id) AS n,
           count(user_id) / nullif(sum(count(user_id)) OVER (PARTITION BY split), 0) AS share
    FROM (SELECT * FROM unnest(['train', 'test', 'validation']) names(split),
                        (SELECT DISTINCT rating FROM all_sets))
    LEFT JOIN all_sets USING (split, rating)
    GROUP BY split, rating)""",
    """
SELECT s.*, s.share - t.share AS share_gap
FROM shares s JOIN shares t ON s.rating = t.rating AND t.split = 'train'""",
)

RATING_TREND = build_statement(
    SETS,
    " UNION ALL ".join(f"""
SELECT '{unit}' AS unit, {nearest_boundary(unit)} AS bucket, count(*) AS n, avg(rating) AS mean_rating
FROM train GROUP BY bucket""" for unit in ("day", "week", "month")),
)

SMOOTHED_WEEKLY_TREND = build_statement(
    SETS,
    f"""
points AS (
    SELECT 1 AS series, {nearest_boundary("week")} AS x, count(*) AS n, avg(rating) AS y
    FROM train GROUP BY x)""",
    SMOOTHED,
    "SELECT x AS week_start, n, y AS mean_rating, smooth FROM smoothed",
)

SMOOTHED_GENRE_TRENDS = build_statement(
    SETS,
    f"""
points AS (
    SELECT series, {nearest_boundary("month")} AS x, count(*) AS n, avg(rating) AS y
    FROM (SELECT *, unnest({DISTINCT_TAGS}) AS series FROM train) GROUP BY series, x)""",
    SMOOTHED,
    "SELECT series AS tag, x AS month_start, n, y AS mean_rating, smooth FROM smoothed",
)

AGE_PROFILE = build_statement(
    SETS,
    """
SELECT age_rating, count(*) AS n, avg(rating) AS mean_rating, mu, age_rating <= 60 AS within_cap
FROM released, overall GROUP BY ALL""",
)

APPROX_DOMINANT_KEYS = build_statement(
    SETS,
    """
counts AS (
    SELECT 'movie' AS kind, movie_id AS id, count(*) AS approx_n FROM train GROUP BY id
    UNION ALL SELECT 'user', user_id, count(*) FROM train GROUP BY user_id)""",
    """
SELECT * FROM counts, (SELECT count(*) AS n_total FROM train) WHERE approx_n * 200 >= n_total""",
)

# The exact counts that `approx_audience_profile` estimates.
EXACT_AUDIENCES = build_statement(
    SETS,
    f"""
SELECT tag, rating_year, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM (SELECT *, {year_of("rated_at")} AS rating_year, unnest({DISTINCT_TAGS}) AS tag FROM train)
GROUP BY GROUPING SETS ((tag, rating_year), (tag))""",
)

"""DuckDB reference queries for the jobs in `loading`."""

from stargauge.queries.common_sql import ARCHIVE, SETS, VALID, build_statement, year_of

READ_RATINGS = build_statement(ARCHIVE, "SELECT * FROM archive_ratings")

READ_MOVIES = build_statement(ARCHIVE, "SELECT * FROM archive_movies")

AUDIT_RATING_FILES = build_statement(
    ARCHIVE,
    "SELECT file_name, status, count(*) AS n_lines FROM judged_lines GROUP BY ALL",
)

RATING_QUALITY_REPORT = build_statement(
    SETS,
    f"""
logs AS (
    SELECT source, r.* EXCLUDE (source), catalogue.movie_id IS NOT NULL AS listed,
           {year_of("rated_at")} - release_year AS age
    FROM (SELECT 'ratings' AS source, * FROM ratings
          UNION ALL SELECT 'probe_ratings', * FROM probe_ratings
          UNION ALL SELECT 'audit_ratings', * FROM audit_ratings) r
    LEFT JOIN catalogue ON r.movie_id = catalogue.movie_id),
among_all AS (
    SELECT source, count(user_id) AS n_checked,
           count(user_id) FILTER (rating IS NULL) AS missing_rating,
           count(user_id) FILTER (NOT rating BETWEEN 0.5 AND 5) AS off_scale,
           count(user_id) FILTER (rated_at IS NULL) AS missing_time
    FROM unnest(['ratings', 'probe_ratings', 'audit_ratings']) s(source)
    LEFT JOIN logs USING (source) GROUP BY source),
among_valid AS (
    SELECT source, count(user_id) AS n_checked,
           count(user_id) FILTER (NOT listed) AS unknown_movie,
           count(user_id) FILTER (listed AND age IS NULL) AS no_release_year,
           count(user_id) FILTER (age < 0) AS before_release,
           count(user_id) - count(DISTINCT (user_id, movie_id, rating, rated_at))
               FILTER (user_id IS NOT NULL) AS repeated_row,
           count(user_id) - count(DISTINCT (user_id, movie_id))
               FILTER (user_id IS NOT NULL) AS repeated_pair
    FROM (SELECT source FROM among_all)
    LEFT JOIN (SELECT * FROM logs WHERE {VALID}) USING (source) GROUP BY source)""",
    """
SELECT source, issue, n_checked, n_found
FROM among_all UNPIVOT (n_found FOR issue IN (missing_rating, off_scale, missing_time))
UNION ALL
SELECT source, issue, n_checked, n_found
FROM among_valid UNPIVOT (n_found FOR issue IN (
    unknown_movie, no_release_year, before_release, repeated_row, repeated_pair))""",
)

UPSERT_RATINGS = f"""
SELECT * FROM (
    SELECT user_id, movie_id, rating, rated_at, NULL::BIGINT AS feed_id FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, rated_at, feed_id FROM rating_feed)
WHERE {VALID}
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC, feed_id DESC NULLS LAST, rating DESC) = 1"""

UPSERT_MOVIES = build_statement(
    ARCHIVE,
    """
SELECT d.movie_id, d.title, d.genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN m.title = d.title AND m.genres = d.genres THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM archive_movies d LEFT JOIN movies m ON d.movie_id = m.movie_id
UNION ALL
SELECT movie_id, title, genres, 'kept' FROM movies ANTI JOIN archive_movies USING (movie_id)""",
)

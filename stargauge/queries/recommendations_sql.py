"""DuckDB statements for the jobs in `recommendations`."""

from stargauge.queries.common_sql import (
    DISTINCT_TAGS,
    PLAIN_EFFECTS,
    REQUESTS,
    SETS,
    lambda_table,
    full_predictions,
    shrunk_effects,
    build_statement,
    year_of,
)

PREDICT_RATINGS = build_statement(
    SETS,
    REQUESTS,
    full_predictions(lambda_table(5.25), "requests"),
    "SELECT request_id, user_id, movie_id, bi, bu, bg, ba, pred FROM scored",
)

# Defines `lists`: each known user's top 10 unrated movies, by model score and by popularity.
_RECOMMENDATION_CTES = f"""{SETS}, {PLAIN_EFFECTS}, {shrunk_effects(lambda_table(5.25))},
movie_scores AS (
    SELECT 'model' AS method, movie_id, mu + bi + bg + ba AS score
    FROM movie_reg JOIN catalogue USING (movie_id)
    JOIN genres_reg ON genres_reg.genres IS NOT DISTINCT FROM catalogue.genres
    JOIN by_age ON age_rating = (SELECT {year_of("max(rated_at)")} FROM train) - release_year,
    overall
    UNION ALL SELECT 'popular', movie_id, count(*) FROM train GROUP BY movie_id),
ranking AS (
    SELECT *, row_number() OVER (PARTITION BY method ORDER BY score DESC, movie_id) AS place
    FROM movie_scores),
reach AS (
    SELECT user_id, bu, unnest(range(1, n_rated + 11)) AS place
    FROM user_reg JOIN (SELECT user_id, count(*) AS n_rated FROM train GROUP BY ALL)
    USING (user_id)),
lists AS (
    SELECT method, user_id,
           row_number() OVER (PARTITION BY method, user_id ORDER BY place)::INTEGER AS rank,
           movie_id, score + bu AS score
    FROM (SELECT * FROM reach JOIN ranking USING (place)) ANTI JOIN train USING (user_id, movie_id)
    QUALIFY rank <= 10)"""

RECOMMEND_TOP_N = build_statement(
    _RECOMMENDATION_CTES, "SELECT * EXCLUDE (method) FROM lists WHERE method = 'model'"
)

RECOMMENDATION_HIT_RATE = build_statement(
    _RECOMMENDATION_CTES,
    """
liked AS (
    SELECT user_id, movie_id FROM test WHERE rating >= 4
    EXCEPT SELECT user_id, movie_id FROM train),
cells AS (SELECT * FROM unnest(['model', 'popular']) m(method), unnest([1, 5, 10]) c(k)),
by_judged_user AS (
    SELECT method, k, user_id, count(*) AS n_liked, count(*) FILTER (rank <= k) AS hits
    FROM (SELECT * FROM liked, cells) LEFT JOIN lists USING (method, user_id, movie_id)
    WHERE user_id IN (SELECT user_id FROM lists WHERE method = 'model')
    GROUP BY ALL)""",
    """
SELECT method, k, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg((hits > 0)::INTEGER) AS hit_rate, avg(hits / n_liked) AS recall
FROM cells LEFT JOIN by_judged_user USING (method, k) GROUP BY ALL""",
)

TOP_MOVIES_PER_GENRE = build_statement(
    SETS,
    f"""
tagged AS (
    SELECT unnest({DISTINCT_TAGS}) AS tag, *
    FROM (SELECT movie_id, count(*) AS n, sum(rating) / count(*) AS mean_rating,
                 (sum(rating) + 1.75 * mu) / (count(*) + 1.75) AS score
          FROM train, overall GROUP BY movie_id, mu)
    JOIN movies USING (movie_id))""",
    """
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY score DESC, movie_id)::INTEGER AS rank,
       movie_id, title, n, mean_rating, score,
       row_number() OVER (PARTITION BY tag ORDER BY mean_rating DESC, movie_id) AS plain_rank
FROM tagged QUALIFY rank <= 10""",
)

LAUNCH_UNRATED_MOVIES = build_statement(
    SETS,
    f"""
by_movie AS (
    SELECT movie_id, sum(rating - mu) / (count(*) + 4.75) AS bi FROM train, overall GROUP BY ALL),
by_user AS (
    SELECT user_id, sum(rating - mu - bi) / (count(*) + 4.75) AS bu
    FROM train JOIN by_movie USING (movie_id), overall GROUP BY ALL),
tagged AS (
    SELECT movie_id, len(tags) AS n_tags, unnest(tags) AS tag
    FROM (SELECT movie_id, {DISTINCT_TAGS} AS tags FROM movies)),
tastes AS (
    SELECT user_id, tag, sum(rating - mu - bi - bu) / (count(*) + 4.75) AS taste
    FROM train JOIN by_movie USING (movie_id) JOIN by_user USING (user_id)
    JOIN tagged USING (movie_id), overall GROUP BY ALL),
affinities AS (
    SELECT movie_id, user_id, sum(taste) / any_value(n_tags) AS affinity
    FROM (SELECT * FROM tagged ANTI JOIN by_movie USING (movie_id)) JOIN tastes USING (tag)
    GROUP BY ALL)""",
    """
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id
                          ORDER BY round(affinity, 9) DESC, user_id)::INTEGER AS rank,
       user_id, affinity
FROM affinities WHERE affinity > 1e-9 QUALIFY rank <= 100""",
)

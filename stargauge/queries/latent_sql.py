"""DuckDB reference queries for the jobs in `latent` that can be expressed in SQL."""

from stargauge.queries.common_sql import (
    SETS,
    lambda_table,
    shrunk_effects,
    build_statement,
)

_NEIGHBOURS = f"""{SETS}, {shrunk_effects(lambda_table(4.75), "train")},
residuals AS (
    SELECT user_id, movie_id, avg(rating - mu - bi - bu) AS x
    FROM train JOIN movie_reg USING (movie_id) JOIN user_reg USING (user_id), overall GROUP BY ALL),
neighbours AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
           sum(a.x * b.x) / sqrt((sum(a.x * a.x) + 4.75) * (sum(b.x * b.x) + 4.75)) AS similarity
    FROM residuals a JOIN residuals b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING n_common >= 5 AND similarity > 1e-9)"""

SIMILAR_MOVIES = build_statement(
    _NEIGHBOURS,
    """
SELECT movie_id, row_number() OVER closest::INTEGER AS rank, neighbour_id, n_common, similarity
FROM neighbours
WINDOW closest AS (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)
QUALIFY rank <= 10""",
)

NEIGHBOUR_PREDICTIONS = build_statement(
    _NEIGHBOURS,
    """
votes AS (
    SELECT asked.user_id, asked.movie_id, count(*) AS n_votes,
           sum(similarity * x) / (1 + sum(similarity)) AS vote
    FROM (SELECT DISTINCT user_id, movie_id FROM test) asked
    JOIN neighbours USING (movie_id)
    JOIN residuals r ON r.user_id = asked.user_id AND r.movie_id = neighbour_id
    GROUP BY ALL)""",
    """
SELECT user_id, movie_id, rating, rated_at, mu + coalesce(bi, 0) + coalesce(bu, 0) AS baseline,
       coalesce(n_votes, 0) AS n_neighbours, baseline + coalesce(vote, 0) AS pred
FROM test LEFT JOIN movie_reg USING (movie_id) LEFT JOIN user_reg USING (user_id)
LEFT JOIN votes USING (user_id, movie_id), overall""",
)

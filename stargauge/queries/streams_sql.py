"""DuckDB statements for the results of the jobs in `streams` once all input is processed."""

from stargauge.queries.common_sql import (
    ARCHIVE,
    MESSAGES,
    REQUESTS,
    RMSE,
    SETS,
    lambda_table,
    full_predictions,
    nearest_boundary,
    prepared,
    build_statement,
)

STREAM_INGEST_RATINGS = build_statement(
    ARCHIVE,
    "catalogue AS (SELECT * FROM archive_movies)",
    prepared("ingested", "archive_ratings"),
    "SELECT * FROM ingested",
)

STREAM_LATEST_RATINGS = build_statement(
    MESSAGES,
    """
SELECT user_id, movie_id, rating, rated_at, feed_id FROM messages
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC, feed_id DESC) = 1""",
)

STREAM_MOVIE_EFFECTS = build_statement(
    MESSAGES,
    """
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, mu,
       sum(rating - mu) / (count(*) + 1.75) AS bi
FROM messages, (SELECT avg(rating) AS mu FROM messages) GROUP BY movie_id, mu""",
)

STREAM_WEEKLY_TREND = build_statement(
    MESSAGES,
    f"""
SELECT {nearest_boundary("week")} AS week_start, count(*) AS n,
       count(*) FILTER (epoch_us(received_at) > (rated_at + 604800) * 1000000) AS n_late,
       avg(rating) AS mean_rating
FROM messages GROUP BY week_start""",
)

STREAM_PREDICTIONS = build_statement(
    SETS,
    REQUESTS,
    full_predictions(lambda_table(5.25), "requests"),
    """
SELECT request_id, mu + list_sum([0, bi, bu, bg, ba]) AS pred,
       4 - list_count([bi, bu, bg, ba])::INTEGER AS n_missing
FROM scored""",
)

STREAM_ERROR_MONITOR = build_statement(
    SETS,
    MESSAGES,
    prepared("live", "messages"),
    full_predictions(lambda_table(5.25), "live"),
    f"""
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on, count(*) AS n,
       count(pred) AS n_scored, avg(pred - rating) AS bias, {RMSE} AS rmse
FROM scored GROUP BY received_on""",
)

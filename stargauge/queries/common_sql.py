"""Shared SQL fragments for the DuckDB reference queries.

The queries define each job's expected result and are used to verify the Spark jobs, so they favour
simplicity over scalability. Each input table must be registered as a view of the same name.
"""

from __future__ import annotations

VALID = "rating BETWEEN 0.5 AND 5 AND rated_at IS NOT NULL"
RELEASE_YEAR = r"TRY_CAST(regexp_extract(title, '\(([12][0-9]{3})\)', 1) AS INTEGER)"
GRID = "SELECT range / 4 AS lam FROM range(41)"
RMSE = "sqrt(avg(pow(pred - rating, 2)))"
LISTED_TAGS = "coalesce(string_split(genres, '|'), [NULL])"
DISTINCT_TAGS = "list_distinct(regexp_extract_all(genres, '[^|]+'))"


def build_statement(*parts: str) -> str:
    """Build a statement from CTEs followed by a final SELECT."""
    return f"WITH {','.join(parts[:-1])}\n{parts[-1]}"


def year_of(epoch_seconds: str) -> str:
    """Return SQL that extracts the UTC year from epoch seconds."""
    return f"year(make_timestamp({epoch_seconds} * 1000000))::INTEGER"


def nearest_boundary(unit: str) -> str:
    """Return SQL that rounds `rated_at` to the nearest day, Sunday or month, in epoch seconds."""
    timestamp = "make_timestamp(rated_at * 1000000)"
    start = f"date_trunc('{unit}', {timestamp})"
    if unit == "week":
        start = f"(date_trunc('week', {timestamp} + INTERVAL 1 DAY) - INTERVAL 1 DAY)"
    low = f"epoch({start})::BIGINT"
    high = f"epoch({start} + INTERVAL 1 {unit})::BIGINT"
    return f"CASE WHEN rated_at - {low} >= {high} - rated_at THEN {high} ELSE {low} END"


def prepared(name: str, source: str) -> str:
    """Build a CTE called `name` with the valid ratings of `source`, plus genres and movie age."""
    return f"""
{name} AS (
    SELECT r.*, genres, {year_of("rated_at")} - release_year AS age_rating
    FROM {source} r LEFT JOIN catalogue USING (movie_id)
    WHERE {VALID})"""


SETS = f"""
catalogue AS (SELECT *, {RELEASE_YEAR} AS release_year FROM movies),
{prepared("train", "ratings")},
{prepared("test", "probe_ratings")},
{prepared("validation", "audit_ratings")},
all_sets AS (
    SELECT 'train' AS split, * FROM train
    UNION ALL SELECT 'test', * FROM test
    UNION ALL SELECT 'validation', * FROM validation),
released AS (SELECT * FROM train WHERE age_rating >= 0),
overall AS (SELECT avg(rating) AS mu FROM train),
seen_test AS (
    SELECT * FROM test
    WHERE movie_id IN (SELECT movie_id FROM train)
      AND user_id IN (SELECT user_id FROM train)
      AND EXISTS (SELECT 1 FROM train
                  WHERE train.age_rating IS NOT DISTINCT FROM test.age_rating))"""

MESSAGES = f"messages AS (SELECT DISTINCT * FROM rating_feed WHERE {VALID})"

REQUESTS = f"""
requests AS (
    SELECT r.*, genres, {year_of("asked_at")} - release_year AS age_rating
    FROM score_requests r LEFT JOIN catalogue USING (movie_id))"""

ARCHIVE = f"""
cut_lines AS (
    SELECT *, list_transform(string_split(raw_line, '::'), lambda f: trim(f, ' ')) AS fields
    FROM rating_lines),
judged_lines AS (
    SELECT *, CASE
        WHEN trim(raw_line, ' ') = '' THEN 'blank'
        WHEN len(fields) <> 4 THEN 'field_count'
        WHEN NOT (fields[1] SIMILAR TO '[0-9]{{1,18}}' AND fields[2] SIMILAR TO '[0-9]{{1,18}}')
            THEN 'bad_id'
        WHEN NOT fields[3] SIMILAR TO '[0-9]+([.][0-9]+)?' THEN 'bad_rating'
        WHEN NOT coalesce(TRY_CAST(fields[3] AS DOUBLE) BETWEEN 0.5 AND 5, false) THEN 'off_scale'
        WHEN NOT fields[4] SIMILAR TO '[0-9]{{1,10}}' THEN 'bad_time'
        ELSE 'ok' END AS status
    FROM cut_lines),
archive_ratings AS (
    SELECT TRY_CAST(fields[1] AS BIGINT) AS user_id, TRY_CAST(fields[2] AS BIGINT) AS movie_id,
           TRY_CAST(fields[3] AS DOUBLE) AS rating, TRY_CAST(fields[4] AS BIGINT) AS rated_at
    FROM judged_lines WHERE status = 'ok'),
movie_fields AS (
    SELECT TRY_CAST(trim(fields[1], ' ') AS BIGINT) AS movie_id, coalesce(fields[2], '') AS title,
           coalesce(array_to_string(fields[3:], '::'), '') AS genres
    FROM (SELECT string_split(raw_line, '::') AS fields FROM movie_lines)
    WHERE trim(fields[1], ' ') SIMILAR TO '[0-9]{{1,18}}'),
archive_movies AS (
    SELECT *, {RELEASE_YEAR} AS release_year FROM movie_fields
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title DESC, genres DESC) = 1)"""

PLAIN_EFFECTS = f"""
by_movie AS (
    SELECT movie_id, count(*) AS n, avg(rating - mu) AS bi FROM train, overall GROUP BY ALL),
by_user AS (
    SELECT user_id, count(*) AS n, avg(rating - mu - bi) AS bu
    FROM train JOIN by_movie USING (movie_id), overall GROUP BY ALL),
after_users AS (
    SELECT train.*, rating - mu - bi - bu AS residual
    FROM train JOIN by_movie USING (movie_id) JOIN by_user USING (user_id), overall),
by_age AS (
    SELECT age_rating, count(*) AS n, avg(residual) AS ba
    FROM after_users WHERE age_rating >= 0 GROUP BY ALL),
after_ages AS (
    SELECT movie_id, genres, residual - ba AS residual
    FROM after_users JOIN by_age USING (age_rating)),
by_mix AS (SELECT genres, count(*) AS n, avg(residual) AS bg_mix FROM after_ages GROUP BY ALL),
by_tag AS (
    SELECT tag, count(*) AS n, avg(residual) AS tag_effect
    FROM (SELECT residual, unnest({LISTED_TAGS}) AS tag FROM after_ages) GROUP BY ALL),
tag_sums AS (
    SELECT movie_id, count(*)::INTEGER AS n_tags, sum(tag_effect) AS bg
    FROM (SELECT movie_id, unnest({LISTED_TAGS}) AS tag
          FROM (SELECT DISTINCT movie_id, genres FROM released)) listed
    JOIN by_tag ON listed.tag IS NOT DISTINCT FROM by_tag.tag
    GROUP BY ALL)"""


def lambda_table(*lambdas: float) -> str:
    """Build a query with one row per regularization strength."""
    return f"SELECT unnest({list(lambdas)})::DOUBLE AS lam"


def shrunk_effects(lambda_query: str, source: str = "released") -> str:
    """Build CTEs for the movie, user and genre-combination effects of `source` at each lambda."""
    return f"""
lams AS ({lambda_query}),
movie_reg AS (
    SELECT lam, movie_id, count(*) AS n, sum(rating - mu) AS bi_sum,
           sum(rating - mu) / (count(*) + lam) AS bi
    FROM {source}, overall, lams GROUP BY lam, movie_id),
user_reg AS (
    SELECT lam, user_id, count(*) AS n, sum(rating - mu - bi) AS bu_sum,
           sum(rating - mu - bi) / (count(*) + lam) AS bu
    FROM {source} JOIN movie_reg USING (movie_id), overall GROUP BY lam, user_id),
genres_reg AS (
    SELECT lam, genres, count(*) AS n, sum(rating - mu - bi - bu) / (count(*) + lam) AS bg
    FROM {source} JOIN movie_reg USING (movie_id) JOIN user_reg USING (lam, user_id), overall
    GROUP BY lam, genres)"""


def full_predictions(lambda_query: str, source: str) -> str:
    """Build the `scored` CTE: each row of `source` at each lambda, with its effects and `pred`."""
    return f"""{PLAIN_EFFECTS}, {shrunk_effects(lambda_query)},
scored AS (
    SELECT r.*, mu, bi, bu, bg, ba, by_age.n AS age_n, mu + bi + bu + bg + ba AS pred
    FROM (SELECT * FROM {source}, lams) r
    LEFT JOIN movie_reg USING (lam, movie_id)
    LEFT JOIN user_reg USING (lam, user_id)
    LEFT JOIN by_age USING (age_rating)
    LEFT JOIN genres_reg g ON g.lam = r.lam AND g.genres IS NOT DISTINCT FROM r.genres, overall)"""


def all_effects(source: str) -> str:
    """Build the `with_effects` CTE: `source` joined with every effect the compared models use."""
    return f"""{full_predictions(lambda_table(4.75), source)},
with_effects AS (
    SELECT scored.*, by_movie.bi AS pi, by_user.bu AS pu, tag_sums.bg AS tag_sum, bg_mix
    FROM scored
    LEFT JOIN by_movie USING (movie_id)
    LEFT JOIN by_user USING (user_id)
    LEFT JOIN tag_sums USING (movie_id)
    LEFT JOIN by_mix ON by_mix.genres IS NOT DISTINCT FROM scored.genres)"""


# Each compared model's name, prediction expression, and filter for the rows it is scored on.
COMPARED_MODELS = (
    ("average", "mu", "true"),
    ("M", "mu + pi", "true"),
    ("MU", "mu + pi + pu", "true"),
    ("MUA", "mu + pi + pu + ba", "age_rating >= 0"),
    ("MU reg", "mu + bi + bu", "age_rating >= 0"),
    ("MUGA", "mu + pi + pu + ba + tag_sum", "age_rating >= 0"),
    ("MUG2A", "mu + pi + pu + ba + bg_mix", "age_rating >= 0"),
    ("MUG2A reg", "mu + bi + bu + bg + ba", "age_rating >= 0"),
)

MOVIE_AND_USER_EFFECTS = """
SELECT 'movie' AS effect, movie_id AS id, n, bi AS estimate FROM movie_reg
UNION ALL SELECT 'user', user_id, n, bu FROM user_reg"""

# `smoothed`: `points(series, x, n, y)` plus the LOESS fit `smooth`, solved by Cramer's rule.
SMOOTHED = """
neighbours AS (
    SELECT series, a.x, (b.x - a.x)::DOUBLE AS gap, b.y
    FROM points a JOIN points b USING (series)),
radii AS (
    SELECT series, x, list_sort(list(abs(gap)))[floor(0.75 * count(*))::INTEGER] AS h
    FROM neighbours GROUP BY series, x),
moments AS (
    SELECT series, x, sum(w) AS s0, sum(w * u) AS s1, sum(w * u ** 2) AS s2,
           sum(w * u ** 3) AS s3, sum(w * u ** 4) AS s4,
           sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u ** 2 * y) AS t2
    FROM (SELECT *, gap / h AS u, (1 - abs(gap / h) ** 3) ** 3 AS w
          FROM neighbours JOIN radii USING (series, x) WHERE abs(gap) < h)
    GROUP BY series, x HAVING count(*) >= 3),
smoothed AS (
    SELECT points.*,
           (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2))
           / (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2))
           AS smooth
    FROM points LEFT JOIN moments USING (series, x))"""

"""Small input tables covering edge cases.

All data is synthetic, including the deliberately malformed lines.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

Rows = list[tuple]

HOT_MOVIE, HOT_USER = 7, 1
UNLISTED_MOVIE, UNRELEASED_MOVIE = 999, 40
BIG_ID = 2**40 + 3
NOON_WEDNESDAY = 1_262_779_200
NEW_YEAR_2015 = 1_420_070_400
NEW_YEAR_2079 = 3_439_756_800
START, END = 1_199_145_600, 1_640_995_199

EDGE_CASE_MOVIES = [
    (30, None, None),
    (31, "", ""),
    (32, "No Year", "Drama"),
    (33, "Echo (1950) (1999)", "Drama|Drama"),
    (34, "Later (3001) (1999)", "Drama|"),
    (35, "Wide ( 1999 )", "Comedy"),
    (36, ' "Quoted", The (1990) ', " Drama|comedy"),
    (37, "Θέμα " * 400 + "(1931)", "Variété|Drama"),
    (38, "Nameless (2001)", None),
    (39, "Plain (2002)", ""),
    (UNRELEASED_MOVIE, "Not Yet (2999)", "Future"),
    (41, "Wide Digits (２００１)", "|"),
    (42, "Never Rated (2005)", "Comedy"),
    (BIG_ID, "2140: Far (1968)", "Comedy|Drama"),
]

EDGE_CASE_RATINGS = [
    (2, 1, None, START),
    (2, 1, float("nan"), START),
    (2, 1, float("inf"), START),
    (2, 1, 0.0, START),
    (2, 1, 5.5, START),
    (2, 1, 3.0, None),
    (3, 2, None, None),
    (3, 2, 0.5, NOON_WEDNESDAY - 1),
    (3, 2, 5.0, NOON_WEDNESDAY),
    (3, 2, 3.25, NOON_WEDNESDAY),
    (4, 3, 4.0, NEW_YEAR_2015 - 1),
    (4, 3, 2.0, NEW_YEAR_2015),
    (5, 33, 1.0, 0),
    (5, 33, 4.5, 9_999_999_999),
    (8, 33, 2.0, NEW_YEAR_2079),
    (BIG_ID, BIG_ID, 4.0, END),
    (500, UNRELEASED_MOVIE, 5.0, END),
    (501, UNLISTED_MOVIE, 1.0, END),
    (502, 1, 9.0, END),
    *[(6, 4, 3.5, NEW_YEAR_2015 + 5)] * 12,
]

EDGE_CASE_RATING_LINES = [
    "\ufeff1::7::4::1300000000",
    "",
    "   ",
    "\t",
    "user::movie::rating::time",
    "1::7::4",
    "1::7::4::1300000000::",
    "1:::7::4::1300000000",
    "1,7,4,1300000000",
    " 001 :: 07 :: 04.50 :: 0000000009 ",
    '"1"::7::4::1300000000',
    "-1::7::4::1300000000",
    "1234567890123456789::7::4::1300000000",
    "123456789012345678::7::0.5::1300000000",
    "1::7::NA::1300000000",
    "1::7::4,5::1300000000",
    "1::7::4.::1300000000",
    "1::7::.5::1300000000",
    "1::7::4e0::1300000000",
    "1::7::４::1300000000",
    "1::7::0.49::1300000000",
    "1::7::" + "9" * 400 + "::x",
    "1::7::4::1300000000000",
    "1::7::4::1300000000\u2028",
    "1::7::4::\t1300000000",
]

EDGE_CASE_MOVIE_LINES = [
    "",
    "id::title::genres",
    "-3::Signed (1990)::Drama",
    "100",
    "101::Title Only (1999)",
    " 0102 ::Part::Two (2001)::Drama",
    '103::"Quoted" Tale, The (1990)::Drama',
    "104::Zebra (1990)::Comedy",
    "104::Éclair (1991)::Comedy",
    "104::Éclair (1991)::Drama",
    "105::～ (1992)::Drama",
    "105::\U0001f3ac (1993)::Drama",
    "30::::",
    "31::::",
]


def make_edge_case_tables() -> dict[str, Rows]:
    """Build all eight input tables, mixing a few hundred realistic ratings with edge cases."""
    rng = random.Random(5)
    genres = ["Comedy", "Drama", "Heist", "Quest", "Fable"]
    movies = [
        (
            movie_id,
            f"Film {movie_id} ({rng.randint(1990, 2012)})",
            "|".join(rng.sample(genres, 2)),
        )
        for movie_id in range(1, 25)
    ]
    rated_movie_ids = [row[0] for row in movies + EDGE_CASE_MOVIES if row[0] != 42] + [
        UNLISTED_MOVIE
    ]

    def make_ratings(
        n_rows: int, n_users: int, start: int = START, end: int = END
    ) -> Rows:
        rows = []
        for _ in range(n_rows):
            user_id = HOT_USER if rng.random() < 0.3 else rng.randint(2, n_users)
            movie_id = HOT_MOVIE if rng.random() < 0.3 else rng.choice(rated_movie_ids)
            half_stars = round(rng.gauss(5 + movie_id % 3 + user_id % 4 * 2 / 3, 1.4))
            rows.append(
                (
                    user_id,
                    movie_id,
                    min(max(half_stars, 1), 10) / 2,
                    rng.randint(start, end),
                )
            )
        return rows

    cold_start_ratings = [
        (500, 1, 3.0, END),
        (501, 2, 3.0, END),
        (2, 42, 3.0, END),
        (2, 998, 3.0, END),
    ]
    ratings = make_ratings(700, 60) + EDGE_CASE_RATINGS
    updates = [
        (u, m, 1.5, rated_at + offset)
        for u, m, _, rated_at in ratings[:9]
        for offset in (-1, 0)
    ]
    return {
        "movies": movies + EDGE_CASE_MOVIES,
        "ratings": ratings,
        "probe_ratings": make_ratings(250, 66) + EDGE_CASE_RATINGS + cold_start_ratings,
        "audit_ratings": make_ratings(200, 66) + EDGE_CASE_RATINGS + cold_start_ratings,
        "rating_feed": _make_feed_messages(
            make_ratings(120, 80, END, END + 900_000) + EDGE_CASE_RATINGS + updates
        ),
        "score_requests": [
            (
                request_id,
                None if request_id % 9 == 0 else user_id,
                movie_id,
                END + request_id,
            )
            for request_id, (user_id, movie_id, _, _) in enumerate(
                make_ratings(80, 70) + cold_start_ratings
            )
        ],
        "rating_lines": _make_rating_lines(make_ratings(500, 90) + EDGE_CASE_RATINGS),
        "movie_lines": _make_movie_lines(movies),
    }


def _make_rating_lines(ratings: Rows) -> Rows:
    lines = [(f"part {row[0] % 3}.dat", "::".join(map(str, row))) for row in ratings]
    return [("odd.dat", line) for line in EDGE_CASE_RATING_LINES] + lines


def _make_movie_lines(movies: Rows) -> Rows:
    """Return the edge-case lines plus a raw line per movie, changing every fourth movie's genres."""
    lines = [
        f"{id_}::{title}::{genres if id_ % 4 else 'Revival'}"
        for id_, title, genres in movies
    ]
    return [(line,) for line in EDGE_CASE_MOVIE_LINES + lines]


def _make_feed_messages(ratings: Rows) -> Rows:
    """Build rating feed messages, including duplicates and two at the late-arrival boundary."""
    start_time = datetime.fromtimestamp(END, UTC)
    messages = [
        (n, *rating, start_time + timedelta(hours=2 * n))
        for n, rating in enumerate(ratings)
    ]
    week = timedelta(days=7)
    boundary_messages = [
        (BIG_ID, 2, 1, 3.0, END, start_time + week),
        (BIG_ID + 1, 2, 1, 4.0, END, start_time + week + timedelta(microseconds=1)),
    ]
    return messages + boundary_messages + messages[::7]

"""Tests that audience search for unrated movies matches brute-force scoring at a lower cost."""

from __future__ import annotations

import random

import pytest

from stargauge.models import audiences as search
from stargauge.sources.scratch import materialize
from tests.support import assert_same_rows, stop

TASTE_SCHEMA = "user_id bigint, tag string, taste double"
MOVIE_SCHEMA = "movie_id bigint, genres string"
GENRES = [
    "A",
    "A|B",
    "B||A|A",
    "A|B|C|D",
    "C|Rare",
    "Rare",
    "Hated",
    "B|Hated",
    "D|New",
    "New",
]
GENRES += [" A", "a", "", "|", None]


def compute_reference_audiences(
    tastes: list[tuple], movies: list[tuple], top_n: int
) -> list[tuple]:
    """Return the top users per movie by scoring every user-movie pair."""
    taste_by_user_tag = {row[:2]: row[2] for row in tastes}
    users = {row[0] for row in tastes}
    rows = []
    for movie_id, genres in movies:
        if tags := set((genres or "").split("|")) - {""}:
            scores = {
                u: sum(taste_by_user_tag.get((u, tag), 0) for tag in tags) / len(tags)
                for u in users
            }
            ranked = sorted(
                (-round(score, 9), u) for u, score in scores.items() if score > 1e-9
            )
            rows += [
                (movie_id, rank, u, scores[u])
                for rank, (_, u) in enumerate(ranked[:top_n], 1)
            ]
    return rows


@pytest.mark.parametrize("broadcast", [True, False])
def test_audiences_match_brute_force_scoring(frame, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(7)
    pairs = [(user, tag) for user in range(60) for tag in "ABCD" if rng.random() < 0.7]
    tastes = [(user, tag, round(rng.gauss(0, 0.5), 1)) for user, tag in pairs]
    tastes += [(user, "Hated", -0.3) for user in range(0, 60, 2)]
    # Two users tie after rounding, one is below the score threshold, and one does not rank
    # near the top for any single tag.
    tastes += [(1, "Rare", 0.4), (2, "Rare", 0.4 + 1e-11), (3, "Rare", 5e-10)]
    tastes += [(99, tag, 0.29) for tag in "ABCD"]
    movies = list(enumerate(GENRES))
    audiences_df = search.audiences(
        frame(tastes, TASTE_SCHEMA), frame(movies, MOVIE_SCHEMA), 3
    )
    assert_same_rows(audiences_df, compute_reference_audiences(tastes, movies, 3))


def test_search_visits_only_tiers_needed_to_resolve_tie(spark, frame, monkeypatch):
    low_affinity_df = spark.range(100, 20_000).selectExpr(
        "id AS user_id", "explode(array('A', 'B')) AS tag", "10 / id AS taste"
    )
    single_tag_tastes = [(10 + user, "AB"[user % 2], 1.0) for user in range(8)]
    high_affinity_df = frame(
        [*single_tag_tastes, (1, "A", 0.5), (1, "B", 0.5 - 1e-11)], TASTE_SCHEMA
    )
    visited_tiers, original_visit = [], search._visit

    def record_visit(searches, n_bytes, candidates, tier):
        visited_tiers.append(tier)
        return original_visit(searches, n_bytes, candidates, tier)

    monkeypatch.setattr(search, "_visit", record_visit)
    audiences_df = search.audiences(
        materialize(low_affinity_df.unionByName(high_affinity_df)),
        frame([(5, "A|B")], MOVIE_SCHEMA),
        1,
    )
    assert_same_rows(audiences_df, [(5, 1, 1, 0.5)])
    assert visited_tiers == [0, 1]


def test_rejects_zero_audience_size(frame):
    with pytest.raises(ValueError, match="at least one user"):
        search.audiences(frame([], TASTE_SCHEMA), frame([], MOVIE_SCHEMA), 0)

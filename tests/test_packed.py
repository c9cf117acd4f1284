"""Tests that shuffling large inputs as compressed columnar batches matches row-level results."""

from __future__ import annotations

import io
import random

import pyarrow.parquet as pq
import pytest

from stargauge.models.effects import MOVIE, USER, Effect, full_model
from stargauge.models.fitting import fit_effects
from stargauge.operators import blocks
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.packed import PackedRows
from stargauge.operators.skew import N_SALTS_COLUMN, HotKeys
from stargauge.queries.inputs import JobInputs
from tests.measures import capture_stages
from tests.support import assert_same_rows, write_data_folder

N_RATINGS = 6000
SECONDS_PER_YEAR = 31_557_600


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory) -> str:
    """Write synthetic tables with hot keys, duplicates, unknown movies and pre-release ratings."""
    rng = random.Random(0)

    def make_rating() -> tuple:
        user = max(0, rng.randrange(-30, 60))
        movie = max(0, rng.randrange(-100, 300))
        return (
            user,
            movie,
            rng.randint(1, 10) / 2,
            rng.randrange(100 * SECONDS_PER_YEAR),
        )

    titles = ["Film (1970)", "Film (1985)", "Undated"]
    genres = ["A|B", "B", "", None]
    sample_ratings = [make_rating() for _ in range(200)]
    tables = {
        "movies": [
            (movie, titles[movie % 3], genres[movie % 4]) for movie in range(290)
        ],
        "ratings": [make_rating() for _ in range(N_RATINGS)],
        "probe_ratings": sample_ratings,
        "audit_ratings": sample_ratings,
        "rating_feed": [(feed_id, *row) for feed_id, row in enumerate(sample_ratings)],
        "score_requests": [
            (request_id, *row[:2], row[3])
            for request_id, row in enumerate(sample_ratings)
        ],
    }
    return write_data_folder(tmp_path_factory.mktemp("long"), tables)


@pytest.mark.parametrize(
    ("row_type", "lookup_type"), [("int", "bigint"), ("string", "string")]
)
def test_packed_join_matches_row_level_join(frame, monkeypatch, row_type, lookup_type):
    monkeypatch.setattr(blocks, "BLOCK_CELLS", 5)
    cast_key = str if row_type == "string" else int
    keys = [None, None, *map(cast_key, [-(2**31), 2, 3, 3, *[1] * 60])]
    df = frame(enumerate(keys), f"user_id bigint, movie_id {row_type}")
    lookup_rows = [
        (None, "null"),
        (cast_key(1), "hot"),
        (cast_key(2), None),
        (cast_key(2**40), "unused"),
    ]
    lookups = [
        Lookup.measure(
            frame(lookup_rows, f"movie_id {lookup_type}, name string"), "movie_id"
        ),
        Lookup.measure(frame([], f"movie_id {lookup_type}, bi double"), "movie_id"),
        Lookup.measure(frame([(0, 0.5)], "user_id bigint, bu double"), "user_id"),
    ]
    hot_keys = HotKeys(
        "movie_id",
        frame([(cast_key(1), 4)], f"movie_id {row_type}, {N_SALTS_COLUMN} int"),
        len(keys),
    )
    with PackedRows(df, hot_keys, 11, runs="user_id") as packed:
        assert_same_rows(packed.attach(*lookups), attach(df, *lookups), tolerance=0)
        assert_same_rows(packed.cells, df, tolerance=0)
        partition_sizes_df = (
            packed.cells.selectExpr("spark_partition_id() AS block")
            .groupBy("block")
            .count()
        )
        assert max(size for _, size in partition_sizes_df.collect()) < 35


@pytest.mark.parametrize("hot_keys", [[], ["a"], ["a", None]])
def test_packed_sums_match_group_by_sums(frame, monkeypatch, hot_keys):
    monkeypatch.setattr(blocks, "BLOCK_CELLS", 5)
    keys = ["b", "c", *[None, "a", "a", "c"] * 15]
    df = frame(enumerate(keys), "movie_id bigint, user_id string").repartition(3)
    salt_counts_df = frame(
        [(key, 4) for key in hot_keys], f"user_id string, {N_SALTS_COLUMN} int"
    )
    hot_users = HotKeys("user_id", salt_counts_df if hot_keys else None, len(keys))
    half_expr = "if(movie_id > 1, movie_id / 2, NULL)"
    with PackedRows(df, hot_users, 7, runs="movie_id") as packed:
        expected_df = (
            df.selectExpr("user_id", "1L AS n", f"{half_expr} AS half")
            .groupBy("user_id")
            .sum()
        )
        assert_same_rows(
            packed.sums({"n": "1L", "half": half_expr}), expected_df, tolerance=0
        )


@pytest.mark.usefixtures("no_broadcast")
def test_user_totals_avoid_row_level_shuffle(spark, tmp_path, monkeypatch):
    # Synthetic ratings: 600 users each rate two of five movies.
    ratings = [(i // 2, i % 5, 1.0 + i % 4, SECONDS_PER_YEAR) for i in range(1200)]
    movies = [(movie, "Film (1970)", "A") for movie in range(5)]
    data_dir = write_data_folder(tmp_path, {"ratings": ratings, "movies": movies})
    monkeypatch.setattr(blocks, "BLOCK_CELLS", 400)
    with capture_stages(spark, tmp_path) as stages:
        model = JobInputs(spark, data_dir).final_model()
    assert model.table("bu").count() == 600
    assert max(stage.rows_shuffled for stage in stages) < 100


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("effects", "ids_travel"),
    [
        (full_model(), False),
        ([Effect("ba", "age_rating", (MOVIE, USER), where="movie_id % 2 = 0")], True),
        (
            [
                Effect(
                    "bi",
                    "movie_id",
                    (Effect("bu", "user_id", (Effect("bg", "genres"),)),),
                )
            ],
            True,
        ),
    ],
)
def test_shuffle_by_user_includes_movie_id_only_when_needed(
    spark, long_dir, monkeypatch, effects, ids_travel
):
    inputs = JobInputs(spark, long_dir)
    last_effect = effects[-1]
    shuffled_columns = []

    class PackedRowsSpy(PackedRows):
        def __enter__(self) -> PackedRows:
            shuffled_columns.extend(super().__enter__().cells.columns)
            return self

    expected_df = fit_effects(inputs.training(), effects).table(last_effect)
    monkeypatch.setattr(blocks, "BLOCK_CELLS", N_RATINGS // 2)
    monkeypatch.setattr("stargauge.models.fitting.PackedRows", PackedRowsSpy)
    assert_same_rows(
        fit_effects(inputs.training(), effects).table(last_effect), expected_df
    )
    assert (
        "user_id" in shuffled_columns and ("movie_id" in shuffled_columns) == ids_travel
    )


def test_only_low_cardinality_columns_are_dictionary_encoded(frame):
    rng = random.Random(0)
    ratings = [
        (user, rng.randint(1, 10) / 2, rng.random()) for user in range(N_RATINGS)
    ]
    ratings = frame(ratings, "user_id bigint, rating double, total double").coalesce(1)
    with PackedRows(
        ratings, HotKeys("user_id", None, N_RATINGS), 1, runs="user_id"
    ) as packed:
        [(_, parquet_bytes)] = packed._parcels.collect()
        assert_same_rows(packed.cells, ratings, tolerance=0)
    columns = (
        pq.read_metadata(io.BytesIO(parquet_bytes)).row_group(0).to_dict()["columns"]
    )
    assert [
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    ] == ["rating"]

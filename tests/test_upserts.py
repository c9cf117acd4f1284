"""Tests for repeated upserts into the same output directory."""

from __future__ import annotations

import pytest

from stargauge.queries.loading import upsert_movies, upsert_ratings
from stargauge.sources.store import DraftVersion, Store
from tests.support import assert_same_rows, stop, write_data_folder, write_rows

RATINGS = [(1, 1, 1.0, 10), (2, 1, 2.0, 10)]
UPDATE_BATCHES = [
    [(1, 1, 1, 5.0, 20), (2, 3, 1, 3.0, 5)],
    [(3, 1, 1, 4.0, 15), (4, 4, 1, 4.0, 5)],
]


def run_with_interrupted_write(monkeypatch, job, *args) -> None:
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DraftVersion, "write", stop)
        job(*args)


@pytest.mark.parametrize(
    "pieces", [UPDATE_BATCHES, UPDATE_BATCHES[::-1]], ids=["in order", "reversed"]
)
def test_incremental_rating_upserts_match_single_merge(
    spark, tmp_path, monkeypatch, pieces
):
    output_dir = f"{tmp_path}/out"
    for batch_index, batch in enumerate(pieces):
        tables = {"ratings": RATINGS, "rating_feed": batch}
        data_dir = write_data_folder(tmp_path / str(batch_index), tables)
        merged_df = upsert_ratings(spark, data_dir, output_dir)
    expected = [
        (1, 1, 5.0, 20, 1),
        (2, 1, 2.0, 10, None),
        (3, 1, 3.0, 5, 2),
        (4, 1, 4.0, 5, 4),
    ]
    assert_same_rows(merged_df, expected)

    store = Store(spark, f"{output_dir}/ratings")
    committed_version_id = store.load().id
    run_with_interrupted_write(monkeypatch, upsert_ratings, spark, data_dir, output_dir)
    assert store.load().id == committed_version_id


def test_movie_upserts_accumulate_and_persist_after_base_table_changes(
    spark, tmp_path, monkeypatch
):
    job_dirs = str(tmp_path), f"{tmp_path}/out"
    write_rows(
        tmp_path / "movies.parquet", "movies", [(1, "One", "A"), (2, "Old", "B")]
    )
    for line in ("2::Two::B", "3::Three::C"):
        write_rows(tmp_path / "movie_lines.parquet", "movie_lines", [(line,)])
        upsert_movies(spark, *job_dirs)
    run_with_interrupted_write(monkeypatch, upsert_movies, spark, *job_dirs)
    expected = [
        (1, "One", "A", "kept"),
        (2, "Two", "B", "kept"),
        (3, "Three", "C", "inserted"),
    ]
    assert_same_rows(
        Store(spark, f"{tmp_path}/out/catalogue").load().table("movies"), expected
    )

    write_rows(
        tmp_path / "movies.parquet", "movies", [(1, "Edited", "A"), (2, "Old", "B")]
    )
    expected = [(1, "Edited", "A", "kept"), expected[1], (3, "Three", "C", "unchanged")]
    assert_same_rows(upsert_movies(spark, *job_dirs), expected)

"""Tests that streams match batch results regardless of batching, arrival order or restarts."""

from __future__ import annotations

import os
import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stargauge.operators.prepare import movie_catalogue
from stargauge.queries import streams_sql
from stargauge.queries.inputs import JobInputs
from stargauge.sources import archive
from stargauge.streaming.ingest import RatingIngest
from stargauge.streaming.job import AppendingJob, StreamingJob
from tests.odd_data import END, make_edge_case_tables
from tests.support import assert_matches_sql, stop


@pytest.fixture(scope="module")
def model_and_catalogue(spark, odd_dir):
    inputs = JobInputs(spark, odd_dir)
    return inputs.stored_model(), inputs.catalogue


def make_shuffled_batches(table_name: str) -> list[list[tuple]]:
    """Randomly split a table's rows into three batches so that duplicates arrive far apart."""
    rows = make_edge_case_tables()[table_name]
    random.Random(9).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def run_with_restart(
    make_job: Callable[[], StreamingJob],
    read_stream,
    write_input: Callable[[int], None],
):
    """Simulate a crash between the second batch's write and checkpoint commit, then restart."""
    write_input(0)
    make_job().catch_up(read_stream())
    write_input(1)
    failing_job = make_job()
    if isinstance(failing_job, AppendingJob):
        commits_dir = Path(failing_job.checkpoint, "commits")
        existing_commits = set(commits_dir.iterdir())
        failing_job.catch_up(read_stream())
        assert (new_commits := set(commits_dir.iterdir()) - existing_commits)
        for commit in new_commits:
            commit.unlink()
    else:
        write_batch = failing_job.write_batch
        failing_job.write_batch = lambda *args: stop(write_batch(*args))
        with pytest.raises(StreamingQueryException):
            failing_job.catch_up(read_stream())
    write_input(2)
    return make_job().catch_up(read_stream())


def test_ingest_processes_each_line_exactly_once_across_restart(
    spark, odd_dir, tmp_path
):
    movies_df = archive.parse_valid_movies(
        JobInputs(spark, odd_dir).table("movie_lines")
    )
    catalogue = movie_catalogue(movies_df, "genres")
    batches = make_shuffled_batches("rating_lines")

    def make_job() -> RatingIngest:
        return RatingIngest(spark, f"{tmp_path}/job", catalogue)

    def read_stream():
        return archive.stream_lines(spark, f"{tmp_path}/{archive.RATING_FILES}")

    def write_input(batch_index: int) -> None:
        """Write a batch file with a modification time one year before the previous file's."""
        path = tmp_path / f"ratings-{batch_index}.dat"
        mtime = END - batch_index * 365 * 86_400
        path.write_text(
            "".join(f"{line}\n" for _, line in batches[batch_index]), "utf-8"
        )
        os.utime(path, (mtime, mtime))

    assert make_job().catch_up(read_stream()).count() == 0
    result_df = run_with_restart(make_job, read_stream, write_input)
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_INGEST_RATINGS)
    assert result_df.count() + make_job().quarantine().count() == sum(map(len, batches))

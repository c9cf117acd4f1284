"""Tests for ratings curation: k-core filtering, per-row audit status and stored outputs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from stargauge.operators.dense_core import core_counts
from stargauge.plans import curation
from stargauge.queries.preparation import curate_dense_dataset
from stargauge.sources.scratch import materialize
from stargauge.sources.store import Store
from tests.measures import capture_stages, list_scratch_tables
from tests.support import assert_same_rows, collect_sorted_rows, stop, write_data_folder

EDGE_SCHEMA = "user_id bigint, movie_id bigint"
MOVIES = [(movie, f"Movie {movie} (2000)", "Drama") for movie in (1, 2, 3, 4)]

# With both minimum counts set to 2, pruning movie 3 also drops user 3 below the threshold.
LEDGER = [
    (1, 1, 3.0, 20, "kept", 2, 2),
    (1, 1, 3.0, 20, "superseded", 2, 2),
    (1, 1, 2.5, 20, "superseded", 2, 2),
    (1, 1, 5.0, 19, "superseded", 2, 2),
    (1, 1, 5.5, 21, "invalid", 2, 2),
    (1, 2, 4.0, 10, "kept", 2, 2),
    (2, 1, 0.5, 10, "kept", 2, 2),
    (2, 2, 5.0, 10, "kept", 2, 2),
    (2, 2, float("nan"), 11, "invalid", 2, 2),
    (2, 9, None, 10, "invalid", 2, 0),
    (2, 9, 4.0, 10, "unknown_movie", 2, 0),
    (2, 9, 4.0, 11, "unknown_movie", 2, 0),
    (3, 2, 1.0, 10, "sparse", 0, 2),
    (3, 3, 1.0, 9, "superseded", 0, 0),
    (3, 3, 1.0, 10, "sparse", 0, 0),
    (4, 3, 2.0, None, "invalid", 0, 0),
]


def compute_reference_k_core(
    edges: set[tuple[int, int]], min_per_user: int, min_per_movie: int
) -> list[Counter]:
    """Prune low-degree users and movies until convergence and return the remaining degrees."""
    while True:
        user_counts, movie_counts = Counter(u for u, _ in edges), Counter(
            m for _, m in edges
        )
        retained = {
            (u, m)
            for u, m in edges
            if user_counts[u] >= min_per_user and movie_counts[m] >= min_per_movie
        }
        if retained == edges:
            return [user_counts, movie_counts]
        edges = retained


def compute_k_core_counts(
    edges_df, min_per_user: int, min_per_movie: int
) -> list[dict]:
    core = core_counts(edges_df, {"user_id": min_per_user, "movie_id": min_per_movie})
    return [dict(collect_sorted_rows(counts_df)) for counts_df in core.values()]


@pytest.mark.parametrize("per_user, per_movie, is_empty", [(4, 3, False), (7, 6, True)])
def test_k_core_matches_reference(frame, per_user, per_movie, is_empty):
    randrange = random.Random(3).randrange
    edges = {(randrange(80), randrange(100)) for _ in range(450)}
    expected = compute_reference_k_core(edges, per_user, per_movie)
    assert (not expected[0]) == is_empty
    assert (
        compute_k_core_counts(frame(edges, EDGE_SCHEMA), per_user, per_movie)
        == expected
    )


def test_cascading_pruning_converges_without_reshuffling_edges(
    spark, frame, no_broadcast, tmp_path
):
    n_users = 20_000
    movie_expr = "explode(array(0, 1 + id % 20, 21 + id % 23)) AS movie_id"
    dense_df = spark.range(n_users, numPartitions=8).selectExpr(
        "id AS user_id", movie_expr
    )
    chain_df = frame(
        [(-user, step - user) for user in (1, 2, 3) for step in (0, 1)], EDGE_SCHEMA
    )
    edges_df = materialize(dense_df.unionByName(chain_df))
    scratch_before = list_scratch_tables(spark)
    with capture_stages(spark, tmp_path, spread=True) as stages:
        user_counts, movie_counts = compute_k_core_counts(edges_df, 2, 2)
    assert user_counts == dict.fromkeys(range(n_users), 3)
    assert min(movie_counts) == 0 and movie_counts[0] == n_users
    assert sum(stage.rows_shuffled >= 3 * n_users for stage in stages) == 2
    assert max(stage.most_rows_received for stage in stages) < n_users
    assert len(list_scratch_tables(spark) - scratch_before) == 1


def test_curation_audits_every_row_and_is_idempotent(spark, tmp_path, monkeypatch):
    tables = {"movies": MOVIES, "ratings": [row[:4] for row in LEDGER]}
    data_dir = write_data_folder(tmp_path / "data", tables)
    output_dir = str(tmp_path / "output")
    scratch_before = list_scratch_tables(spark)
    assert_same_rows(curate_dense_dataset(spark, data_dir, output_dir, 2, 2), LEDGER)
    assert list_scratch_tables(spark) == scratch_before

    stored = Store(spark, f"{output_dir}/curated").load()
    kept_rows = [r for r in LEDGER if "kept" in r]
    assert_same_rows(stored.table("ratings"), [row[:4] + row[5:] for row in kept_rows])
    assert_same_rows(
        stored.table("quarantine"), [row for row in LEDGER if row not in kept_rows]
    )
    assert_same_rows(stored.table("movies"), MOVIES[:2])
    with Store(spark, f"{output_dir}/again").publish() as rerun_draft:
        curation.curate(
            rerun_draft, stored.table("ratings"), stored.table("movies"), 2, 2
        )
    assert_same_rows(curation.read_audit_log(rerun_draft), kept_rows)

    monkeypatch.setattr(curation, "core_counts", stop)
    with pytest.raises(InterruptedError):
        curate_dense_dataset(spark, data_dir, output_dir, 3, 2)
    assert_same_rows(curate_dense_dataset(spark, data_dir, output_dir, 2, 2), LEDGER)


def test_skewed_user_movie_pair_is_distributed_across_tasks(spark, frame, tmp_path):
    n_rows = 60_000
    columns = "if(id % 2 = 0, 0, id) AS user_id", "1L AS movie_id", "3D AS rating"
    ratings_df = spark.range(n_rows, numPartitions=16).selectExpr(
        *columns, "id % 1000 AS rated_at"
    )
    movies_df = frame(MOVIES, "movie_id bigint, title string, genres string")
    with capture_stages(spark, tmp_path, spread=True) as stages:
        with Store(spark, str(tmp_path / "curated")).publish() as draft:
            curation.curate(draft, materialize(ratings_df), movies_df, 1, 1)
    hot_key_df = curation.read_audit_log(draft).filter("user_id = 0")
    assert collect_sorted_rows(hot_key_df.filter("status = 'kept'")) == [
        (0, 1, 3.0, 998, "kept", 1, n_rows // 2 + 1)
    ]
    assert hot_key_df.filter("status = 'superseded'").count() == n_rows // 2 - 1
    assert max(stage.most_rows_received for stage in stages) < n_rows / 3

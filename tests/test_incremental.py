"""Tests that incremental model updates match a full refit."""

from __future__ import annotations

import pytest

from stargauge.models import incremental
from stargauge.models.effects import BASELINE
from stargauge.models.fitting import fit_model
from stargauge.models.incremental import IncrementalModel, split_by_arrival_time
from stargauge.queries.effects_sql import REFRESH_MODEL_INCREMENTALLY
from stargauge.queries.inputs import JobInputs
from stargauge.sources import store
from stargauge.sources.store import Store
from stargauge.sources.tables import SCHEMAS
from tests.measures import capture_stages
from tests.support import assert_matches_sql, assert_same_rows, stop


def test_handles_overlapping_replayed_and_interrupted_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    def open_model() -> IncrementalModel:
        return IncrementalModel(Store(spark, str(tmp_path)))

    monkeypatch.setattr(store, "MAX_PARTS", 2)
    inputs = JobInputs(spark, odd_dir)
    feed_df = inputs.table("rating_feed")
    early_df = feed_df.filter("feed_id < 90")
    late_df = feed_df.filter("feed_id >= 60")
    open_model().start(inputs.valid())
    open_model().add(late_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "_user_sums", stop)
        open_model().add(early_df)
    open_model().add(early_df)
    open_model().add(late_df)
    result_df = open_model().load().coefficients("id", "bigint")
    assert_matches_sql(result_df, odd_dir, REFRESH_MODEL_INCREMENTALLY)


def test_split_by_arrival_time_preserves_row_count(spark, sample_dir):
    feed_df = JobInputs(spark, sample_dir).table("rating_feed")
    batch_sizes = [batch.count() for batch in split_by_arrival_time(feed_df, 3)]
    assert min(batch_sizes) > 0 and sum(batch_sizes) == feed_df.count()


def test_update_for_rare_movie_reads_and_writes_few_rows(spark, frame, tmp_path):
    n_ratings = 400_000
    columns = (
        "id % 9973 AS user_id",
        "id % 8000 AS movie_id",
        "double(id % 7 / 2 + 1) AS rating",
    )
    ratings_df = spark.range(n_ratings).selectExpr(*columns)
    update_df = frame([(1, 10**6, 77, 5.0, 0, None)], SCHEMAS["rating_feed"])
    model = IncrementalModel(Store(spark, f"{tmp_path}/model"))
    model.start(ratings_df)
    with capture_stages(spark, tmp_path) as stages:
        model.add(update_df)
    assert sum(stage.rows_read for stage in stages) < n_ratings / 10
    assert sum(stage.rows_written for stage in stages) < 100
    refit = fit_model(ratings_df.union(update_df.select(*ratings_df.columns)), BASELINE)
    assert_same_rows(model.load().table("bu"), refit.table("bu"))

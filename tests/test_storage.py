"""Tests for scratch space, versioned stores, keyed tables and text archives."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stargauge.operators.merge import KeyedTable
from stargauge.sources import archive, files
from stargauge.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    release,
    row_size_sql,
    get_shared_folder,
)
from stargauge.sources.store import MAX_PARTS, MissingResultError, Store
from tests.odd_data import EDGE_CASE_MOVIE_LINES, EDGE_CASE_RATING_LINES
from tests.support import assert_same_rows

ENTRY_SCHEMA = "key bigint, time bigint, text string"


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in paths)


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    external_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = materialize(spark.range(3))
    release(external_df, materialized_df.select("id"))
    assert external_df.count() == materialized_df.count() == 3
    release(materialized_df, materialized_df)
    assert not any(files.exists(spark, path) for path in materialized_df.inputFiles())


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_shared_folder(make_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_session("yarn"))


def test_row_size_includes_strings_and_nested_values(spark):
    df = spark.range(1).selectExpr(
        "repeat('x', 1000) AS text",
        "array(struct(repeat('y', 2000) AS inner)) AS nested",
        "map('k', sequence(1L, 500L)) AS lists",
        "string(NULL) AS absent",
    )
    assert 7000 <= df.selectExpr(row_size_sql(df.schema)).first()[0] <= 7300


def test_publish_replaces_previous_version_and_preserves_types_and_nulls(
    spark, frame, tmp_path
):
    store = Store(spark, str(tmp_path))
    rows = [(1, 2, None), (1, 2, ""), (1, 2, " É ")]
    with store.publish() as draft:
        draft.write_all({"kept": spark.range(5), "dropped": spark.range(1)})
    with store.publish(note=1.5) as draft:
        draft.write("kept", frame(rows, ENTRY_SCHEMA))
    version = Store(spark, str(tmp_path)).load()
    assert_same_rows(version.table("kept"), rows)
    assert (version.facts, version.tables["kept"].null_columns) == (
        {"note": 1.5},
        ["text"],
    )
    with pytest.raises(MissingResultError, match="dropped"):
        version.table("dropped")


def test_load_returns_latest_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for number in range(12):
        with store.publish(number=number):
            pass
        assert store.load().facts == {"number": number}


def test_repeated_appends_are_compacted_without_data_loss(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    written_parts = set()
    for i in range(100):
        with store.publish() as draft:
            draft.append("rows", spark.range(i, i + 1, 1, 1), store.latest())
        assert len(draft.tables["rows"].parts) <= MAX_PARTS
        written_parts.update(draft.tables["rows"].parts)
    assert_same_rows(store.load().table("rows"), spark.range(100))
    assert (
        store.load().tables["rows"].n_rows == 100
        and sum(part.n_rows for part in written_parts) < 400
    )


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(InterruptedError), store.publish() as draft:
        draft.write("rows", spark.range(1))
        raise InterruptedError
    with pytest.raises(MissingResultError, match="no finished result"):
        store.load()


def test_second_concurrent_commit_fails(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.publish(writer="slow"), store.publish(
        writer="fast"
    ):
        pass
    assert store.load().facts == {"writer": "fast"}


def test_ensure_recomputes_only_when_inputs_change(spark, tmp_path):
    store, runs = Store(spark, str(tmp_path)), []
    for grid in [(1.0, 2.0), (1.0, 2.0), (3.0,)]:
        store.ensure({"grid": grid}, runs.append)
    assert len(runs) == 2


def test_fingerprint_changes_only_when_matching_files_change(spark, tmp_path):
    (tmp_path / "ratings").mkdir()
    fingerprints = set()
    for name, text in [
        ("ratings.dat", "a"),
        ("ratings.dat", "ab"),
        ("ratings/part", "c"),
    ]:
        (tmp_path / name).write_text(text)
        fingerprints.add(files.fingerprint(spark, f"{tmp_path}/ratings*"))
    (tmp_path / "notes").write_text("unrelated")
    assert (
        len(fingerprints) == 3
        and files.fingerprint(spark, f"{tmp_path}/ratings*") in fingerprints
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_merges_are_commutative_and_idempotent(
    request, spark, frame, tmp_path, broadcasts
):
    base_rows = [(key, 5, "base") for key in [None, *range(20)]]
    batches = [
        [(1, 6, "newer"), (2, 4, "older"), (None, 9, "null key")],
        [(1, 7, "newest")],
        [(key, 1, "added") for key in range(18, 30)],
    ]
    if not broadcasts:
        request.getfixturevalue("no_broadcast")
        batches = [batches[1], batches[2], batches[0]]
    table = KeyedTable(Store(spark, str(tmp_path)), ["key"], ["time"])
    merged_rows = []
    for batch in [base_rows, *batches, batches[0]]:
        table.merge(frame(batch, ENTRY_SCHEMA))
        merged_rows += batch
        latest_by_key = {
            row[0]: row for row in sorted(merged_rows, key=lambda row: row[1])
        }
        assert_same_rows(table.read(), latest_by_key.values())


def test_failed_merge_leaves_table_unchanged(spark, frame, tmp_path):
    table = KeyedTable(Store(spark, str(tmp_path)), ["key"], ["time"])
    table.replace(frame([(1, 1, "kept")], ENTRY_SCHEMA))
    invalid_df = materialize(frame([(1, 2, "x")], ENTRY_SCHEMA)).withColumn(
        "time", F.expr("bigint(text)")
    )
    with pytest.raises(PySparkException):
        table.merge(invalid_df)
    assert_same_rows(table.read(), [(1, 1, "kept")])


def test_lines_round_trip_through_text_files(spark, frame, tmp_path):
    lines = [(line,) for line in EDGE_CASE_RATING_LINES + EDGE_CASE_MOVIE_LINES]
    archive.write_lines(frame(lines, archive.LINE_SCHEMA), f"{tmp_path}/text")
    assert_same_rows(
        archive.read_lines(spark, f"{tmp_path}/text").select("raw_line"), lines
    )


def test_every_line_is_either_loaded_or_quarantined(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text(
        "\n".join(EDGE_CASE_RATING_LINES[1:]) + "\n", "utf-8"
    )
    quarantine = Store(spark, f"{tmp_path}/quarantine")
    ratings_df = archive.read_ratings(spark, str(tmp_path), quarantine)
    assert_same_rows(
        ratings_df, [(1, 7, 4.5, 9), (123456789012345678, 7, 0.5, 1300000000)]
    )

    rejected_rows = quarantine.load().table("lines").collect()
    assert len(rejected_rows) == len(EDGE_CASE_RATING_LINES[1:]) - 2
    assert {row.file_name for row in rejected_rows} == {"ratings.dat"}
    statuses = {row.raw_line: row.status for row in rejected_rows}
    assert statuses.items() >= {
        ("   ", "blank"),
        ("\t", "field_count"),
        ("1:::7::4::1300000000", "bad_id"),
        ("1::7::4,5::1300000000", "bad_rating"),
        ("1::7::0.49::1300000000", "off_scale"),
        ("1::7::4::1300000000000", "bad_time"),
    }


def test_read_movies_preserves_quotes_and_resolves_conflicts_by_code_point(
    spark, tmp_path
):
    (tmp_path / "movies.dat").write_text("\n".join(EDGE_CASE_MOVIE_LINES), "utf-8")
    quarantine = Store(spark, f"{tmp_path}/quarantine")
    movies = set(
        map(tuple, archive.read_movies(spark, str(tmp_path), quarantine).collect())
    )
    assert movies >= {
        (100, "", ""),
        (102, "Part", "Two (2001)::Drama"),
        (103, '"Quoted" Tale, The (1990)', "Drama"),
        (104, "Éclair (1991)", "Drama"),
        (105, "\U0001f3ac (1993)", "Drama"),
    }
    assert quarantine.load().tables["lines"].n_rows == 3

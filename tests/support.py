"""Helpers for writing test tables, querying them with DuckDB, and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

ID, TEXT = pa.int64(), pa.string()
RATING_FIELDS = {"user_id": ID, "movie_id": ID, "rating": pa.float64(), "rated_at": ID}
FIELDS = {
    "movies": {"movie_id": ID, "title": TEXT, "genres": TEXT},
    "ratings": RATING_FIELDS,
    "probe_ratings": RATING_FIELDS,
    "audit_ratings": RATING_FIELDS,
    "rating_feed": {
        "feed_id": ID,
        **RATING_FIELDS,
        "received_at": pa.timestamp("us", "UTC"),
    },
    "score_requests": {"request_id": ID, "user_id": ID, "movie_id": ID, "asked_at": ID},
    "rating_lines": {"file_name": TEXT, "raw_line": TEXT},
    "movie_lines": {"raw_line": TEXT},
}


def write_rows(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows to a Parquet file using the named input table's schema."""
    records = [dict(zip(FIELDS[table_name], row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(FIELDS[table_name])), path)


def write_data_folder(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all input tables, leaving any that are missing from `tables` empty."""
    for table_name in FIELDS:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for table_name in FIELDS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a small Spark DataFrame into pandas."""
    return df.toArrow().to_pandas()


def collect_sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a canonical order that ignores floating-point noise."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*table.to_pydict().values())

    def sort_key(row: tuple) -> list:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        floats = [value for value in row if isinstance(value, float)]
        return [
            non_floats,
            [(math.isnan(v), 0 if math.isnan(v) else round(v, 7)) for v in floats],
        ]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, counting duplicates, with floats within `tolerance`."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == pytest.approx(expected_row, abs=tolerance, nan_ok=True)


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `result_df` has the same columns, types and rows as a DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def stop(*_, **__) -> None:
    """Simulate a job interruption when patched in place of a step."""
    raise InterruptedError

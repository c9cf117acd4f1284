"""Scratch storage for intermediate tables.

Results that are read more than once are materialized as Parquet under `spark.checkpoint.dir`. This
truncates lineage, survives executor loss, and enables column pruning on later reads. A table is
retained until it is released or the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from stargauge.session import use_default_settings, synchronized_cache
from stargauge.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WORD_BYTES = 8
# Without this, shuffle files stay on disk until garbage collection runs on the driver.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# For large tables of IDs and estimates, which compress poorly with the default codec.
COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_workspace_tables: ContextVar[list[DataFrame]] = ContextVar("in_workspace")


class WriteResult(NamedTuple):
    """A DataFrame read back from storage, with the metrics observed during the write."""

    frame: DataFrame
    metrics: dict[str, Any]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the session's scratch directory, deleted on application exit."""
    return _get_session_folder(spark, get_shared_folder(spark)).new_path(label)


@contextmanager
def staging_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Like `new_scratch_path`, but delete the path when the context exits."""
    session_dir = _get_session_folder(spark, get_shared_folder(spark))
    path = session_dir.new_path(label)
    try:
        yield path
    finally:
        session_dir.take_back(path)


@synchronized_cache
def _get_session_folder(spark: SparkSession, parent: str) -> files.TemporaryFolder:
    return files.TemporaryFolder(spark, parent, "stargauge")


def write_table(
    frame: DataFrame,
    path: str,
    metrics: Mapping[str, str],
    partition_by: Sequence[str] = (),
) -> WriteResult:
    """Write a new Parquet table and evaluate the SQL aggregates in `metrics` in the same job."""
    observation = Observation()
    aggregates = [F.expr(f"{sql} AS {name}") for name, sql in metrics.items()]
    observed = frame.observe(observation, *aggregates) if metrics else frame
    with use_default_settings(frame.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        observed.write.parquet(path, partitionBy=list(partition_by) or None)
    stored = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return WriteResult(stored, observation.get if metrics else {})


def materialize_observing(frame: DataFrame, **metrics: str) -> WriteResult:
    """Materialize `frame` and collect the SQL aggregates in `metrics` during the write."""
    session_dir = _get_session_folder(
        frame.sparkSession, get_shared_folder(frame.sparkSession)
    )
    path = session_dir.new_path("table")
    result = write_table(frame, path, metrics)
    _cleanup_callbacks[result.frame] = partial(session_dir.take_back, path)
    _workspace_tables.get([]).append(result.frame)
    return result


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to scratch storage and return a DataFrame that scans the result."""
    return materialize_observing(frame).frame


def release(*frames: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`, which must not be read again.

    Other DataFrames are ignored, including those derived from a materialized table.
    """
    for frame in frames:
        if cleanup := _cleanup_callbacks.pop(frame, None):
            cleanup()


@contextmanager
def workspace() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release all tables that the current thread materialized within the context.

    Yield a `retain` function that excludes a materialized table from this cleanup and returns it.
    """
    parent_tables = _workspace_tables.get([])
    tables = []

    def retain(frame: DataFrame) -> DataFrame:
        tables.remove(frame)
        parent_tables.append(frame)
        return frame

    token = _workspace_tables.set(tables)
    try:
        yield retain
    finally:
        _workspace_tables.reset(token)
        release(*tables)


def row_size_sql(schema: StructType) -> str:
    """Build SQL to estimate in-memory row size, which compressed Parquet file sizes understate."""
    return _struct_size_sql(schema, "")


def _struct_size_sql(struct: StructType, prefix: str) -> str:
    size_exprs = (
        _payload_size_sql(field.dataType, f"{prefix}`{field.name}`") for field in struct
    )
    return " + ".join([f"{WORD_BYTES * (len(struct) + 1)}L", *filter(None, size_exprs)])


def _payload_size_sql(data_type: DataType, expr: str) -> str | None:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}) + {WORD_BYTES}, 0)"
    if isinstance(data_type, StructType):
        return _struct_size_sql(data_type, f"{expr}.")
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _payload_size_sql(ArrayType(entry_type), f"map_entries({expr})")
    if isinstance(data_type, ArrayType):
        fixed_size = f"{WORD_BYTES}L * (array_size({expr}) + 2)"
        item_size = _payload_size_sql(data_type.elementType, "item")
        variable_size = (
            f" + aggregate({expr}, 0L, (total, item) -> total + {item_size})"
            if item_size
            else ""
        )
        return f"coalesce({fixed_size}{variable_size}, 0)"
    return None

"""Sparse data in size-bounded blocks, distributed by Spark and processed in tasks with NumPy."""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from stargauge.session import use_default_settings

# Target number of cells per block. Small tables use smaller blocks to keep all cores busy.
BLOCK_CELLS = 2**21
MIN_BLOCK_CELLS = 2**16
# Maximum number of blocks with shared grouping keys that one task aggregates.
BLOCKS_PER_TASK = 8
# Each block is split into this many rows, because Spark holds several copies of a row in transit.
N_CHUNKS = 64
# Blocks are already size-bounded, and checking the batch size after every narrow row is slow.
UNLIMITED_BATCH_BYTES_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}

BLOCK_SCHEMA = "block int, chunk int, content binary"


def count_blocks(spark: SparkSession, n_cells: int) -> int:
    """Return the number of blocks to split `n_cells` cells into."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_cells // MIN_BLOCK_CELLS)
    return max(1, parallelism, math.ceil(n_cells / BLOCK_CELLS))


def coalesce_blocks(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Coalesce partitions so that each task reads several blocks, while keeping all cores busy.

    A grouping key present in every block, such as a genre, is then shuffled only once per task.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(n_cores * math.ceil(n_blocks / (n_cores * BLOCKS_PER_TASK)))


def get_block_id(key: str, n_blocks: int) -> Column:
    """Hash an integer key column to a block id."""
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(n_blocks)).cast("int")


def group_by_block(rows: DataFrame, key: str, n_blocks: int) -> GroupedData:
    """Group rows by the `block` of their key, with one partition per block."""
    with_block_id = rows.withColumn("block", get_block_id(key, n_blocks))
    return with_block_id.repartitionById(n_blocks, "block").groupBy("block")


def serialize_contents(*contents: Any) -> pa.Array:
    """Pickle each object into one value of a binary array. Named tuples become plain tuples, as
    executors receive this package's classes with each task and cannot import them by name.
    """
    pickled = [
        pickle.dumps(item, pickle.HIGHEST_PROTOCOL)
        for item in _to_plain_tuples(contents)
    ]
    return pa.array(pickled, pa.binary())


def _to_plain_tuples(content: Any) -> Any:
    return (
        tuple(map(_to_plain_tuples, content)) if isinstance(content, tuple) else content
    )


def deserialize_content(value: pa.Scalar) -> Any:
    """Deserialize a value produced by `serialize_contents`."""
    return pickle.loads(value.as_buffer())


def build_block_rows(block: pa.Scalar, **contents: Any) -> pa.Table:
    """Serialize a block into rows of `block`, `chunk` and one binary column per named content."""
    columns = {
        "block": pa.repeat(block, N_CHUNKS),
        "chunk": np.arange(N_CHUNKS, dtype=np.int32),
    }
    for name, content in contents.items():
        payload = serialize_contents(content)[0].as_buffer()
        offsets = pa.py_buffer(
            np.linspace(0, payload.size, N_CHUNKS + 1, dtype=np.int32)
        )
        columns[name] = pa.Array.from_buffers(
            pa.binary(), N_CHUNKS, [None, offsets, payload]
        )
    return pa.table(columns)


def read_block_content(rows: pa.Table, name: str) -> Any:
    """Reassemble and deserialize one content column produced by `build_block_rows`."""
    chunks = (
        rows[name][row].as_buffer() for row in np.argsort(rows["chunk"].to_numpy())
    )
    return pickle.loads(b"".join(chunks))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit."""
    try:
        # The planner only uses a cached table's partitioning once the cache is materialized.
        with use_default_settings(frame.sparkSession, UNLIMITED_BATCH_BYTES_CONF):
            frame.persist().count()
        yield frame
    finally:
        frame.unpersist()


def map_block_pairs(
    left: DataFrame,
    right: DataFrame,
    pair_fn: Callable[[Any, Any], Iterator[pa.RecordBatch]],
    schema: str,
    where: str = "true",
) -> DataFrame:
    """Apply `pair_fn` to the contents of each (`block`, `other_block`) pair matching `where`.

    Each task reads its two blocks directly from the cache, so no copies are written to disk.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_chunks = defaultdict(list)
        for batch in batches:
            for row, pair in enumerate(
                zip(*batch.select(pair_columns).to_pydict().values())
            ):
                pending_chunks[pair].append(batch.slice(row, 1))
                if len(pending_chunks[pair]) == N_CHUNKS:
                    rows = pa.Table.from_batches(pending_chunks.pop(pair))
                    yield from pair_fn(
                        read_block_content(rows, "content"),
                        read_block_content(rows, "other"),
                    )
        if pending_chunks:
            raise ValueError("the rows of a block must lie in one partition")

    pair_columns = ["block", "other_block"]
    other_blocks = right.toDF("other_block", "other_chunk", "other").hint(
        "shuffle_replicate_nl"
    )
    pairs = left.join(other_blocks, F.expr(f"chunk = other_chunk AND ({where})"))
    return pairs.mapInArrow(map_partition, schema)


class RaggedLists(NamedTuple):
    """One sorted list of members and values per owner, in compressed sparse row (CSR) layout.

    `owners` and `members` are the sorted distinct ids, and `codes` are indices into `members`.
    """

    owners: np.ndarray
    bounds: np.ndarray
    members: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, owners: np.ndarray, members: np.ndarray, values: np.ndarray
    ) -> RaggedLists:
        """Build the lists from (owner, member, value) cells in any order."""
        owners, owner_indices, lengths = np.unique(
            owners, return_inverse=True, return_counts=True
        )
        members, codes = np.unique(members, return_inverse=True)
        order = np.argsort(owner_indices << 32 | codes)
        bounds = np.append(0, np.cumsum(lengths)).astype(np.int32)
        return cls(
            owners, bounds, members, codes[order].astype(np.int32), values[order]
        )

    def extents(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the list offset and length for each owner index in `places`; -1 has length 0."""
        starts = self.bounds[places]
        return starts, np.where(places < 0, 0, self.bounds[places + 1] - starts)

    def cell_owners(self) -> np.ndarray:
        """Return the owner index of each cell."""
        return np.repeat(np.arange(len(self.owners)), np.diff(self.bounds))

    def cell_keys(self) -> np.ndarray:
        """Return each cell's composite key, `owner index << 32 | code`, in ascending order."""
        return self.cell_owners() << 32 | self.codes


def find(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the index of each `wanted` value in `sorted_values`, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(wanted), -1)
    indices = np.searchsorted(sorted_values, wanted)
    return np.where(sorted_values.take(indices, mode="clip") == wanted, indices, -1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def slice_by_budget(
    costs: np.ndarray, budget: int, max_length: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices costing at most `budget`. An item over budget gets its own slice."""
    cumulative_costs = np.append(0, np.cumsum(costs))
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            np.searchsorted(
                cumulative_costs, cumulative_costs[start] + budget, side="right"
            )
            - 1,
        )
        stop = min(stop, start + (max_length or len(costs)))
        yield slice(start, stop)
        start = stop

"""Shuffle and cache large tables as compressed columnar payloads instead of individual rows.

Shuffled rows take one word per field and compress poorly, so shuffling a rating log moves several
times its size on disk. Here, each task sends its rows for a block as a small Parquet payload.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from stargauge.operators import blocks
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.skew import SALT, HotKeys

PAYLOAD_SCHEMA = "block int, parcel binary"


def should_pack(n_rows: int) -> bool:
    """Return whether a table is large enough to justify the Python worker overhead of packing."""
    return n_rows > blocks.BLOCK_CELLS


class PackedRows:
    """Rows partitioned once into cached blocks by `hot_keys.key`, with hot keys salted.

    Joins on that key then shuffle only the lookups. Each payload is sorted by the `runs` columns so
    that columns depending on them compress well. The `left_behind` columns are used only for
    partitioning and sorting, then dropped. Use this class as a context manager.
    """

    def __init__(
        self,
        df: DataFrame,
        hot_keys: HotKeys,
        n_blocks: int,
        runs: str | Sequence[str],
        left_behind: Collection[str] = (),
    ):
        self._given = df
        self._hot = hot_keys
        self._n_blocks = n_blocks
        self._runs = [runs] if isinstance(runs, str) else runs
        self._left_behind = left_behind
        self._rows = df.drop(*left_behind)
        self._cache = ExitStack()

    def __enter__(self) -> PackedRows:
        payloads_df = self._packed(
            self._hot.salt(self._given), self._runs, self._left_behind
        )
        self._parcels = self._cache.enter_context(
            blocks.cached(self._placed(payloads_df))
        )
        return self

    def __exit__(self, *_) -> None:
        self._cache.close()

    @property
    def cells(self) -> DataFrame:
        """The unpacked input rows, excluding the `left_behind` columns."""
        return self._unpacked(lambda table: table)

    def attach(self, *lookups: Lookup) -> DataFrame:
        """Join lookups like `lookup.attach`. Joins on the partition key do not shuffle the rows."""
        key_lookups = [lookup for lookup in lookups if lookup.key == self._hot.key]
        other_lookups = [lookup for lookup in lookups if lookup.key != self._hot.key]
        return attach(
            (
                self._joined([lookup.frame for lookup in key_lookups])
                if key_lookups
                else self.cells
            ),
            *other_lookups,
        )

    def sums(self, expressions: Mapping[str, str]) -> DataFrame:
        """Sum each named SQL expression by key. Expressions must be of type bigint or double.

        Non-hot keys are each in one block and summed locally. Only hot keys' sums are shuffled.
        """
        key = self._hot.key
        buffer_rows = blocks.BLOCK_CELLS
        columns = [F.expr(sql).alias(name) for name, sql in expressions.items()]

        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if partial_sums := [
                _sum_by_key(table, key)
                for table in _buffer_batches(batches, buffer_rows)
            ]:
                yield from _sum_by_key(pa.concat_tables(partial_sums), key).sort_by(
                    key
                ).to_batches()

        def sum_within_partitions(df: DataFrame) -> DataFrame:
            projected_df = df.select(key, *columns)
            return projected_df.mapInArrow(
                sum_batches, projected_df.schema.toNullable()
            )

        if self._hot.pieces is None:
            return sum_within_partitions(self.cells)
        hot_keys = self._hot.pieces.toArrow()[key].combine_chunks()
        non_hot_df = self._unpacked(
            lambda t: t.filter(pc.invert(pc.is_in(t[key], hot_keys)))
        )
        hot_df = self._unpacked(lambda t: t.filter(pc.is_in(t[key], hot_keys))).select(
            key, *columns
        )
        return sum_within_partitions(non_hot_df).union(
            hot_df.groupBy(key).sum(*expressions)
        )

    def _unpacked(self, filter_rows: Callable[[pa.Table], pa.Table]) -> DataFrame:
        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for payload in batch["parcel"]:
                    yield from filter_rows(_decode_payload(payload)).to_batches()

        return self._parcels.mapInArrow(unpack, self._rows.schema.toNullable())

    def _joined(self, lookup_dfs: Sequence[DataFrame]) -> DataFrame:
        key = self._hot.key
        value_dfs = [df.drop(self._hot.key) for df in lookup_dfs]
        value_schemas = [df.limit(0).toArrow().schema for df in value_dfs]

        def join_block(row_payloads: pa.Table, lookup_payloads: pa.Table) -> pa.Table:
            if not len(row_payloads):
                return pa.table({})
            table = pa.concat_tables(map(_decode_payload, row_payloads["parcel"]))
            for index, value_schema in enumerate(value_schemas):
                payloads = lookup_payloads["parcel"].filter(
                    pc.equal(lookup_payloads["lookup"], index)
                )
                for name, column in zip(
                    value_schema.names,
                    _lookup_columns(table, key, payloads, value_schema),
                ):
                    table = table.append_column(name, column)
            return table

        packed_lookups = (
            self._packed(self._hot.replicate(df), [key]).withColumn(
                "lookup", F.lit(index)
            )
            for index, df in enumerate(lookup_dfs)
        )
        grouped_lookups = self._placed(reduce(DataFrame.union, packed_lookups)).groupBy(
            "block"
        )
        schema = StructType(
            [field for df in (self._rows, *value_dfs) for field in df.schema]
        )
        cogrouped = self._parcels.groupBy("block").cogroup(grouped_lookups)
        return cogrouped.applyInArrow(join_block, schema.toNullable())

    def _packed(
        self,
        salted_df: DataFrame,
        runs: Sequence[str],
        left_behind: Collection[str] = (),
    ) -> DataFrame:
        buffer_rows = blocks.BLOCK_CELLS

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _buffer_batches(batches, buffer_rows):
                yield from _parcels(table, runs, left_behind)

        key = F.col(self._hot.key)
        if isinstance(salted_df.schema[self._hot.key].dataType, IntegralType):
            key = key.cast("bigint")
        salt = 0 if self._hot.pieces is None else F.col(SALT)
        block_id = F.pmod(
            F.hash(key).cast("bigint") + salt, F.lit(self._n_blocks)
        ).cast("int")
        return (
            salted_df.withColumn("_block", block_id)
            .drop(SALT)
            .mapInArrow(pack, PAYLOAD_SCHEMA)
        )

    def _placed(self, payloads_df: DataFrame) -> DataFrame:
        return payloads_df.repartitionById(self._n_blocks, "block")


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of approximately `n_rows` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_buffered := n_buffered + len(batch)) >= n_rows:
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            n_buffered = 0
            yield table
    if n_buffered:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _sum_by_key(table: pa.Table, key: str) -> pa.Table:
    """Group by `key` and sum all other columns. As in SQL, a sum of only nulls is null."""
    value_columns = [name for name in table.column_names if name != key]
    sums = table.group_by(key, use_threads=False).aggregate(
        [(name, "sum") for name in value_columns]
    )
    return pa.table(
        {key: sums[key]} | {name: sums[f"{name}_sum"] for name in value_columns}
    )


def _parcels(
    table: pa.Table, runs: Sequence[str], left_behind: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one Parquet payload for each `_block` value in the table."""
    sort_indices = pc.sort_indices(
        table, [(name, "ascending") for name in runs]
    ).to_numpy()
    block_ids = table["_block"].to_numpy()
    table = table.drop_columns(["_block", *left_behind])
    # Downcast because NumPy sorts small integer types in linear time.
    block_ids = block_ids.astype(np.min_scalar_type(block_ids.max()))
    sort_indices = sort_indices[np.argsort(block_ids[sort_indices], kind="stable")]
    splits = enumerate(np.split(sort_indices, np.cumsum(np.bincount(block_ids))[:-1]))
    indices_by_block = {
        block_id: indices for block_id, indices in splits if len(indices)
    }
    dict_columns = _select_dictionary_columns(
        table.take(
            sorted(indices_by_block.values(), key=len)[len(indices_by_block) // 2]
        )
    )
    for block_id, indices in indices_by_block.items():
        payload = pa.array(
            [_encode_payload(table.take(indices), dict_columns)], pa.binary()
        )
        yield pa.record_batch(
            {"block": pa.array([block_id], pa.int32()), "parcel": payload}
        )


def _select_dictionary_columns(sample: pa.Table) -> list[str]:
    """Return the columns that dictionary encoding makes smaller in a representative payload.

    Each payload has its own dictionary, which saves no space for values that occur in a single run.
    """
    columns = {name: sample.select([name]) for name in sample.column_names}
    return [
        name
        for name, column in columns.items()
        if len(_encode_payload(column, [name])) < len(_encode_payload(column))
    ]


def _encode_payload(table: pa.Table, dict_columns: Collection[str] = ()) -> bytes:
    """Serialize to Parquet, delta-encoding IDs as their cardinality is too high for a dictionary."""
    integer_columns = (
        field.name for field in table.schema if pa.types.is_integer(field.type)
    )
    id_columns = [name for name in integer_columns if name.endswith("_id")]
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=[name for name in dict_columns if name not in id_columns],
        column_encoding=dict.fromkeys(id_columns, "DELTA_BINARY_PACKED"),
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def _decode_payload(parcel: pa.Scalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(use_threads=False)


def _lookup_columns(
    table: pa.Table, key: str, payloads: pa.ChunkedArray, schema: pa.Schema
) -> list:
    """Return a packed lookup's `schema` columns aligned to `table`, null for unmatched keys."""
    if not len(payloads):
        return [pa.nulls(len(table), field.type) for field in schema]
    lookup_table = pa.concat_tables(map(_decode_payload, payloads)).combine_chunks()
    return (
        lookup_table.select(schema.names)
        .take(pc.index_in(table[key], lookup_table[key]))
        .columns
    )
